"""Fit multiplicative rating factors so that fitted and actual totals match for every level.

This is the marginal-totals method of Bailey (1963), equivalent to Poisson regression with a log
link. Iterative proportional fitting converges slowly when levels are nearly collinear, so the
factors are fitted with Newton's method instead.

The cells stay in Spark regardless of their number. Each pass over them is a single aggregation, and
only a fixed number of sums per level is collected to the driver.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from lossbook.operators.joins import lookup
from lossbook.runtime.scratch import cached

# Convergence threshold for the largest relative change in any fitted value.
TOLERANCE = 1e-11
# Changes below this threshold that stop decreasing are treated as rounding error.
ROUNDING_TOLERANCE = 1e-7
# Number of level pairs collected per level for the preconditioner. More pairs mean fewer passes.
PAIRS_PER_LEVEL = 16
# The factors are only identified up to scale, so the system is singular without a small ridge term.
RIDGE = 1e-13

_Operator = Callable[[np.ndarray], np.ndarray]


def fit_balanced_factors(
    cells_df: DataFrame, dimensions: Sequence[str], count_col: str, total_col: str
) -> DataFrame:
    """Fit a ``factor`` for every ``dimension`` and ``level``. Cell totals must be positive.

    A cell's fitted total is ``count_col`` times the factors of its levels. Null is its own level.
    """
    spark = cells_df.sparkSession
    unpivoted_df = cells_df.unpivot(
        [count_col, total_col], list(dimensions), "dimension", "level"
    )
    level_sums = (
        unpivoted_df.groupBy("dimension", "level").sum(count_col, total_col).toArrow()
    )
    level_sums = level_sums.sort_by(
        [("dimension", "ascending"), ("level", "ascending")]
    )
    levels = level_sums.select(["dimension", "level"])
    counts, targets = (column.to_numpy() for column in level_sums.columns[2:])

    indexed_df = spark.createDataFrame(
        levels.append_column("_number", [np.arange(len(levels))])
    )
    for name in dimensions:
        lookup_df = indexed_df.filter(col("dimension") == name).select(
            "level", "_number"
        )
        cells_df = lookup(
            cells_df,
            lookup_df.toDF(name, "_number"),
            [name],
            null_safe=True,
            few_keys=True,
        )
        cells_df = cells_df.withColumn(name, col("_number").cast("int")).drop("_number")
    with cached(cells_df.select(*dimensions, count_col, total_col)) as encoded_df:
        table = _RatingTable(
            encoded_df, dimensions, col(count_col), col(total_col), targets
        )
        log_factors = _solve_newton(table, np.log(targets / counts) / len(dimensions))
    return spark.createDataFrame(levels.append_column("factor", [np.exp(log_factors)]))


@dataclass(frozen=True)
class _Margins:
    """Fitted totals and residuals per level, plus fitted totals for selected level pairs."""

    fitted: np.ndarray
    shortfall: np.ndarray
    pairs: np.ndarray
    shared: np.ndarray
    dimensions: int

    def rough_step(self, residual: np.ndarray) -> np.ndarray:
        """Approximate the Newton step by lumping omitted pairs onto the Hessian's diagonal."""
        row_indices = self.pairs.ravel()
        col_indices = self.pairs[::-1].ravel()
        weights = np.tile(self.shared, 2)
        n_levels = len(self.fitted)
        diagonal = self.dimensions * self.fitted - np.bincount(
            row_indices, weights, n_levels
        )

        def matvec(step: np.ndarray) -> np.ndarray:
            return diagonal * step + np.bincount(
                row_indices, weights * step[col_indices], n_levels
            )

        return _solve_conjugate_gradient(
            matvec, lambda r: r / diagonal, residual, diagonal, 1e-7
        )


@dataclass(frozen=True)
class _RatingTable:
    """Rating cells with integer-encoded levels, and the aggregations the solver runs on them."""

    cells: DataFrame
    dimensions: Sequence[str]
    rows: Column
    total: Column
    targets: np.ndarray

    def margins(self, log_factors: np.ndarray) -> _Margins:
        """Compute totals for every level and for the pairs with the largest share of either level."""
        fitted = self._fitted(log_factors)
        targets = self._constant(self.targets)
        dimension_pairs = combinations_with_replacement(map(col, self.dimensions), 2)
        pairs = array(
            *(
                struct(left.alias("one"), right.alias("other"))
                for left, right in dimension_pairs
            )
        )
        left, right = col("one"), col("other")
        pair_share = col("fitted") / least(targets[left], targets[right])
        pair_sums_df = (
            self.cells.select(
                fitted.alias("fitted"), self.total.alias("total"), inline(pairs)
            )
            .groupBy(left, right)
            .agg(F.sum("fitted").alias("fitted"), F.sum(col("total") - col("fitted")))
            .orderBy(
                when(left == right, left).asc_nulls_last(),
                pair_share.desc(),
                left,
                right,
            )
            .limit((1 + PAIRS_PER_LEVEL) * len(log_factors))
        )
        *indices, totals, residuals = (
            column.to_numpy() for column in pair_sums_df.toArrow().columns
        )
        diagonal = slice(len(log_factors))
        off_diagonal = slice(len(log_factors), None)
        top_pairs = np.array(indices)[:, off_diagonal]
        return _Margins(
            totals[diagonal],
            residuals[diagonal],
            top_pairs,
            totals[off_diagonal],
            len(self.dimensions),
        )

    def response(self, log_factors: np.ndarray, step: np.ndarray) -> np.ndarray:
        """Return the directional derivative of each level's fitted total along ``step``."""
        derivative = (self._fitted(log_factors) * self._per_cell(step)).alias("growth")
        exploded_df = self.cells.select(
            explode(array(*self.dimensions)).alias("level"), derivative
        )
        return (
            exploded_df.groupBy("level")
            .sum("growth")
            .toArrow()
            .sort_by("level")[1]
            .to_numpy()
        )

    def extremes(self, step: np.ndarray) -> tuple[float, float]:
        """Return the minimum and maximum change in any cell's log fitted total under ``step``."""
        change = self._per_cell(step)
        return self.cells.agg(F.min(change), F.max(change)).first()

    def _fitted(self, log_factors: np.ndarray) -> Column:
        return self.rows * exp(self._per_cell(log_factors))

    def _per_cell(self, values: np.ndarray) -> Column:
        level_values = self._constant(values)
        return sum((level_values[col(name)] for name in self.dimensions), lit(0.0))

    def _constant(self, values: np.ndarray) -> Column:
        """Wrap an array in a scalar subquery, since a literal would be inlined in every plan."""
        return self.cells.sparkSession.createDataFrame(
            pa.table({"values": [values]})
        ).scalar()


def _solve_newton(table: _RatingTable, log_factors: np.ndarray) -> np.ndarray:
    """Run Newton's method to convergence, damping steps so that they cannot worsen the fit."""
    prev_change = np.inf
    while len(log_factors):
        margins = table.margins(log_factors)
        noise_floor = 1e-15 * (1 + len(table.dimensions) * np.abs(log_factors).max())
        if not np.any(np.abs(margins.shortfall) > noise_floor * table.targets):
            break
        hessian_matvec = partial(table.response, log_factors)
        step = _solve_conjugate_gradient(
            hessian_matvec, margins.rough_step, margins.shortfall, margins.fitted, 1e-3
        )
        min_delta, max_delta = table.extremes(step)
        log_factors = log_factors + step * (
            np.log1p(max_delta) / max_delta if max_delta > 0.5 else 1
        )
        change = max(max_delta, -min_delta)
        if not change > TOLERANCE or prev_change <= change < ROUNDING_TOLERANCE:
            break
        prev_change = change
    return log_factors


def _solve_conjugate_gradient(
    matvec: _Operator,
    preconditioner: _Operator,
    rhs: np.ndarray,
    scale: np.ndarray,
    rtol: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` to relative tolerance ``rtol`` using preconditioned CG."""
    solution = np.zeros(len(rhs))
    direction = 0.0
    residual = rhs
    rho = 1.0
    threshold = max(rtol * np.abs(rhs / scale).max(), 1e-18)
    # Exact arithmetic needs at most one iteration per unknown; allow more for rounding error.
    for _ in range(10 * len(rhs)):
        if not np.abs(residual / scale).max() > threshold:
            break
        preconditioned = preconditioner(residual)
        prev_rho, rho = rho, residual @ preconditioned
        direction = preconditioned + rho / prev_rho * direction
        product = matvec(direction) + RIDGE * scale * direction
        step_size = (residual @ direction) / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
    return solution
