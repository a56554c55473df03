"""Linear and logistic regression on pre-aggregated rows, scored with coefficient lookup tables.

Each level of each categorical feature has its own coefficient. Feature vectors are sparse, so the
cost per row is independent of cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    concat,
    count,
    lit,
    nvl,
    zeroifnull,
)

from lossbook.operators.joins import lookup
from lossbook.operators.reshape import named, union_all
from lossbook.runtime.scratch import materialize

# L2 penalty in pseudo-observations. Shrinks coefficients towards zero to stabilize rare levels.
PRIOR_ROWS = 3.0


@dataclass(frozen=True)
class Predictors:
    """Feature columns: categorical string ``factors`` and non-null, low-cardinality ``numbers``."""

    factors: tuple[str, ...]
    numbers: tuple[str, ...]


@dataclass(frozen=True)
class LinearModel:
    """Intercepts, numeric slopes and categorical coefficient tables for one or more outputs."""

    intercepts: Sequence[float]
    slopes: dict[str, Sequence[float]] = field(default_factory=dict)
    effects: dict[str, pa.Table] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``scores``, an array with one score per output. Unseen levels contribute zero."""
        scores = [
            sum(
                (col(name) * slopes[i] for name, slopes in self.slopes.items()),
                lit(intercept),
            )
            for i, intercept in enumerate(self.intercepts)
        ]
        df = df.withColumn("scores", array(*scores))
        updated_scores = [
            col("scores")[i] + zeroifnull(col("_effect")[i]) for i in range(len(scores))
        ]
        for factor, effects in self.effects.items():
            effects_df = df.sparkSession.createDataFrame(effects).toDF(
                factor, "_effect"
            )
            df = lookup(df, effects_df, [factor], null_safe=True, few_keys=True)
            df = df.withColumn("scores", array(*updated_scores)).drop("_effect")
        return df


def fit_mean(df: DataFrame, target: Column, predictors: Predictors) -> LinearModel:
    """Fit a least-squares regression of ``target``. The model predicts 0 if ``df`` is empty."""
    cells_df = df.groupBy(*_cell_columns(predictors)).agg(
        avg(target).alias("label"), count("*").alias("weight")
    )
    cells_df = materialize(cells_df)
    row_count, min_label, max_label = cells_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if not row_count or max_label - min_label < 1e-6:
        return LinearModel([min_label or 0.0])
    design = _DesignMatrix(cells_df, predictors)
    model = LinearRegression(**_estimator_params(row_count)).fit(
        design.features(cells_df)
    )
    return design.model([model.intercept], model.coefficients.toArray()[:, None])


def fit_classes(
    df: DataFrame, target_col: str, classes: Sequence[str], predictors: Predictors
) -> LinearModel:
    """Fit a multinomial logistic regression that outputs one logit per class.

    Only rows with ``target_col`` in ``classes`` are used. If there are none, all classes are
    equally likely.
    """
    label = (array_position(lit(list(classes)), col(target_col)) - 1).alias("label")
    cells_df = materialize(
        df.filter(col(target_col).isin(*classes))
        .groupBy(*_cell_columns(predictors), label)
        .agg(count("*").alias("weight"))
    )
    (row_count,) = cells_df.agg(F.sum("weight")).first()
    if not row_count:
        return LinearModel([0.0] * len(classes))
    # Add a fractional pseudo-observation per class so classes with no examples get finite scores.
    smoothing_df = df.sparkSession.range(len(classes), numPartitions=1).select(
        col("id").alias("label"),
        lit(0.5).alias("weight"),
        *named(dict.fromkeys(predictors.numbers, lit(0))),
    )
    design = _DesignMatrix(cells_df, predictors)
    estimator = LogisticRegression(
        family="multinomial", tol=1e-4, **_estimator_params(row_count)
    )
    model = estimator.fit(design.features(union_all([cells_df, smoothing_df])))
    return design.model(
        model.interceptVector.toArray(), model.coefficientMatrix.toArray().T
    )


class _DesignMatrix:
    """One-hot encoding of the levels seen in training, followed by the numeric features."""

    def __init__(self, cells_df: DataFrame, predictors: Predictors) -> None:
        self.predictors = predictors
        factors = list(predictors.factors)
        index_cols, one_hot_cols = (
            [f"_{kind}_{name}" for name in factors] for kind in ("index", "is")
        )
        stages = [
            StringIndexer(
                inputCols=factors,
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*one_hot_cols, *predictors.numbers], outputCol="features"
            ),
        ]
        self.encoder = Pipeline(stages=stages).fit(cells_df)

    def features(self, cells_df: DataFrame) -> DataFrame:
        return self.encoder.transform(cells_df).select("label", "weight", "features")

    def model(
        self, intercepts: Sequence[float], coefficients: np.ndarray
    ) -> LinearModel:
        """Build a ``LinearModel`` from a coefficient matrix with one row per feature."""
        effects, remaining = {}, coefficients.tolist()
        for factor, labels in zip(
            self.predictors.factors, self.encoder.stages[0].labelsArray
        ):
            levels = pa.array(
                [label[1:] if label[0] == "=" else None for label in labels], "string"
            )
            effects[factor] = pa.table(
                {"level": levels, "effect": remaining[: len(labels)]}
            )
            remaining = remaining[len(labels) :]
        slopes = dict(zip(self.predictors.numbers, remaining, strict=True))
        return LinearModel(list(map(float, intercepts)), slopes, effects)


def _cell_columns(predictors: Predictors) -> list[Column | str]:
    """Return the predictor columns, encoded so MLlib treats nulls and empty strings as levels."""
    labels = {
        name: nvl(concat(lit("="), name), lit("null")) for name in predictors.factors
    }
    return [*named(labels), *predictors.numbers]


def _estimator_params(row_count: int) -> dict[str, object]:
    return {
        "weightCol": "weight",
        "regParam": PRIOR_ROWS / row_count,
        "standardization": False,
    }
