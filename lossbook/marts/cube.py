"""Claims cube over product, country, customer tier and year, with exact distinct claimant counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping_id, lag, struct, when, year

from lossbook.marts.tallies import COUNTERS, aggregate_counters, measures, add_counters
from lossbook.plans.customers import conform_customers
from lossbook.plans.fact import join_customers, claims_with_versions, reported_tier
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import materialize
from lossbook.runtime.tasks import limit_task_size

# A row's level is its grouping ID: the sum of the weights of its rolled-up dimensions.
LEVEL_WEIGHTS = {
    "product_code": 8,
    "claim_country": 4,
    "customer_tier": 2,
    "claim_year": 1,
}
# Dimensions that can vary across a single customer's claims.
_CLAIM_DIMENSIONS = ("product_code", "claim_country", "claim_year")
_MEASURES = (
    "claim_count",
    "total_claim_amount",
    "average_claim_amount",
    "approved_claims",
)


def build_cube(
    claims: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Build all 16 grouping sets. ``level`` distinguishes subtotal nulls from missing values.

    A plain cube with a distinct count would shuffle every claim 16 times. Instead, exactly one row
    per customer and cell is flagged at each level. The flags are additive like any other counter,
    so only the finest grain is computed from the claims and all other levels are rolled up from it.
    """
    counters = add_counters(claims_with_versions(claims, products), rules)
    customer_totals = aggregate_counters(
        counters.withColumn("claim_year", year("claim_date")),
        "customer_id",
        *_CLAIM_DIMENSIONS,
    )
    flags = _first_customer_row_flags()
    base_aggregate = (
        join_customers(customer_totals, conform_customers(customers), grouped=True)
        .withColumns(
            {f"first_{level}": flag.cast("int") for level, flag in flags.items()}
        )
        .withColumn("customer_tier", reported_tier(rules))
        .groupBy(*LEVEL_WEIGHTS)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (*COUNTERS, *(f"first_{level}" for level in flags))
            ]
        )
    )
    # Limit task size: each task buffers its customers' rows in the join sort and three window sorts.
    with limit_task_size(claims.sparkSession, claims.count() + customers.count()):
        base_aggregate = materialize(base_aggregate)
    level_without_tier = grouping_id().bitwiseAND(~LEVEL_WEIGHTS["customer_tier"])
    claimant_counts = [
        when(level_without_tier == level, F.sum(f"first_{level}")) for level in flags
    ]
    cube = base_aggregate.cube(*LEVEL_WEIGHTS).agg(
        grouping_id().cast("int").alias("level"),
        *measures(*_MEASURES),
        coalesce(*claimant_counts).alias("unique_customers"),
    )
    return cube.select("level", *LEVEL_WEIGHTS, *_MEASURES, "unique_customers")


def _first_customer_row_flags() -> dict[int, Column]:
    """Return a boolean column per level that flags each customer's first row in a cube cell.

    Every subset of three dimensions is a prefix of one of their rotations, so three sorts suffice.
    """
    flags = {}
    for start in range(len(_CLAIM_DIMENSIONS)):
        sort_cols = _CLAIM_DIMENSIONS[start:] + _CLAIM_DIMENSIONS[:start]
        previous_row = lag(struct(*sort_cols)).over(
            Window.partitionBy("customer_id").orderBy(*sort_cols)
        )
        for prefix_len in range(len(sort_cols) + 1):
            level = sum(LEVEL_WEIGHTS[name] for name in sort_cols[prefix_len:])
            if level not in flags:
                flags[level] = col("customer_id").isNotNull() & _differs_from_previous(
                    previous_row, sort_cols[:prefix_len]
                )
    return flags


def _differs_from_previous(previous_row: Column, columns: Sequence[str]) -> Column:
    differs = previous_row.isNull()
    for name in columns:
        differs |= ~previous_row[name].eqNullSafe(col(name))
    return differs
