"""Product versions and point-in-time joins on their effective date ranges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, unix_date

from lossbook.functions.dates import column_as_date
from lossbook.operators.joins import lookup, in_interval
from lossbook.operators.reshape import union_all


def prepare_products(products: DataFrame) -> DataFrame:
    """Parse both validity bounds as dates. Invalid values become null; a null end is open-ended."""
    date_cols = ("effective_date", "end_date")
    return products.withColumns(
        {name: column_as_date(products, name) for name in date_cols}
    )


def get_product_versions(products: DataFrame) -> DataFrame:
    """Return prepared versions with fact table column names and ``claim_type`` as the join key."""
    return prepare_products(products).select(
        col("product_code").alias("claim_type"),
        "product_code",
        "product_name",
        "avg_premium",
        "commission_rate",
        "risk_category",
        *[
            col(name).alias(f"product_{name}")
            for name in ("effective_date", "end_date", "version", "is_current")
        ],
    )


def join_effective_versions(
    claims: DataFrame, versions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join claims to :func:`get_product_versions` by claim type and date-typed ``claim_date``.

    Both bounds are inclusive. A claim in a gap between versions has no match. Overlapping versions
    produce one row per match; these duplicates are kept so the quality gate can reject them.
    """
    is_effective = in_interval(
        "claim_date", "product_effective_date", "product_end_date"
    )
    return lookup(
        claims, versions, ["claim_type"], how, where=is_effective, few_keys=True
    )


def count_effective_versions(
    claims: DataFrame, products: DataFrame, output_col: str
) -> DataFrame:
    """Add each claim's matching version count without join fan-out. ``claim_date`` must be a date."""
    start = unix_date("effective_date")
    end = unix_date("end_date").cast("long")
    versions = prepare_products(products).filter(start <= coalesce(end, start))
    events = union_all(
        versions.select("product_code", day, lit(delta)).toDF(
            "claim_type", "_from", "step"
        )
        for day, delta in ((start, 1), (end + 1, -1))
    )
    # Split the history at version boundaries so each interval has a constant version count.
    event_window = Window.partitionBy("claim_type").orderBy("_from")
    intervals = events.dropna().select(
        "claim_type",
        "_from",
        (lead("_from").over(event_window) - 1).alias("_to"),
        F.sum("step").over(event_window).alias(output_col),
    )
    claims_with_day = claims.withColumn("_day", unix_date("claim_date"))
    in_range = in_interval("_day", "_from", "_to")
    joined = lookup(
        claims_with_day, intervals, ["claim_type"], where=in_range, few_keys=True
    )
    return joined.drop("_day", "_from", "_to").fillna(0, [output_col])
