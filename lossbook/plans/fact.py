"""Build the claim fact table by joining claims to customers and effective product versions.

Both are independent left joins, so no claims are dropped. Only the customer join requires a
shuffle, so reports apply just the join they need and filter before joining customers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lossbook.functions.dates import column_as_date
from lossbook.operators.joins import join_on, lookup
from lossbook.plans.customers import conform_customers
from lossbook.plans.products import join_effective_versions, get_product_versions
from lossbook.rules import BusinessRules

# Values of ``customer_match_status``.
MATCHED = "MATCHED"
UNMATCHED = "UNMATCHED"


def prepare_claims(claims: DataFrame) -> DataFrame:
    """Convert ``claim_date`` to a date and rename ``country`` to ``claim_country``."""
    dated_claims = claims.withColumn("claim_date", column_as_date(claims, "claim_date"))
    return dated_claims.withColumnRenamed("country", "claim_country")


def select_customer_columns(conformed_customers: DataFrame) -> DataFrame:
    """Select and alias the conformed customer columns to match the fact table schema."""
    return conformed_customers.select(
        "customer_id",
        col("name").alias("customer_name"),
        col("country").alias("customer_country"),
        "registration_date",
        "tier",
        "lifetime_value",
        lit(MATCHED).alias("customer_match_status"),
    )


def join_customers(
    df: DataFrame, conformed_customers: DataFrame, *, grouped: bool = False
) -> DataFrame:
    """Left join conformed customer attributes and add ``customer_match_status``.

    Set ``grouped`` if ``df`` is already aggregated by customer. The join key is not skewed in
    that case, so hot key detection is skipped.
    """
    join_fn = join_on if grouped else lookup
    joined = join_fn(
        df, select_customer_columns(conformed_customers), ["customer_id"], "left"
    )
    return joined.fillna(UNMATCHED, ["customer_match_status"])


def join_product_versions(df: DataFrame, products: DataFrame) -> DataFrame:
    """Left join the product version effective on ``claim_date``, which must be a date column."""
    return join_effective_versions(df, get_product_versions(products))


def claims_with_customers(claims: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per claim with customer attributes, skipping the product join."""
    return join_customers(prepare_claims(claims), conform_customers(customers))


def claims_with_versions(claims: DataFrame, products: DataFrame) -> DataFrame:
    """Return the fact rows with product attributes, skipping the customer join."""
    return join_product_versions(prepare_claims(claims), products)


def join_dimensions(
    claims: DataFrame, conformed_customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the full fact table using customers that are already conformed."""
    return join_product_versions(
        join_customers(prepare_claims(claims), conformed_customers), products
    )


def build_fact(
    claims: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the full fact table from raw claims, customers and products."""
    return join_dimensions(claims, conform_customers(customers), products)


def reported_tier(rules: BusinessRules, tier_col: str = "tier") -> Column:
    """Return the customer tier for reporting, falling back to the unknown tier label if null."""
    return coalesce(tier_col, lit(rules.unknown_customer_tier))
