"""Summary statistics for a delivery of claim, customer and product data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lossbook.functions.ratios import sum_or_zero
from lossbook.operators.reshape import count_rows, combine_single_rows, union_reports
from lossbook.plans.customers import conform_customers
from lossbook.plans.fact import MATCHED, join_customers, claims_with_versions
from lossbook.profiling.customer_keys import compute_key_coverage
from lossbook.profiling.distributions import summarise_claim_ranges
from lossbook.quality.checks import count_duplicate_keys


def summarise_delivery(
    claims: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarise raw row counts, date range, amounts, key coverage and duplicate keys in one row."""
    claim_ranges = summarise_claim_ranges(claims)
    return combine_single_rows(
        claim_ranges,
        compute_key_coverage(claims, customers),
        count_rows(products, "product_rows"),
        count_duplicate_keys(claims, ["claim_id"], "duplicate_claim_ids"),
        count_duplicate_keys(
            products, ["product_code", "version"], "duplicate_product_versions"
        ),
    ).select(
        "claim_rows",
        "customer_rows",
        "product_rows",
        *claim_ranges.columns,
        "distinct_claim_customers",
        "distinct_customer_ids",
        "duplicate_claim_ids",
        "duplicate_customer_ids",
        "duplicate_product_versions",
        "null_customer_id",
        "dangling_claims",
        "orphan_claims",
    )


def count_rows_by_stage(
    claims: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count rows at each pipeline stage, including claims with and without a matching customer."""
    conformed_customers = conform_customers(customers)
    stages = {
        "claims": claims,
        "customers": customers,
        "products": products,
        "customers_conformed": conformed_customers,
        "fact_claims": claims_with_versions(claims, products),
    }
    row_count = col("count")
    is_matched = col("customer_match_status") == MATCHED
    match_counts = join_customers(
        claims.groupBy("customer_id").count(), conformed_customers, grouped=True
    ).agg(
        sum_or_zero(row_count).alias("claims_enriched"),
        sum_or_zero(when(is_matched, row_count)).alias("claims_matched"),
        sum_or_zero(when(~is_matched, row_count)).alias("claims_unmatched"),
    )
    enriched_stages = match_counts.unpivot(
        [], match_counts.columns, "stage", "row_count"
    )
    return union_reports("stage", stages, count_rows).unionByName(enriched_stages)
