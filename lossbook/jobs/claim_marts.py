"""The main batch job: profile the sources, validate the claim fact and publish the ten marts.

The fact is never materialized at claim grain. Every mart is built from one of two pre-aggregations:

* by product version, country, status and month, which needs no customer join or large shuffle;
* by customer, country and product, aggregated before the customer join to mitigate skew: an account
  with a third of all claims is reduced to a few rows.

A third scan validates the claims, and is the only one that shuffles claim ids.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when

from lossbook.functions.money import money_sum
from lossbook.functions.ratios import sum_or_zero
from lossbook.marts.customers import aggregate_by_customer
from lossbook.marts.definitions import MARTS, in_portfolio
from lossbook.marts.tallies import aggregate_counters, add_counters
from lossbook.operators.reshape import union_reports, union_all
from lossbook.plans.customers import conform_customers
from lossbook.plans.fact import claims_with_versions
from lossbook.quality import profiles
from lossbook.quality.gate import QualityReport, enforce_quality_gate
from lossbook.rules import DEFAULT_RULES, HEALTH_LIFE, BusinessRules, load_rules
from lossbook.runtime.scratch import cached
from lossbook.runtime.session import run_concurrently
from lossbook.runtime.storage import join_path
from lossbook.sources import schemas
from lossbook.sources.tables import read_source

log = logging.getLogger(__name__)

_PRODUCT_VERSION_COLUMNS = (
    "product_code",
    "product_name",
    "product_version",
    "risk_category",
)
_PRODUCT_GRAIN = (
    *_PRODUCT_VERSION_COLUMNS,
    "avg_premium",
    "commission_rate",
    "claim_country",
    "status",
    "month",
)
_CUSTOMER_MARTS = ("customer_tier_summary", "customer_summary", "health_life_portfolio")


@dataclass(frozen=True)
class PreparedMarts:
    """Marts whose fact passed the quality gate, along with the source and fact profiles."""

    marts: dict[str, DataFrame]
    quality: QualityReport


def run_claim_marts(
    spark: SparkSession,
    claims_path: str,
    customers_path: str,
    products_path: str,
    output_root: str,
    rules_path: str | None = None,
) -> QualityReport:
    """Read the three Parquet sources and optional rules file, then run :func:`refresh_marts`."""
    rules = load_rules(rules_path)
    return refresh_marts(
        read_source(spark, claims_path, schemas.CLAIMS),
        read_source(spark, customers_path, schemas.CUSTOMERS),
        read_source(spark, products_path, schemas.PRODUCTS),
        output_root,
        rules,
    )


def refresh_marts(
    claims: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    output_root: str,
    rules: BusinessRules = DEFAULT_RULES,
) -> QualityReport:
    """Overwrite the ten marts under ``output_root`` and return the quality profiles.

    Raises :class:`~lossbook.quality.gate.QualityGateError` before anything is written if the fact
    does not contain each claim exactly once. The job is safe to rerun after any failure.
    """
    with prepare_marts(claims, customers, products, rules) as prepared:
        publish_marts(claims.sparkSession, prepared.marts, output_root)
    return prepared.quality


@contextmanager
def prepare_marts(
    claims: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> Iterator[PreparedMarts]:
    """Profile and validate the data, then yield marts whose inputs stay cached until exit."""
    counters = add_counters(claims_with_versions(claims, products), rules)
    by_product = aggregate_counters(counters, *_PRODUCT_GRAIN)
    by_customer = _aggregate_by_customer(counters, conform_customers(customers), rules)
    # Unlike writing to files, caching preserves the partitioning by customer, which two marts reuse.
    with cached(by_customer), cached(by_product):
        quality = _build_quality_report(
            claims.sparkSession,
            profiles.profile_claims_and_fact(claims, products, by_customer, rules),
            profiles.profile_customers(customers, rules),
            profiles.products_profile(products),
        )
        enforce_quality_gate(quality)
        marts = {
            name: mart.build(
                by_customer if name in _CUSTOMER_MARTS else by_product, rules
            )
            for name, mart in MARTS.items()
        }
        yield PreparedMarts(marts, quality)


def publish_marts(
    spark: SparkSession, marts: Mapping[str, DataFrame], output_root: str
) -> None:
    """Overwrite one Parquet directory per mart."""

    def write_mart(name: str) -> None:
        marts[name].write.parquet(join_path(output_root, name), mode="overwrite")
        log.info("published %s", name)

    run_concurrently(spark, {name: partial(write_mart, name) for name in marts})


def published_totals(spark: SparkSession, output_root: str) -> DataFrame:
    """Compute control totals from each mart's files. They must match, except for the portfolios."""

    def read_measures(name: str) -> DataFrame:
        count_col = (
            "total_claims" if "total_claims" in MARTS[name].measures else "claim_count"
        )
        reader = spark.read.schema(f"{count_col} bigint, total_claim_amount double")
        return reader.parquet(join_path(output_root, name)).toDF("claims", "amount")

    measures = union_reports("mart", {name: read_measures(name) for name in MARTS})
    return (
        union_all([measures, _mart_names(spark)])
        .groupBy("mart")
        .agg(
            lit(True).alias("written"),
            count("claims").alias("row_count"),
            sum_or_zero("claims").alias("claim_count"),
            money_sum("amount").alias("total_claim_amount"),
        )
    )


def gate_failure_totals(spark: SparkSession) -> DataFrame:
    """Return placeholder rows in the :func:`published_totals` schema for a quality gate failure."""
    return _mart_names(spark).select(
        "mart",
        lit(False).alias("written"),
        lit(None).cast("bigint").alias("row_count"),
        lit(None).cast("bigint").alias("claim_count"),
        lit(None).cast("double").alias("total_claim_amount"),
    )


def _mart_names(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(MARTS))).alias("mart")
    )


def _aggregate_by_customer(
    counters: DataFrame, customer_dim: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Aggregate by customer and country; only health and life need a product-by-tier breakdown."""
    is_health_life = in_portfolio(HEALTH_LIFE, rules)
    product_cols = {
        name: when(is_health_life, col(name))
        for name in ("product_code", "product_name")
    }
    joined = aggregate_by_customer(
        counters.withColumns(product_cols), customer_dim, "claim_country", *product_cols
    )
    return joined.drop("customer_country", "registration_date")


def _build_quality_report(
    spark: SparkSession,
    claims_and_fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> QualityReport:
    queries = {"both": claims_and_fact, "customers": customers, "products": products}
    rows = run_concurrently(
        spark, {name: profile.first for name, profile in queries.items()}
    )
    combined_row = rows.pop("both")
    rows = {"claims": combined_row.claims, **rows, "fact": combined_row.fact}
    quality = {name: row.asDict() for name, row in rows.items()}
    for name, profile in quality.items():
        log.info("%s profile: %s", name, profile)
    return quality
