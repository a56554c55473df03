"""The claims for BI tools: a narrow fact with customer, product and calendar dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    explode,
    month,
    quarter,
    sequence,
    weekday,
    year,
)

from lossbook.functions.money import money_sum
from lossbook.operators.joins import lookup
from lossbook.operators.ordered import with_row_number
from lossbook.operators.reshape import named, union_reports, union_all
from lossbook.plans.customers import conform_customers
from lossbook.plans.fact import prepare_claims
from lossbook.plans.products import join_effective_versions, prepare_products
from lossbook.quality.gate import enforce_quality_gate
from lossbook.quality.profiles import profile_facts
from lossbook.runtime.scratch import materialize
from lossbook.runtime.session import run_concurrently
from lossbook.runtime.storage import join_path

# The key of the member that stands for an unmatched customer or product, or a missing date.
UNKNOWN_KEY = 0
# Each dimension, with the columns that identify a member and their names in the usage report.
DIMENSIONS = {
    "customer": {"customer_id": "customer_id"},
    "product": {"product_code": "product_code", "product_version": "version"},
    "calendar": {"day": "day"},
}
USAGE_COLUMNS = (
    "dimension string, member_key long, is_unknown boolean, customer_id long, product_code string, "
    "product_version long, day date, claim_rows long, total_claim_amount double"
)


class IntegrityError(RuntimeError):
    """A key of the stored fact does not find exactly one member."""


def publish_star(
    claims: DataFrame, customers: DataFrame, products: DataFrame, root: str
) -> None:
    """Replace ``fact`` and the three dimensions under ``root``.

    Members are numbered from 1 in the order of their content, so the order of the input changes no
    key. Raises :class:`~lossbook.quality.gate.GateError` before anything is written if the fact
    would not hold each claim exactly once.
    """
    spark = claims.sparkSession
    profile = profile_facts(claims, customers, {"products": products}).first()
    enforce_quality_gate({"fact": profile.asDict()})
    dated = prepare_claims(claims)
    days = dated.agg(sequence(F.min("claim_date"), F.max("claim_date")).alias("days"))
    parts = {part.__name__: part("day") for part in (year, quarter, month, weekday)}
    members = {
        "customer": (conform_customers(customers), ["customer_id"]),
        "product": (prepare_products(products).distinct(), products.columns),
        "calendar": (
            days.select(explode("days").alias("day")).withColumns(parts),
            ["day"],
        ),
    }

    def publish(name: str) -> DataFrame:
        (rows, order), key = members[name], f"{name}_key"
        numbered = with_row_number(rows, [], list(map(asc, order)))
        unknown = spark.range(UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1).toDF(key)
        dimension = union_all([unknown, numbered.withColumnRenamed("position", key)])
        dimension.write.parquet(join_path(root, name), mode="overwrite")
        return spark.read.parquet(join_path(root, name))

    stored = run_concurrently(
        spark, {name: partial(publish, name) for name in DIMENSIONS}
    )
    versions = stored["product"].select(
        "product_key",
        col("product_code").alias("claim_type"),
        *named(
            {f"product_{name}": col(name) for name in ("effective_date", "end_date")}
        ),
    )
    calendar = stored["calendar"].select("calendar_key", col("day").alias("claim_date"))
    fact = lookup(
        dated, stored["customer"].select("customer_id", "customer_key"), ["customer_id"]
    )
    fact = lookup(
        join_effective_versions(fact, versions), calendar, ["claim_date"], few_keys=True
    )
    fact = fact.fillna(UNKNOWN_KEY, [f"{name}_key" for name in DIMENSIONS])
    fact.write.parquet(join_path(root, "fact"), mode="overwrite")


def member_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every stored member with the claims that refer to it, once all keys prove to resolve."""
    fact = spark.read.parquet(join_path(root, "fact"))

    def usage(name: str) -> DataFrame:
        key = col(f"{name}_key").alias("member_key")
        identity = {shown: F.max(column) for shown, column in DIMENSIONS[name].items()}
        stored = spark.read.parquet(join_path(root, name))
        members = stored.groupBy(key).agg(count("*").alias("members"), *named(identity))
        used = fact.groupBy(key).agg(
            count("*").alias("claim_rows"),
            money_sum("claim_amount").alias("total_claim_amount"),
        )
        return members.join(used, "member_key", "full").fillna(
            0, ["members", "claim_rows"]
        )

    report = materialize(
        union_reports("dimension", {name: usage(name) for name in DIMENSIONS})
    )
    if broken := report.filter(col("members") != 1).first():
        key = f"{broken.dimension} key {broken.member_key}"
        raise IntegrityError(f"{broken.members} members have the {key}")
    return report.select(
        "dimension",
        "member_key",
        (col("member_key") == UNKNOWN_KEY).alias("is_unknown"),
        *(shown for identity in DIMENSIONS.values() for shown in identity),
        "claim_rows",
        "total_claim_amount",
    )
