"""Validate claim feed messages and quarantine the invalid ones."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, when

from lossbook.operators.reshape import union_all
from lossbook.quality.checks import build_claim_checks
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.session import run_concurrently
from lossbook.runtime.storage import join_path

# Subdirectories of the output root.
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def quarantine_feed(
    claim_updates: DataFrame, root: str, rules: BusinessRules = DEFAULT_RULES
) -> None:
    """Split the feed into accepted and quarantined messages, overwriting both outputs.

    Messages are deduplicated and written unchanged with a ``deliveries`` count. Quarantined ones
    also get ``reasons``. Spark pushes filters below the aggregation, so each is shuffled only once.
    """
    messages = claim_updates.groupBy(claim_updates.columns).agg(
        count("*").alias("deliveries")
    )
    reasons = _violated_rules(rules)
    outputs = {
        ACCEPTED: messages.filter(reasons == ""),
        QUARANTINED: messages.filter(reasons != "").withColumn("reasons", reasons),
    }
    write_tasks = {
        folder: partial(df.write.parquet, join_path(root, folder), mode="overwrite")
        for folder, df in outputs.items()
    }
    run_concurrently(claim_updates.sparkSession, write_tasks)


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Read the validation result of each stored message."""
    messages = union_all(
        spark.read.parquet(join_path(root, folder)).withColumn(
            "accepted", lit(is_accepted)
        )
        for folder, is_accepted in ((ACCEPTED, True), (QUARANTINED, False))
    )
    return messages.select("update_id", "claim_id", "deliveries", "accepted", "reasons")


def _violated_rules(rules: BusinessRules) -> Column:
    """Return the comma-separated names of the rules that a message violates."""
    checks = build_claim_checks(rules)
    violations = {
        "NULL_CLAIM_ID": col("claim_id").isNull(),
        "NEGATIVE_AMOUNT": checks["negative_claim_amounts"],
        "INVALID_STATUS": checks["invalid_status"],
        "INVALID_CLAIM_TYPE": checks["invalid_claim_type"],
    }
    return concat_ws(
        ",", *[when(check, reason) for reason, check in violations.items()]
    )
