"""Monte Carlo simulation of the random variation in annual approved losses."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    year,
)

from lossbook.functions.money import money_sum_or_zero
from lossbook.operators.reshape import union_all
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import materialize

# Distribute equal losses across tasks in batches of this size to avoid skew, since a single amount
# may account for a third of all losses.
_TRIAL_BATCH_SIZE = 1000


def simulate_years(
    claims: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
    trials: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return the loss count, total, maximum and rank for each claim type and simulated year.

    Each historical loss recurs a Poisson number of times per year, with mean 1 / years of history.
    One count is sampled for all trials combined, and each occurrence is assigned to a random trial.
    Random draws are content hashes, so they do not depend on partitioning or task retries.
    Occurrences are aggregated map-side and never shuffled.
    """
    is_approved = (col("status") == rules.approved) & (col("claim_amount") > 0)
    losses = claims.filter(is_approved & col("claim_date").isNotNull())
    history_years = losses.select(year("claim_date")).distinct().count()
    amount_counts = materialize(losses.groupBy("claim_type", "claim_amount").count())

    batches = amount_counts.withColumn(
        "first", explode(sequence(lit(1), "count", lit(_TRIAL_BATCH_SIZE)))
    )
    copy_index = explode(
        sequence("first", least("count", col("first") + _TRIAL_BATCH_SIZE - 1))
    )
    num_partitions = int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    occurrences = (
        batches.repartition(num_partitions, "claim_amount", "first")
        .withColumn("copy", copy_index)
        .withColumn("draw", xxhash64(lit(seed), "claim_type", "claim_amount", "copy"))
        .withColumn("times", _poisson(col("draw"), trials / max(history_years, 1)))
        .filter(col("times") > 0)
        .withColumn("occurrence", explode(sequence(lit(1), "times")))
        .withColumn(
            "trial", pmod(xxhash64("draw", "occurrence"), trials).cast("int") + 1
        )
    )
    trial_ids = explode(sequence(lit(1), lit(trials)))
    trial_grid = (
        amount_counts.select("claim_type").distinct().withColumn("trial", trial_ids)
    )
    rank_window = Window.partitionBy("claim_type").orderBy(desc("total_loss"), "trial")
    return (
        union_all([occurrences, trial_grid])
        .groupBy("claim_type", "trial")
        .agg(
            count("claim_amount").alias("claim_count"),
            money_sum_or_zero("claim_amount").alias("total_loss"),
            coalesce(F.max("claim_amount"), lit(0.0)).alias("largest_loss"),
        )
        .withColumn("loss_rank", row_number().over(rank_window))
    )


def _poisson(hash_value: Column, mean: float) -> Column:
    """Sample a Poisson count from a 64-bit hash using the inverse CDF."""
    half_width = 8 * math.sqrt(mean) + 15
    counts = range(max(0, math.floor(mean - half_width)), math.ceil(mean + half_width))
    pmf = (math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in counts)
    cdf = lit(list(accumulate(pmf)))
    uniform = hash_value / 2.0**64 + 0.5
    return counts[0] + size(F.filter(cdf, lambda p: p < uniform))
