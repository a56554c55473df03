"""Customer-level analyses. Claims are aggregated per customer before ranking or sorting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    date_sub,
    desc,
    greatest,
    lag,
    lit,
    row_number,
    unix_date,
    when,
    year,
)

from lossbook.functions.money import from_cents, money_sum, rounded_cents, to_cents
from lossbook.functions.ratios import sum_or_zero
from lossbook.operators.joins import join_as_of, lookup
from lossbook.operators.ordered import with_running_totals
from lossbook.plans.customers import conform_customers
from lossbook.plans.fact import prepare_claims, reported_tier
from lossbook.plans.feeds import build_tier_states
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import materialize


def top_claimants(
    claims: DataFrame,
    customers: DataFrame,
    top_n: int = 10,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the customers with the highest approved amounts in each country of loss.

    The rank filter lets each task emit only its local top N, so the largest country is never
    shuffled in full to a single task. Only the top customers' records are conformed.
    """
    rank_window = Window.partitionBy("claim_country").orderBy(
        desc("cents"), "customer_id"
    )
    top_ranked = materialize(
        prepare_claims(claims)
        .filter(col("status") == rules.approved)
        .dropna(subset=["customer_id", "claim_amount"])
        .groupBy("claim_country", "customer_id")
        .agg(
            count("*").alias("claim_rows"),
            money_sum("claim_amount").alias("approved_amount"),
        )
        .withColumn("cents", rounded_cents("approved_amount"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
    )
    top_customers = lookup(
        customers, top_ranked, ["customer_id"], "left_semi", few_keys=True
    )
    return top_ranked.join(
        conform_customers(top_customers), "customer_id", "left"
    ).select(
        "claim_country",
        col("position").cast("bigint"),
        "customer_id",
        col("name").alias("customer_name"),
        "tier",
        "claim_rows",
        "approved_amount",
    )


def concentration(claims: DataFrame) -> DataFrame:
    """Rank all claimants by descending claimed amount, with the cumulative share of the total."""
    customer_totals = (
        claims.filter(col("customer_id").isNotNull() & (col("claim_amount") > 0))
        .groupBy("customer_id")
        .agg(money_sum("claim_amount").alias("claimed_amount"))
    )
    order_by = [rounded_cents("claimed_amount").desc(), "customer_id"]
    values = {"rows": lit(1), "cents": to_cents("claimed_amount")}
    position = col("rows_through")
    return with_running_totals(customer_totals, [], order_by, values).select(
        "customer_id",
        "claimed_amount",
        position.alias("position"),
        (col("cents_through") / col("cents_total")).alias("cumulative_share"),
        ceil(100 * position / col("rows_total")).cast("int").alias("percentile"),
    )


def cohort_frequency(claims: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute claims per customer by registration year and calendar years since registration."""
    registrations = conform_customers(customers).select(
        "customer_id", "registration_date"
    )
    registrations = materialize(registrations.dropna())
    cohort = year("registration_date")
    cohort_sizes = registrations.groupBy(cohort.alias("cohort_year")).agg(
        count("*").alias("cohort_customers")
    )
    is_registered = col("claim_date") >= col("registration_date")
    cohort_activity = (
        lookup(
            prepare_claims(claims),
            registrations,
            ["customer_id"],
            "inner",
            where=is_registered,
        )
        .groupBy(
            cohort.alias("cohort_year"),
            (year("claim_date") - cohort).alias("years_since"),
        )
        .agg(
            count("*").alias("claim_rows"),
            count_distinct("customer_id").alias("claimants"),
            money_sum("claim_amount").alias("total_claim_amount"),
        )
    )
    return cohort_activity.join(cohort_sizes, "cohort_year").select(
        "cohort_year",
        "years_since",
        "cohort_customers",
        "claim_rows",
        "claimants",
        "total_claim_amount",
        (col("claim_rows") / col("cohort_customers")).alias("claims_per_customer"),
    )


def claim_velocity(claims: DataFrame) -> DataFrame:
    """Compute the rolling 90-day claim count and amount for each customer and claim day."""
    cents = when(col("claim_amount") > 0, to_cents("claim_amount"))
    daily_totals = (
        claims.dropna(subset=["customer_id", "claim_date"])
        .groupBy("customer_id", unix_date(col("claim_date").cast("date")).alias("day"))
        .agg(count("*").alias("day_claims"), sum_or_zero(cents).alias("cents"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    window_90d = customer_window.rangeBetween(-89, 0)
    return daily_totals.select(
        "customer_id",
        date_from_unix_date("day").alias("claim_day"),
        "day_claims",
        F.sum("day_claims").over(window_90d).alias("claims_90d"),
        from_cents(F.sum("cents").over(window_90d)).alias("amount_90d"),
        (col("day") - lag("day").over(customer_window)).alias("days_since_previous"),
    )


def tier_migration(
    claims: DataFrame,
    customers: DataFrame,
    customer_updates: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate claims by the customer's tier as of the loss date and their current tier.

    Tiers do not change before the feed starts, so each customer's earlier claims form one group.
    """
    day = col("claim_date").cast("date")
    day_before_feed = customer_updates.agg(date_sub(F.min("updated_at"), 1)).scalar()
    clamped = claims.withColumn(
        "day", when(day.isNotNull(), greatest(day, day_before_feed))
    )
    daily_totals = clamped.groupBy("customer_id", "day").agg(
        count("*").alias("rows"),
        F.sum(to_cents("claim_amount")).alias("cents"),
        count_if(col("status") == rules.approved).alias("approved"),
    )
    with_tiers = join_as_of(
        daily_totals,
        build_tier_states(customers, customer_updates),
        "customer_id",
        "day",
    ).withColumn("tier", when(col("day").isNotNull(), col("then.tier")))
    return with_tiers.groupBy(
        reported_tier(rules).alias("tier_at_claim"),
        reported_tier(rules, "now.tier").alias("current_tier"),
    ).agg(
        F.sum("rows").alias("claim_rows"),
        from_cents(F.sum("cents")).alias("total_claim_amount"),
        F.sum("approved").alias("approved_claims"),
    )
