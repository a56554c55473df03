"""Month-end close: roll incurred claim cost forward from opening to closing balance.

The ledger records each claim's movements per month. Balances are computed independently, from the
validity interval of each claim state, and must reconcile with the ledger.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from lossbook.functions.dates import month_label, month_number
from lossbook.functions.money import from_cents, to_cents
from lossbook.functions.ratios import sum_or_zero
from lossbook.operators.reshape import named, union_all
from lossbook.operators.survivors import last_row_per_key
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import materialize
from lossbook.runtime.storage import join_path
from lossbook.sources.schemas import MESSAGE_ORDER

MOVEMENTS = ("new", "released", "reinstated", "revised")
_LINES = ("opening", *MOVEMENTS, "closing")


class ReconciliationError(RuntimeError):
    """Raised when an opening balance plus ledger movements does not equal the closing balance."""


def close_months(
    claims: DataFrame,
    claim_updates: DataFrame,
    root: str,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Close every month of the feed, and return the roll-forward per month and claim type.

    Approved and pending claims are booked. ``ledger`` and ``roll_forward`` under ``root`` are
    fully overwritten, so reruns are idempotent. The roll-forward is only written if the stored
    ledger reconciles with every balance.
    """
    spark = claims.sparkSession
    booking_cols = {
        "booked": col("status").isin(rules.approved, rules.pending).eqNullSafe(True),
        "cents": coalesce(to_cents("claim_amount"), lit(0.0)),
    }
    messages = claim_updates.withColumns(
        {**booking_cols, "month": month_number("updated_at")}
    )
    states = materialize(_month_end_states(messages))
    first_states = states.filter(col("previous").isNull()).select(
        "claim_id", col("month").alias("until"), col("booked").alias("stays_booked")
    )
    grouped = claims.withColumns(booking_cols).groupBy(
        "claim_id", "claim_type", "booked"
    )
    extract = grouped.agg(F.sum("cents").alias("cents")).join(
        first_states, "claim_id", "left"
    )
    extract = materialize(extract)

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(join_path(root, name), mode="overwrite")
        return spark.read.parquet(join_path(root, name))

    ledger = write_and_reload(_ledger(states, extract), "ledger")
    movements = ledger.withColumns(
        {"line": col("movement"), "cents": to_cents("amount")}
    )
    month_range = messages.agg(F.min("month"), F.max("month")).first()
    line_items = union_all(
        [movements, _balances(union_all([states, extract]), *month_range)]
    )
    totals = {
        line: sum_or_zero(when(col("line") == line, col("cents"))) for line in _LINES
    }
    roll_forward = materialize(
        line_items.groupBy("close_month", "claim_type").agg(*named(totals))
    )
    _reconcile(roll_forward)
    amounts = {f"{line}_amount": F.round(from_cents(line), 2) for line in _LINES}
    return write_and_reload(
        roll_forward.select("close_month", "claim_type", *named(amounts)),
        "roll_forward",
    )


def _month_end_states(messages: DataFrame) -> DataFrame:
    """Return each claim's month-end states, with the previous state and the next state's month."""
    state_cols = ("claim_type", "booked", "cents")
    keyed_messages = messages.filter(col("claim_id").isNotNull())
    projected = keyed_messages.select("claim_id", "month", *MESSAGE_ORDER, *state_cols)
    claim_window = Window.partitionBy("claim_id").orderBy("month")
    return last_row_per_key(projected, ["claim_id", "month"], MESSAGE_ORDER).select(
        "claim_id",
        "month",
        *state_cols,
        lag(struct(*state_cols)).over(claim_window).alias("previous"),
        lead("month").over(claim_window).alias("until"),
    )


def _ledger(states: DataFrame, extract: DataFrame) -> DataFrame:
    """Build the ledger: each state change reverses any prior booking and posts any new one."""
    previous = col("previous")
    true_lit = lit(True)
    superseded = extract.filter(col("until").isNotNull())
    initial_flags = superseded.groupBy("claim_id").agg(
        F.max("booked").alias("first_booked")
    )
    was_booked = coalesce(previous.booked, "first_booked")
    bookings = states.filter("booked").join(initial_flags, "claim_id", "left")
    entries = [
        bookings.select(
            "month", "claim_id", "claim_type", "cents", was_booked, true_lit
        ),
        states.filter(previous.booked).select(
            "month",
            "claim_id",
            previous.claim_type,
            -previous.cents,
            true_lit,
            "booked",
        ),
        superseded.filter("booked").select(
            "until", "claim_id", "claim_type", -col("cents"), true_lit, "stays_booked"
        ),
    ]
    columns = ("month", "claim_id", "claim_type", "cents", "was_booked", "is_booked")
    movement = (
        when(col("was_booked").isNull(), "new")
        .when(~col("is_booked"), "released")
        .when(~col("was_booked"), "reinstated")
        .otherwise("revised")
    )
    return union_all(df.toDF(*columns) for df in entries).select(
        month_label("month").alias("close_month"),
        "claim_id",
        "claim_type",
        movement.alias("movement"),
        from_cents("cents").alias("amount"),
    )


def _balances(states: DataFrame, first: int | None, last: int | None) -> DataFrame:
    """Compute monthly opening and closing balances, using the extract as the initial state."""
    first, last = (lit(month).cast("int") for month in (first, last))
    validity = {
        "since": coalesce("month", first - 1),
        "until": coalesce("until", last + 1),
    }
    by_interval = states.filter("booked").groupBy("claim_type", *named(validity))
    month_end_balances = by_interval.agg(F.sum("cents").alias("cents")).withColumn(
        "month", explode(sequence("since", col("until") - 1))
    )
    return union_all(
        month_end_balances.filter(month.between(first, last)).withColumns(
            {"close_month": month_label(month), "line": lit(line)}
        )
        for line, month in (("opening", col("month") + 1), ("closing", col("month")))
    )


def _reconcile(roll_forward: DataFrame) -> None:
    discrepancy = sum(map(col, MOVEMENTS), col("opening")) - col("closing")
    # Floating-point sums lose precision above 2**53 cents.
    tolerance = 0.5 + 1e-12 * greatest(*map(F.abs, _LINES))
    if mismatch := roll_forward.filter(F.abs(discrepancy) > tolerance).first():
        raise ReconciliationError(
            f"the ledger does not reconcile, in cents: {mismatch.asDict()}"
        )
