"""Probabilistic record linkage (Fellegi and Sunter, 1969) without generating candidate pairs.

Agreement on a field is evidence that two records belong to the same customer. Its weight increases
with the field's agreement rate among true matches (the m-probability) and with the rarity of the
shared value. The former is estimated from records that share an id, the latter from value
frequencies.

A pair's match weight depends only on the values both records share. Each record can therefore be
assigned, independently, one blocking key per minimal subset of its values that meets the match
threshold. Two records share a key if and only if their pair would meet the threshold, so no manual
blocking rules or candidate limits are needed.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    concat,
    count_if,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_replace,
    sequence,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from lossbook.functions.hashing import row_hash
from lossbook.operators.components import connected_components, build_edges_by_key
from lossbook.operators.joins import lookup
from lossbook.runtime.scratch import materialize
from lossbook.runtime.tasks import limit_task_size
from lossbook.sources.schemas import CUSTOMERS

# Given and family names are compared separately so that a typo affects only one of them.
FIELDS = ("given_name", "family_name", "country", "registration_date", "lifetime_value")


@dataclass(frozen=True)
class LinkageModel:
    """Per-field agreement probabilities for same-customer pairs (m) and random pairs (u)."""

    records: int
    same_customer: tuple[float, ...]
    by_chance: tuple[float, ...]

    def disagreement(self, field: int) -> float:
        """Return the change in log odds when a field differs or is missing."""
        return min(
            0.0, math.log((1 - self.same_customer[field]) / (1 - self.by_chance[field]))
        )

    def gain(self, field: int, frequency: Column) -> Column:
        """Return the log-odds gain of agreement over disagreement, given the value's frequency."""
        agreement_weight = log(
            self.same_customer[field] * self.records / (frequency - 1)
        )
        return agreement_weight - self.disagreement(field)


def link_records(
    customers: DataFrame, min_probability: float = 0.9, duplicate_rate: float = 0.05
) -> DataFrame:
    """Return each distinct customer record with its resolved ``entity``.

    Records with the same id always belong to the same entity. ``resolved_customer_id`` is the
    entity's minimum id, if it has one. ``match_probability`` is a lower bound for the record's best
    match to a record that does not share its id, or null if there is no such match.
    ``duplicate_rate`` is the expected fraction of records with such a match.
    """
    # The largest shuffle has one row per field per record.
    with limit_task_size(customers.sparkSession, len(FIELDS) * customers.count()):
        return materialize(
            _resolve_entities(customers, min_probability, duplicate_rate)
        )


def _resolve_entities(
    customers: DataFrame, min_probability: float, duplicate_rate: float
) -> DataFrame:
    records = materialize(_prepare_records(customers))
    values = records.select(
        "record", posexplode("values").alias("field", "value")
    ).dropna()
    value_counts = values.groupBy("field", "value").agg(F.count("*").alias("holders"))
    shared_counts = materialize(value_counts.filter(F.col("holders") > 1))
    model = _learn(records, shared_counts)

    prior = math.log(duplicate_rate / model.records)
    baseline_log_odds = prior + sum(map(model.disagreement, range(len(FIELDS))))
    min_gain = math.log(min_probability / (1 - min_probability)) - baseline_log_odds
    blocking_keys = _build_blocking_keys(
        lookup(values, shared_counts, ["field", "value"], "inner"), model, min_gain
    )
    blocking_keys = materialize(
        blocking_keys.join(records.select("record", "node"), "record")
    )
    edges = materialize(build_edges_by_key(blocking_keys, ["key"], "node"))

    probability = 1 / (1 + exp(-baseline_log_odds - F.max("gain")))
    best_matches = edges.groupBy("record").agg(probability.alias("match_probability"))
    entities = connected_components(edges, "node", "lowest")
    entity = coalesce("component", "node")
    has_id = ~entity["anonymous"]
    entity_id = entity["number"]
    label = when(has_id, concat(lit("id-"), entity_id.cast("string")))
    return (
        lookup(records, entities, ["node"])
        .join(best_matches, "record", "left")
        .select(
            *CUSTOMERS.names,
            label.otherwise(concat(lit("record-"), F.hex(entity_id))).alias("entity"),
            when(has_id, entity_id).alias("resolved_customer_id"),
            "match_probability",
        )
    )


def _prepare_records(customers: DataFrame) -> DataFrame:
    """Deduplicate records and add a record id, per-field hashes and a graph node."""
    clean_name = trim(regexp_replace(lower("name"), r"[^\p{L}\p{N}]+0*", " "))
    given_name, family_name = (get(split(clean_name, " ", 2), i) for i in (0, 1))
    field_hashes = [when(F.col(name).isNotNull(), xxhash64(name)) for name in FIELDS]
    node = struct(
        F.col("customer_id").isNull().alias("anonymous"),
        coalesce("customer_id", "fingerprint").alias("number"),
    )
    return (
        customers.select(CUSTOMERS.names)
        .distinct()
        .withColumns(
            {"given_name": nullif(given_name, lit("")), "family_name": family_name}
        )
        .select(
            *CUSTOMERS.names,
            monotonically_increasing_id().alias("record"),
            row_hash(CUSTOMERS.names).alias("fingerprint"),
            array(*field_hashes).alias("values"),
        )
        .withColumn("node", node)
    )


def _learn(records: DataFrame, shared_counts: DataFrame) -> LinkageModel:
    """Fit the model, sampling one record pair per duplicated id so that no customer dominates."""
    sample_key = struct("fingerprint", "values")
    pairs = records.groupBy("customer_id").agg(
        F.count("*").alias("records"),
        F.min(sample_key).alias("one"),
        F.max(sample_key).alias("other"),
    )
    is_pair = F.col("customer_id").isNotNull() & (F.col("records") > 1)
    agreements = [
        F.col("one.values")[i] == F.col("other.values")[i] for i in range(len(FIELDS))
    ]
    record_count, pair_count, *agreement_counts = pairs.agg(
        F.sum("records"),
        count_if(is_pair),
        *[count_if(is_pair & cond) for cond in agreements],
    ).first()
    record_count = record_count or 1
    u_probability = F.sum(
        F.col("holders") / record_count * ((F.col("holders") - 1) / record_count)
    )
    u_by_field = dict(shared_counts.groupBy("field").agg(u_probability).collect())
    return LinkageModel(
        records=record_count,
        same_customer=tuple(
            (count + 1) / (pair_count + 2) for count in agreement_counts
        ),
        by_chance=tuple(u_by_field.get(field, 0.0) for field in range(len(FIELDS))),
    )


def _build_blocking_keys(
    shared_values: DataFrame, model: LinkageModel, min_gain: float
) -> DataFrame:
    """Build a blocking key for each minimal subset of a record's values that meets ``min_gain``."""
    fields = range(len(FIELDS))

    def pivot_field(field: int, col: Column) -> Column:
        return F.max(when(F.col("field") == field, col))

    def mask_by_subset(prefix: str) -> list[Column]:
        return [
            when(bit_get("subset", lit(i)) == 1, F.col(f"{prefix}{i}")) for i in fields
        ]

    # A value unique to one record has zero gain, so it is never part of a minimal subset.
    gains = [pivot_field(i, model.gain(i, F.col("holders"))) for i in fields]
    pivoted = shared_values.groupBy("record").agg(
        *[pivot_field(i, F.col("value")).alias(f"value{i}") for i in fields],
        *[greatest(gains[i], lit(0.0)).alias(f"gain{i}") for i in fields],
    )
    gain = reduce(
        operator.add, [coalesce(term, lit(0.0)) for term in mask_by_subset("gain")]
    )
    return (
        pivoted.filter(
            reduce(operator.add, [F.col(f"gain{i}") for i in fields]) >= min_gain
        )
        .withColumn("subset", explode(sequence(lit(1), lit(2 ** len(FIELDS) - 1))))
        .withColumn("gain", gain)
        .filter(
            (F.col("gain") >= min_gain)
            & (F.col("gain") - least(*mask_by_subset("gain")) < min_gain)
        )
        .select(
            "record", xxhash64("subset", *mask_by_subset("value")).alias("key"), "gain"
        )
    )
