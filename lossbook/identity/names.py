"""Exact and fuzzy (single-edit) matching of customer names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
)

from lossbook.functions.names import CANONICAL_PREFIX, normalize_name
from lossbook.operators.components import connected_components, build_edges_by_key
from lossbook.operators.joins import lookup
from lossbook.operators.similarity import find_one_edit_pairs
from lossbook.plans.customers import get_known_customer_ids
from lossbook.runtime.scratch import materialize

# Shorter names are mostly placeholders and cannot identify a customer.
MIN_NAME_LENGTH = 5


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Return each customer id with its cluster id (the minimum member id) and cluster size.

    Two ids are linked if they have records with the same name and registration date. Clusters are
    the connected components of the resulting graph, which contains only linked ids.
    """
    match_keys = ["name", "registration_date"]
    edges = build_edges_by_key(
        _prepare_name_records(customers, "registration_date"), match_keys, "customer_id"
    )
    components = connected_components(edges, "customer_id", "lowest")
    sizes = components.groupBy("component").agg(count("*").alias("size"))
    clusters = materialize(lookup(components, sizes, ["component"], "inner"))
    return (
        get_known_customer_ids(customers)
        .join(clusters, col("customer_id") == col("node"), "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def near_matches(customers: DataFrame) -> DataFrame:
    """Return id pairs with the same country and registration date and names within one edit.

    Canonical names are excluded because those of neighbouring ids differ by a single digit. Names
    are matched before ids are joined back, which avoids generating pairs that are not returned.
    """
    blocking_keys = ["country", "registration_date"]
    join_keys = [*blocking_keys, "name"]
    is_non_canonical = ~col("name").startswith(CANONICAL_PREFIX.lower())
    records = materialize(
        _prepare_name_records(customers, *blocking_keys)
        .filter(is_non_canonical)
        .distinct()
    )
    name_counts = materialize(records.groupBy(join_keys).agg(count("*").alias("ids")))

    exact_pairs = name_counts.filter(col("ids") > 1).select(
        *join_keys, col("name").alias("other_name")
    )
    fuzzy_pairs = find_one_edit_pairs(name_counts, blocking_keys, "name").toDF(
        *exact_pairs.columns
    )
    left_matches = materialize(
        lookup(
            records, materialize(exact_pairs.union(fuzzy_pairs)), join_keys, "inner"
        ).select(
            *blocking_keys,
            col("other_name").alias("name"),
            col("customer_id").alias("other_id"),
            (col("name") != col("other_name")).cast("int").alias("distance"),
        )
    )
    id_cols = ("customer_id", "other_id")
    return (
        lookup(
            left_matches,
            records,
            join_keys,
            "inner",
            where=col(id_cols[0]) != col(id_cols[1]),
        )
        .groupBy(
            least(*id_cols).alias("customer_id_a"),
            greatest(*id_cols).alias("customer_id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def _prepare_name_records(customers: DataFrame, *columns: str) -> DataFrame:
    """Normalize names, dropping records with a short name or a null id, name or given column."""
    records = customers.dropna(subset=["customer_id", *columns])
    return records.select(
        "customer_id", *columns, normalize_name("name").alias("name")
    ).filter(char_length("name") >= MIN_NAME_LENGTH)
