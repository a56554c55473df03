"""Label validation, fold assignment and bounded sampling for classifier training."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    xxhash64,
)

from lossbook.runtime.scratch import materialize

# Maximum number of labels for which the ids are broadcast.
MAX_BROADCAST_LABELS = 1_000_000

_HASH_RANGE = 2**62


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Return the CRC-32 of the id string modulo ``num_folds``, a split other tools can reproduce.

    A null id is treated as an empty string, which maps to fold 0.
    """
    return (
        crc32(coalesce(col(id_col).cast("string"), lit("")).cast("binary")) % num_folds
    )


def get_valid_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``id``, dropping nulls, other values and conflicting labels."""
    raw_labels = labels.select(
        col(id_col).alias("id"), col(label_col).try_cast("double").alias("value")
    )
    return (
        raw_labels.filter(col("id").isNotNull() & col("value").isin(0, 1))
        .groupBy("id")
        .agg(avg("value").alias("value"))
        .filter(col("value").isin(0, 1))
        .select("id", col("value").cast("int").alias("label"))
    )


def skip_unlabelled(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Filter out unlabelled documents early to avoid processing rows a later join would drop.

    Text is never shuffled: if there are too many labels to broadcast, all documents are returned.
    """
    if labels.count() > MAX_BROADCAST_LABELS:
        return docs
    return docs.join(broadcast(labels.select(id_col)), id_col, "left_semi")


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Return the ``id``, full ``text`` and ``label`` of at most ``max_rows`` labelled documents.

    Ids are sampled by hash, so the result is independent of partitioning. Sampling precedes the
    join, so only sampled texts are shuffled. Labels with no matching document do not count towards
    the limit. If an id has several texts, the lexicographically smallest is used.
    """
    doc_ids = skip_unlabelled(docs.select(id_col), labels, id_col).distinct().toDF("id")
    matched_labels = materialize(
        get_valid_labels(labels, id_col, label_col).join(doc_ids, "id", "left_semi")
    )
    id_hash = pmod(xxhash64("id"), lit(_HASH_RANGE))
    # Downsample first so that each partition does not send ``max_rows`` ids to the final sort.
    fraction = min(1.0, (1.1 * max_rows + 100) / max(matched_labels.count(), 1))
    sampled_labels = (
        matched_labels.filter(id_hash < int(fraction * _HASH_RANGE))
        .orderBy(id_hash, "id")
        .limit(max_rows)
    )
    text = coalesce(col(text_col).cast("string"), lit(""))
    return (
        docs.select(col(id_col).alias("id"), text.alias("text"))
        .join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )


def probability(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed so that empty input gives a probability of 1/3."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1.0)))
