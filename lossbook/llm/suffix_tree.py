"""A probabilistic suffix tree stored in DataFrames (Ron, Singer and Tishby, 1996).

Each state is a context of preceding tokens. Its parent is the same context without the oldest
token, and the root is the empty context. A sufficiently frequent context becomes a state only if
its next-token distribution diverges from its parent's. A token is predicted by the longest state
that is a suffix of the preceding text.

Each state is stored as a delta from its parent. A token's log probability is the root's, plus the
``log_backoff`` of every context that ends just before it, plus the ``log_gain`` of every stored
sequence that ends with it. Logarithms are base 10.
"""

import sys
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, log10, substring_index, when

from lossbook.llm.sequences import SEPARATOR
from lossbook.operators.joins import lookup
from lossbook.runtime.scratch import materialize


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing and pruning parameters for the next-token distributions.

    ``discount`` is subtracted from each count, and ``prior_tokens`` pseudo-counts are added
    according to the parent distribution. A context is retained if its count times its
    Kullback-Leibler divergence from its parent, in nats, exceeds ``divergence`` per stored
    probability.
    """

    discount: float = 0.75
    prior_tokens: float = 5.0
    divergence: float = 2.0


@dataclass(frozen=True)
class SuffixTree:
    """The context and sequence tables of a suffix tree, and its maximum context length.

    Both tables have a token ``sequence`` and its ``count``. ``contexts`` adds ``log_backoff``, and
    ``sequences`` (a context plus its next token) adds ``log_gain``. Both values are 0 if the
    context is not ``retained``.
    """

    contexts: DataFrame
    sequences: DataFrame
    depth: int

    def weights(self) -> DataFrame:
        """Return the score contribution per occurrence of each ``sequence``, in one or two rows."""
        backoffs = self.contexts.select(
            "sequence", "count", col("log_backoff").alias("weight")
        )
        gains = self.sequences.select("sequence", "count", "log_gain")
        return backoffs.union(gains).filter(col("weight") != 0)


def build_suffix_tree(
    root: DataFrame, levels: Iterable[DataFrame], smoothing: SmoothingConfig
) -> SuffixTree:
    """Build a suffix tree from frequent n-gram counts.

    ``levels`` yields the ``sequence`` and ``count`` of bigrams, then trigrams, and so on. ``root``
    has the same columns for unigrams, plus their ``probability``.
    """
    empty_df = root.select("sequence", "count").limit(0)
    contexts = empty_df.withColumns({"log_backoff": lit(0.0), "retained": lit(False)})
    tree = SuffixTree(contexts, empty_df.withColumn("log_gain", lit(0.0)), 0)
    parent_level = root
    for depth, ngram_counts in enumerate(levels, start=1):
        contexts, parent_level = _build_level(
            ngram_counts, parent_level, depth, smoothing
        )
        tree = SuffixTree(
            tree.contexts.union(contexts.select(tree.contexts.columns)),
            tree.sequences.union(parent_level.select(tree.sequences.columns)),
            depth,
        )
    return tree


def _build_level(
    ngram_counts: DataFrame,
    parent_level: DataFrame,
    depth: int,
    smoothing: SmoothingConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the contexts of ``depth`` tokens and the sequences that extend them by one token."""
    count, mass, parent_prob, total = map(col, ("count", "mass", "inherited", "total"))
    parents = parent_level.select("sequence", "probability").toDF("suffix", "inherited")
    ngrams = ngram_counts.withColumn(
        "suffix", substring_index("sequence", SEPARATOR, -depth)
    )
    ngrams = materialize(
        lookup(ngrams, parents, ["suffix"], "inner").drop("suffix")
    ).withColumns(
        {
            "context": substring_index("sequence", SEPARATOR, depth),
            "mass": count - smoothing.discount + smoothing.prior_tokens * parent_prob,
        }
    )
    context_stats = ngrams.groupBy(col("context").alias("sequence")).agg(
        F.count("*").alias("stored"),
        F.sum(mass).alias("mass"),
        F.sum(parent_prob).alias("inherited"),
        F.sum(mass * log(mass / parent_prob)).alias("surprise"),
    )
    # A stored token's probability is its mass divided by the total for its context.
    backoff_mass = 1 - mass / total
    backoff = backoff_mass / greatest(1 - parent_prob, lit(sys.float_info.epsilon))
    divergence = (col("surprise") - mass * log(total)) / total + backoff_mass * log(
        backoff
    )
    contexts = materialize(
        context_stats.join(parent_level.select("sequence", "count"), "sequence")
        .withColumn("total", count + smoothing.prior_tokens)
        .withColumn(
            "retained", count * divergence > smoothing.divergence * col("stored")
        )
        .withColumn("log_backoff", when(col("retained"), log10(backoff)).otherwise(0.0))
        .select("sequence", "count", "total", "log_backoff", "retained")
    )
    states = contexts.drop("count").withColumnRenamed("sequence", "context")
    probability = when(col("retained"), mass / total).otherwise(parent_prob)
    sequences = lookup(ngrams, states, ["context"], "inner").select(
        "sequence",
        "count",
        probability.alias("probability"),
        (log10(probability / parent_prob) - col("log_backoff")).alias("log_gain"),
    )
    return contexts, materialize(sequences)
