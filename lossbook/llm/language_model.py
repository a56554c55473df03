"""Score texts with a word-level probabilistic suffix tree trained on a corpus.

Every word of every training text is counted, and the minimum n-gram count does not depend on corpus
size. The vocabulary and the tree therefore grow with the corpus, so both are kept as DataFrames.

A text's score is a sum over its words and n-grams. The most frequent entries are broadcast as an
optimisation. The rest are looked up with a join, unless a membership filter shows that they are not
in the tree. An entry that was rare in training can still be a hot key in the scored texts, so the
join is salted.

The model is sharded for the join. Each batch of texts sends one compressed row of lookup requests
to a shard, which returns one partial sum per text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lossbook.llm.parcels import (
    pack_numbers,
    pack_sequences,
    unpack_numbers,
    unpack_sequences,
)
from lossbook.llm.sequences import (
    END,
    SEPARATOR,
    START,
    Sieve,
    Tokens,
    frequent_sequences,
    hash_sequence,
    lower_words,
    token_hashes,
)
from lossbook.llm.suffix_tree import SmoothingConfig, SuffixTree, build_suffix_tree
from lossbook.llm.text import (
    dictionary_encode,
    counts_to_offsets,
    pieces,
    lookup_indices,
)
from lossbook.llm.workers import prepare_workers
from lossbook.runtime.scratch import materialize, eager_shuffle_cleanup

# Additive smoothing, applied to every token and to one extra token representing all unseen ones.
PSEUDO_COUNT = 0.5
# Maximum number of words and n-grams to broadcast. This only reduces the size of the join.
HEAD_ENTRIES = 500_000
# Approximate join sizing: model entries per task, text bytes per task, and lookups per batch.
SHARD_ENTRIES = 400_000
GROUP_BYTES = 24 * 1024 * 1024
QUESTIONS_AT_ONCE = 1_000_000

_COUNTED_BYTES = 4 * 1024 * 1024
_SCORED_BYTES = 1024 * 1024
_SCORE_TERMS = ("known", "base", "weight")
_NO_TOKEN, _OTHER_TOKEN = -1, -2
_SUMS_SCHEMA = "row long, n_tokens long, known double, base double, weight double"
_LOOKUP_REQUESTS_SCHEMA = (
    "shard long, size long, sequences binary, repeats binary, owners binary"
)


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary (``token``, ``count``), total and distinct token counts, and a suffix tree."""

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    tree: SuffixTree


def fit_language_model(
    docs: DataFrame,
    *,
    max_context: int = 3,
    min_count: int = 5,
    smoothing: SmoothingConfig = SmoothingConfig(),
    text_col: str = "text",
) -> LanguageModel:
    """Fit a model on the full text of every document, lowercasing A-Z and appending an end token.

    Contexts have up to ``max_context`` tokens, including the start token. A (context, next token)
    pair must occur at least ``min_count`` times to be stored. Null texts are treated as empty, and
    duplicate rows are all counted. The texts are scanned once, plus once per context length.
    """
    if not 0 < smoothing.discount < min_count:
        raise ValueError("need 0 < discount < min_count")
    prepare_workers(docs.sparkSession)
    texts = docs.select(col(text_col).cast("string").alias("text"))
    with eager_shuffle_cleanup(docs.sparkSession):
        return _fitted(texts, max_context, min_count, smoothing)


def _fitted(
    texts: DataFrame, max_context: int, min_count: int, smoothing: SmoothingConfig
) -> LanguageModel:
    partial_counts = texts.mapInArrow(_token_counts, "token string, count long")
    vocabulary = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total, distinct = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()

    words = vocabulary.filter(col("count") >= min_count).toDF("sequence", "count")
    start = words.filter(col("sequence") == END).withColumn("sequence", lit(START))
    root = words.union(start).withColumn(
        "probability", _root_probability("count", total, distinct)
    )

    def iter_levels(ngrams: DataFrame) -> Iterator[DataFrame]:
        for length in range(2, max_context + 2):
            yield (
                ngrams := frequent_sequences(texts, ngrams, length, min_count, total)
            )

    return LanguageModel(
        vocabulary,
        total,
        distinct,
        build_suffix_tree(root, iter_levels(root), smoothing),
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``base_score`` is the log10 probability of the whole text under the root (unigram) model, and
    ``score`` is the same under the full tree. ``n_known`` counts tokens seen in training. A null or
    empty text consists of only the end token. Duplicate rows and null ids are scored individually,
    and other columns are ignored. A model fitted on an empty corpus has only the unseen token, so
    it gives every text a score of 0.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with eager_shuffle_cleanup(spark):
        entries = _build_score_entries(model).withColumns(
            {**_score_terms(model), "hash": hash_sequence("sequence")}
        )
        frequent_entries = _most_frequent_entries(entries).select(
            "sequence", "hash", "count", *_SCORE_TERMS
        )
        frequent_table = _FrequentEntryTable(
            frequent_entries.toArrow(), model.tree.depth + 1
        )
        broadcast = spark.sparkContext.broadcast(
            (frequent_table, Sieve.of(model.tree.weights(), model.tokens))
        )

    texts = docs.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    )
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = entries.count() // SHARD_ENTRIES + 1
    target_groups = max(spark.sparkContext.defaultParallelism, text_bytes / GROUP_BYTES)
    num_salts = max(1, round(target_groups / num_shards))
    unseen_log_prob = math.log10(
        PSEUDO_COUNT / _root_total(model.tokens, model.distinct_tokens)
    )
    sums_schema = StructType.fromDDL(_SUMS_SCHEMA).add(
        "id", texts.schema["id"].dataType
    )

    def compute_partial_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for chunk in pieces(batch["text"], _SCORED_BYTES):
                chunk_rows = batch[: len(chunk)]
                batch = batch[len(chunk) :]
                yield from _partial_scores(
                    chunk_rows, Tokens(chunk), *broadcast.value, num_shards
                ).to_batches()
        pa.default_memory_pool().release_unused()

    def resolve_requests(rows: pa.Table, shard: pa.Table) -> pa.Table:
        return _resolve_lookup_requests(rows, shard, unseen_log_prob).select(
            sums_schema.names
        )

    # Sort first so that a retried task assigns the same row ids.
    sorted_texts = texts.sortWithinPartitions(xxhash64("id"), xxhash64("text"))
    rows = (
        sorted_texts.withColumn("row", monotonically_increasing_id())
        .mapInArrow(
            compute_partial_scores,
            StructType([*sums_schema, *StructType.fromDDL(_LOOKUP_REQUESTS_SCHEMA)]),
        )
        .withColumn("_salt", pmod(F.hash("row"), lit(num_salts)))
    )
    salted_entries = entries.select(
        (shiftrightunsigned("hash", 32) % num_shards).alias("shard"),
        explode(sequence(lit(0), lit(num_salts - 1))).alias("_salt"),
        "sequence",
        *_SCORE_TERMS,
    )
    return (
        rows.groupBy("shard", "_salt")
        .cogroup(salted_entries.groupBy("shard", "_salt"))
        .applyInArrow(resolve_requests, sums_schema)
        .groupBy("row")
        .agg(
            first("id", ignorenulls=True).alias("id"),
            F.max("n_tokens").alias("n_tokens"),
            F.sum("known").cast("long").alias("n_known"),
            F.sum("base").alias("base_score"),
            (F.sum("base") + F.sum("weight")).alias("score"),
        )
        .drop("row")
        .withColumnRenamed("id", id_col)
    )


def _root_total(total_tokens: int, distinct_tokens: int) -> float:
    return total_tokens + PSEUDO_COUNT * (distinct_tokens + 1)


def _root_probability(count: str, total_tokens: int, distinct_tokens: int) -> Column:
    return (coalesce(count, lit(0)) + PSEUDO_COUNT) / _root_total(
        total_tokens, distinct_tokens
    )


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield pa.record_batch({"token": [END], "count": [len(batch)]})
        for texts in pieces(batch["text"], _COUNTED_BYTES):
            tokens, counts = lower_words(texts).values.value_counts().flatten()
            yield pa.record_batch({"token": tokens, "count": counts})


def _build_score_entries(model: LanguageModel) -> DataFrame:
    """Return one row per ``sequence`` (a word or longer n-gram) that contributes to a score."""
    words = model.vocabulary.selectExpr(
        "token AS sequence", "count", "count AS word_count"
    )
    entries = words.unionByName(model.tree.weights(), allowMissingColumns=True)
    counts = (F.max(name).alias(name) for name in ("count", "word_count"))
    return materialize(
        entries.groupBy("sequence").agg(*counts, F.sum("weight").alias("weight"))
    )


def _score_terms(model: LanguageModel) -> dict[str, Column]:
    """Return an entry's contributions to the known-token count, base score and tree adjustment."""
    is_word = ~col("sequence").contains(SEPARATOR) & (col("sequence") != START)
    probability = _root_probability("word_count", model.tokens, model.distinct_tokens)
    return {
        "known": col("word_count").isNotNull().cast("byte"),
        "base": when(is_word, log10(probability)).otherwise(0.0),
        "weight": coalesce("weight", lit(0.0)),
    }


def _most_frequent_entries(entries: DataFrame) -> DataFrame:
    """Filter entries by the lowest count threshold that keeps at most ``HEAD_ENTRIES`` of them."""
    remaining = HEAD_ENTRIES
    for count, num_entries in sorted(
        entries.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if (remaining := remaining - num_entries) < 0:
            return entries.filter(col("count") > count)
    return entries


class _FrequentEntryTable:
    """Hash table of frequent entries. On a collision, the rarer entries fall back to the join."""

    def __init__(self, entries: pa.Table, max_length: int) -> None:
        order = pc.sort_indices(
            entries, [("count", "descending"), ("sequence", "ascending")]
        )
        self._places = np.full(4 * len(entries) + 1, -1, np.int32)
        hashes = entries["hash"].take(order).to_numpy().view(np.uint64)
        slots, first_indices = np.unique(hashes % len(self._places), return_index=True)
        self._places[slots[np.argsort(first_indices)]] = np.arange(len(slots))
        stored_entries = entries.take(order.take(np.sort(first_indices)))
        self.terms = {name: stored_entries[name].to_numpy() for name in _SCORE_TERMS}
        self.longest = max_length

        # Store entries as token ids so that n-grams can be compared without building strings.
        tokens = pc.split_pattern(
            stored_entries["sequence"].combine_chunks().cast(pa.string()), SEPARATOR
        )
        token_ids, vocabulary = dictionary_encode(tokens.flatten())
        hash_order = np.argsort(vocabulary_hashes := token_hashes(vocabulary))
        self._names = vocabulary.take(hash_order)
        self._name_hashes = vocabulary_hashes[hash_order]
        token_mask = (
            np.arange(max_length + 1) < pc.list_value_length(tokens).to_numpy()[:, None]
        )
        self._tokens = np.full(
            (len(stored_entries) + 1, max_length + 1), _NO_TOKEN, np.int32
        )
        self._tokens[:-1][token_mask] = np.argsort(hash_order)[token_ids]

    def numbers(self, tokens: Tokens) -> np.ndarray:
        """Map each token to its id in this table, or to ``_OTHER_TOKEN`` if it has none."""
        indices = np.searchsorted(self._name_hashes, tokens.name_hashes)
        candidates = self._names.take(
            pa.array(indices, mask=indices == len(self._names))
        )
        is_match = (
            pc.equal(candidates, tokens.names)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return np.where(is_match, indices, _OTHER_TOKEN).astype(np.int32)[
            tokens.numbers
        ]

    def find(
        self, numbers: np.ndarray, hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the n-grams found in this table, and their indices into ``terms``."""
        indices = self._places[(hashes[starts] % len(self._places)).view(np.int64)]
        stored_tokens = self._tokens.take(indices, axis=0)
        found = stored_tokens[:, length] == _NO_TOKEN
        for offset in range(length):
            found &= stored_tokens[:, offset] == numbers[starts + offset]
        return found, indices[found]


def _partial_scores(
    texts: pa.RecordBatch,
    tokens: Tokens,
    frequent_table: _FrequentEntryTable,
    ngram_filter: Sieve,
    num_shards: int,
) -> pa.Table:
    """Return one row of broadcast-entry sums per text and one row of lookup requests per shard."""
    token_ids = frequent_table.numbers(tokens)
    rare_ngrams = []
    rare_text_indices = []
    rare_hashes = []
    sums = {name: np.zeros(len(texts)) for name in _SCORE_TERMS}
    for length in range(1, frequent_table.longest + 1):
        hashes = tokens.hashes(length)
        is_candidate = (
            ngram_filter.passes(hashes) if length > 1 else np.ones(len(hashes), bool)
        )
        starts = tokens.starts(is_candidate, length)
        found, entry_indices = frequent_table.find(token_ids, hashes, starts, length)
        text_indices = tokens.owners[starts[found]]
        unmatched_starts = starts[~found]
        for name in _SCORE_TERMS if length == 1 else ["weight"]:
            sums[name] += np.bincount(
                text_indices, frequent_table.terms[name][entry_indices], len(texts)
            )
        rare_ngrams.append(tokens.spelt(unmatched_starts, length))
        rare_text_indices.append(tokens.owners[unmatched_starts])
        rare_hashes.append(hashes[unmatched_starts])
    row_ids = texts["row"].to_numpy()
    shard_ids = (np.concatenate(rare_hashes) >> 32) % num_shards
    score_columns = {
        "row": row_ids,
        "n_tokens": tokens.counts - 1,
        **sums,
        "id": texts["id"],
    }
    requests = _build_lookup_requests(
        pa.concat_arrays(rare_ngrams),
        np.concatenate(rare_text_indices),
        shard_ids,
        row_ids[0],
    )
    tables = [pa.table({**score_columns, "shard": row_ids % num_shards}), requests]
    return pa.concat_tables(tables, promote_options="default")


def _build_lookup_requests(
    ngrams: pa.Array, owners: np.ndarray, shard_ids: np.ndarray, first_row_id: int
) -> pa.Table:
    """Build one row per shard with its distinct n-grams, their counts and their source texts.

    ``owners`` identifies the source text of each occurrence as an offset from ``row``.
    """
    # Downcast because NumPy sorts small integer types in linear time.
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    unique_shards, first_indices, sizes = np.unique(
        shard_ids[order], return_index=True, return_counts=True
    )
    # Ids are assigned in order of first appearance, so each shard's n-grams stay contiguous.
    ngram_ids, unique_ngrams = dictionary_encode(ngrams.take(order))
    distinct_counts = np.diff(ngram_ids[first_indices], append=len(unique_ngrams))
    return pa.table(
        {
            "row": np.full(len(unique_shards), first_row_id),
            "shard": unique_shards.astype(np.int64),
            "size": sizes,
            "sequences": pack_sequences(unique_ngrams, distinct_counts),
            "repeats": pack_numbers(np.bincount(ngram_ids), distinct_counts),
            "owners": pack_numbers(
                owners[order][np.argsort(ngram_ids, kind="stable")], sizes
            ),
        }
    )


def _resolve_lookup_requests(
    rows: pa.Table, shard: pa.Table, unseen_log_prob: float
) -> pa.Table:
    """Replace lookup requests with per-text sums, passing the partial score rows through."""
    is_request = pc.field("size").is_valid()
    results = [
        rows.filter(~is_request).select(["row", "id", "n_tokens", *_SCORE_TERMS])
    ]
    requests = rows.filter(is_request)
    batch_ids = counts_to_offsets(requests["size"].to_numpy())[:-1] // QUESTIONS_AT_ONCE
    for start, size in zip(
        *np.unique(batch_ids, return_index=True, return_counts=True)[1:]
    ):
        results.append(
            _sum_rare_scores(requests.slice(start, size), shard, unseen_log_prob)
        )
    return pa.concat_tables(results, promote_options="default")


def _sum_rare_scores(
    requests: pa.Table, shard: pa.Table, unseen_log_prob: float
) -> pa.Table:
    """Look up the requested n-grams in the shard and sum their score terms per text.

    A missing word adds ``unseen_log_prob`` to the base score. Other missing n-grams add nothing.
    """
    ngrams = unpack_sequences(requests["sequences"])
    entry_indices = lookup_indices(
        ngrams, shard["sequence"].combine_chunks().cast(pa.string())
    )
    terms = {
        name: np.append(shard[name].to_numpy(), 0.0)[entry_indices]
        for name in _SCORE_TERMS
    }
    missing_ngrams = ngrams.take(missing_indices := np.flatnonzero(entry_indices < 0))
    is_non_word = pc.or_(
        pc.match_substring(missing_ngrams, SEPARATOR), pc.equal(missing_ngrams, START)
    )
    terms["base"][missing_indices[~is_non_word.to_numpy(zero_copy_only=False)]] = (
        unseen_log_prob
    )

    first_row_ids = np.repeat(requests["row"].to_numpy(), requests["size"].to_numpy())
    text_indices, row_ids = dictionary_encode(
        first_row_ids + unpack_numbers(requests["owners"])
    )
    counts = unpack_numbers(requests["repeats"])
    sums = {
        name: np.bincount(text_indices, np.repeat(term, counts))
        for name, term in terms.items()
    }
    return pa.table({"row": row_ids, **sums})
