"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

Abuse often names a group, so a plain classifier learns that the name itself is toxic and flags
neutral mentions. Here every labelled sentence with an identity term is paired with a copy about
another group, and the squared change in log odds is added to the loss (Garg et al., "Counterfactual
Fairness in Text Classification through Robustness", 2019).

The classifier is a sparse logistic regression over words and word stems. Weights are non-negative,
so benign words cannot offset toxic ones. Words that occur in few toxic texts are strongly
regularised, so label noise cannot give a harmless word a large weight. Because the model is linear,
the penalty over all pairs is a single quadratic form, which Spark aggregates without collecting any
text to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sqrt

from lossbook.llm.identity_terms import IDENTITY_TERMS, IdentityTermSwapper
from lossbook.llm.labels import labelled_sample, probability
from lossbook.llm.sparse_logistic import Sparse, fit_nonnegative_logistic
from lossbook.llm.text import (
    TokenizedTexts,
    build_list_array,
    dictionary_encode,
    counts_to_parent_indices,
    pieces,
    lookup_indices,
    get_string_buffers,
    build_struct_array,
)
from lossbook.llm.workers import map_texts, prepare_workers
from lossbook.runtime.scratch import materialize

# Word prefixes of these lengths are also features, so that unseen inflections are recognised.
STEM_LENGTHS = (4, 5, 6)
# Longer words are represented only by their stems, which bounds the model size.
MAX_FEATURE_LENGTH = 40
# Long texts accumulate spurious matches, so features are gradually damped beyond about this length.
DAMPING_WORDS = 200
DAMPING_POWER = 0.25

_CHUNK_BYTES = 2 * 1024 * 1024
_STEM_SUFFIX = "-"
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression over word and stem features. Stems end in a hyphen."""

    intercept: float
    features: pa.StringArray
    weights: np.ndarray

    def predict(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        matrix = _vectorize_texts(texts, self.features)
        logits = np.bincount(
            matrix.rows, matrix.values * self.weights[matrix.columns], len(texts)
        )
        return probability(self.intercept + logits)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 30_000,
    max_features: int = 20_000,
    sparsity: float = 0.05,
    shrinkage: float = 2.0,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the full text of at most ``max_rows`` labelled documents.

    Candidates are the ``max_features`` words and stems most strongly associated with toxic texts.
    The loss is the summed log loss, plus ``sparsity`` times the sum of the weights, plus
    ``counterfactual_weight`` times the summed squared logit difference of the counterfactual pairs.
    Each feature also adds an L2 penalty of ``shrinkage`` * (weight / support)^2, where support is
    the number of toxic texts containing it times a conservative estimate of its toxic rate.

    Null and conflicting labels are ignored, and duplicate ids count once. With no labels, the
    model scores every text 1/3.
    """
    prepare_workers(docs.sparkSession)
    sample = materialize(
        labelled_sample(docs, labels, max_rows, id_col, text_col, label_col)
    )
    features, support = _select_candidate_features(sample, max_features)
    matrix, targets = _build_training_matrix(sample, features)
    gram_matrix = _build_swap_gram_matrix(
        sample, features, IdentityTermSwapper(identity_terms)
    )
    fairness_penalty = gram_matrix._replace(
        values=counterfactual_weight * gram_matrix.values
    )
    penalty = fairness_penalty.plus_diagonal(shrinkage / support**2)
    intercept, weights = fit_nonnegative_logistic(
        matrix, targets, len(features), sparsity, penalty
    )
    return ToxicityModel(
        intercept, features.filter(pa.array(weights > 0)), weights[weights > 0]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the toxicity probability as ``score``, replacing any existing column of that name.

    The score depends only on the full text, so duplicate rows score the same. Null and empty texts
    get the model's minimum score. No shuffle is required.
    """

    def score_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(model.predict(texts))

    score = map_texts(docs.sparkSession, text_col, score_batch, "double", _CHUNK_BYTES)
    return docs.withColumn("score", score)


class _Tokens(NamedTuple):
    """Dictionary-encoded lowercase words without punctuation, and the word count of each text."""

    numbers: np.ndarray
    vocabulary: pa.StringArray
    counts: np.ndarray


def _tokens(texts: pa.StringArray) -> _Tokens:
    data, offsets = get_string_buffers(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
    )
    buffers = pa.py_buffer(offsets), pa.py_buffer(_PUNCTUATION_TO_SPACE[data])
    words = TokenizedTexts(pa.StringArray.from_buffers(len(texts), *buffers))
    codes, vocabulary = dictionary_encode(words.values)
    return _Tokens(codes, pc.utf8_lower(vocabulary), words.counts)


def _iter_word_forms(words: pa.StringArray) -> Iterator[pa.StringArray]:
    """Yield the words, then their stems of each length, with null where a word is too short."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, 2**31, _STEM_SUFFIX)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _count_features(tokens: _Tokens, features: pa.StringArray) -> Sparse:
    """Return a sparse matrix of feature counts per text, ordered by text."""
    text_indices = counts_to_parent_indices(tokens.counts)
    n_features = max(len(features), 1)
    columns = np.array(
        [lookup_indices(form, features) for form in _iter_word_forms(tokens.vocabulary)]
    )
    match_positions = np.flatnonzero((columns >= 0).any(axis=0)[tokens.numbers])
    feature_ids = columns[:, tokens.numbers[match_positions]]
    flat_indices, counts = np.unique(
        (text_indices[match_positions] * n_features + feature_ids)[feature_ids >= 0],
        return_counts=True,
    )
    return Sparse(flat_indices // n_features, flat_indices % n_features, counts)


def _vectorize_texts(texts: pa.StringArray, features: pa.StringArray) -> Sparse:
    tokens = _tokens(texts)
    term_counts = _count_features(tokens, features)
    damping = (1 + tokens.counts / DAMPING_WORDS) ** DAMPING_POWER
    return term_counts._replace(
        values=np.log2(1 + term_counts.values) / damping[term_counts.rows]
    )


def _select_candidate_features(
    sample: DataFrame, max_features: int
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the features most strongly associated with toxic texts, and the support of each."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for texts in pieces(batch["text"], _CHUNK_BYTES):
                chunk_labels = labels[: len(texts)]
                labels = labels[len(texts) :]
                tokens = _tokens(texts)
                features = (
                    pa.concat_arrays(list(_iter_word_forms(tokens.vocabulary)))
                    .drop_null()
                    .unique()
                )
                term_counts = _count_features(tokens, features)
                doc_counts = np.bincount(
                    2 * term_counts.columns + chunk_labels[term_counts.rows],
                    minlength=2 * len(features),
                )
                columns = {
                    "feature": features,
                    "clean": doc_counts[::2],
                    "toxic": doc_counts[1::2],
                }
                yield pa.record_batch(columns)

    label_counts = dict(sample.groupBy("label").count().collect())
    toxic_prior = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
    doc_frequencies = sample.mapInArrow(
        count_doc_frequencies, "feature string, clean long, toxic long"
    )
    n_toxic = F.sum("toxic")
    n_texts = F.sum("toxic") + F.sum("clean")
    # The fraction of a feature's texts that are toxic, minus a standard error, shrunk to the prior.
    toxic_rate = (n_toxic - sqrt(n_toxic) + toxic_prior) / (n_texts + 1)
    ranked = (
        doc_frequencies.filter(F.length("feature") <= MAX_FEATURE_LENGTH)
        .groupBy("feature")
        .agg(toxic_rate.alias("leaning"), n_toxic.alias("toxic"))
        .filter(col("leaning") > 2 * toxic_prior / (1 + toxic_prior))
        .select("feature", (col("leaning") * col("toxic")).alias("support"))
        .orderBy(desc("support"), "feature")
    )
    selected = ranked.limit(max_features).toArrow()
    return (
        selected["feature"].combine_chunks().cast(pa.string()),
        selected["support"].to_numpy(),
    )


def _build_training_matrix(
    sample: DataFrame, features: pa.StringArray
) -> tuple[Sparse, np.ndarray]:
    def vectorize_batch(texts: pa.StringArray) -> pa.ListArray:
        matrix = _vectorize_texts(texts, features)
        entries = {
            "feature": matrix.columns.astype(np.int32),
            "value": matrix.values.astype("f4"),
        }
        return build_list_array(
            build_struct_array(entries), np.bincount(matrix.rows, minlength=len(texts))
        )

    schema = "array<struct<feature: int, value: float>>"
    entries = map_texts(
        sample.sparkSession, "text", vectorize_batch, schema, _CHUNK_BYTES
    )
    table = (
        sample.select("id", "label", entries.alias("entries")).toArrow().sort_by("id")
    )
    entry_lists = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entry_lists.flatten().flatten())
    text_indices = entry_lists.value_parent_indices().to_numpy()
    return Sparse(text_indices, columns, values), table["label"].to_numpy()


def _build_swap_gram_matrix(
    sample: DataFrame, features: pa.StringArray, swapper: IdentityTermSwapper
) -> Sparse:
    """Build the Gram matrix G such that w'Gw is the summed squared logit difference over all swaps.

    Swaps only change the features of identity terms, so their number bounds the matrix size.
    """
    terms = pa.array(list(swapper.others), pa.string())

    def compute_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in pieces(batch["text"], _CHUNK_BYTES)
        ):
            texts_with_terms = texts.take(
                np.unique(_count_features(_tokens(texts), terms).rows)
            ).to_pylist()
            pairs = chain.from_iterable(map(swapper.counterfactuals, texts_with_terms))
            matrix = _vectorize_texts(
                pa.array(chain.from_iterable(pairs), pa.string()), features
            )
            signed_values = np.where(matrix.rows % 2, -matrix.values, matrix.values)
            entries = pa.table(
                {
                    "pair": matrix.rows // 2,
                    "feature": matrix.columns,
                    "value": signed_values,
                }
            )
            deltas = entries.group_by(["pair", "feature"]).aggregate([("value", "sum")])
            deltas = deltas.filter(pc.field("value_sum") != 0)
            joined = deltas.join(deltas, "pair", join_type="inner", right_suffix="_2")
            product = pc.multiply(joined["value_sum"], joined["value_sum_2"])
            columns = {
                "one": joined["feature"],
                "other": joined["feature_2"],
                "product": product,
            }
            yield from pa.table(columns).to_batches()

    outer_products = sample.select("text").mapInArrow(
        compute_outer_products, "one long, other long, product double"
    )
    gram_entries = outer_products.groupBy("one", "other").sum("product").toArrow()
    return Sparse(*(column.to_numpy() for column in gram_entries.columns))
