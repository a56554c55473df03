"""An interpretable quality classifier: a generalised additive model with pairwise interactions.

The log odds of good quality are a sum of lookup table entries, with one table per feature and one
per selected feature pair (Lou et al., "Accurate Intelligible Models with Pairwise Interactions",
2013). The tables are trained by cyclic boosting: each in turn receives a small update from a
shallow tree that may split only on that table's features.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lossbook.llm.labels import labelled_sample, prior_logit, probability
from lossbook.llm.signals import count_signals
from lossbook.llm.text import build_list_array
from lossbook.llm.workers import map_texts

# Maps each feature to (numerator signal, optional denominator signal).
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "non_ascii_share": ("n_non_ascii", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "commas_per_word": ("n_commas", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}
# Number of quantile bins. Edges for as many equal-width bins are added to split sparse ranges too.
FEATURE_CUTS = 64
PAIR_CUTS = 8
# L2 regularisation added to a leaf's Hessian, which shrinks leaves with few rows towards zero.
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds over the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, n])
            for n, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus lookup tables. The bin count limits the model size to a few kilobytes."""

    intercept: float
    terms: tuple[Term, ...]

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of feature values."""
        logits = np.full(len(values), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(values)]
        return probability(logits)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 30_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AdditiveModel:
    """Train the quality model on the full text of at most ``max_rows`` labelled documents.

    Features are computed on the executors, so the text is never collected to the driver. Null and
    conflicting labels are ignored, and ids are deduplicated. Without labels, the model scores
    every text as 1/3.
    """

    def extract_features(texts: pa.StringArray) -> pa.ListArray:
        return build_list_array(
            text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
        )

    sample_df = labelled_sample(docs, labels, max_rows, id_col, text_col, label_col)
    features = map_texts(docs.sparkSession, "text", extract_features, "array<double>")
    table = (
        sample_df.select("id", "label", features.alias("features"))
        .toArrow()
        .sort_by("id")
    )
    values = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return boost(values, table["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with the probability of good quality.

    The score depends only on the full text, so duplicate rows get the same score. Null text is
    treated as empty. No shuffle is required.
    """

    def score_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(model.predict(text_features(texts)))

    return docs.withColumn(
        "score", map_texts(docs.sparkSession, text_col, score_batch, "double")
    )


def text_features(texts: pa.StringArray) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, treating 0/0 as 0."""
    counts = count_signals(texts)
    return np.column_stack(
        [
            counts[num] / np.maximum(counts.get(denom, 1), 1)
            for num, denom in FEATURES.values()
        ]
    )


def boost(
    values: np.ndarray,
    labels: np.ndarray,
    *,
    rounds: int = 80,
    learning_rate: float = 0.08,
    pairs: int = 6,
) -> AdditiveModel:
    """Fit the main effects, then the ``pairs`` interactions that best explain the residuals."""
    intercept = prior_logit(labels)
    if not len(labels):
        return AdditiveModel(intercept, ())
    logits = np.full(len(labels), intercept)

    def build_histograms(term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the gradient and the negative Hessian of the log likelihood in each cell."""
        predicted = probability(logits)
        derivatives = (labels - predicted, predicted * (1 - predicted))
        totals = [
            np.bincount(cells, weights, term.table.size) for weights in derivatives
        ]
        return np.reshape(totals, (2, *term.table.shape))

    def fit_terms(terms: list[Term]) -> None:
        cells_by_term = [term.cells(values) for term in terms]
        for _ in range(rounds):
            for term, cells in zip(terms, cells_by_term):
                fit_tree = (
                    _fit_univariate_tree if term.table.ndim == 1 else _fit_pairwise_tree
                )
                step = learning_rate * fit_tree(build_histograms(term, cells))
                term.table[...] += step
                logits[...] += step.ravel()[cells]

    def score_interaction(term: Term) -> float:
        totals = build_histograms(term, term.cells(values))
        return float((totals[0] * _fit_pairwise_tree(totals)).sum())

    features = range(values.shape[1])
    fine_edges = [_bin_edges(values[:, n], FEATURE_CUTS) for n in features]
    coarse_edges = [_bin_edges(values[:, n], PAIR_CUTS) for n in features]
    main_effects = [_empty_term((n,), fine_edges) for n in features]
    fit_terms(main_effects)
    candidates = [_empty_term(pair, coarse_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
    fit_terms(interactions)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    low, high = np.quantile(values, [0.001, 0.999])
    fractions = np.linspace(0, 1, n_bins + 1)[1:-1]
    return np.union1d(np.quantile(values, fractions), low + fractions * (high - low))


def _empty_term(features: tuple[int, ...], edges_by_feature: list[np.ndarray]) -> Term:
    term_edges = tuple(edges_by_feature[n] for n in features)
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _gain(totals: np.ndarray) -> np.ndarray:
    return totals[0] ** 2 / (totals[1] + LEAF_PENALTY)


def _leaf_value(totals: np.ndarray) -> float:
    return totals[0].sum() / (totals[1].sum() + LEAF_PENALTY)


def _fit_univariate_tree(totals: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Grow a single-feature tree best-first and return the Newton step for each bin."""
    bounds = [0, totals.shape[1]]
    for _ in range(min(leaves, totals.shape[1]) - 1):
        splits = [
            _split(totals, *span) for span in pairwise(bounds) if span[1] - span[0] > 1
        ]
        bounds = sorted([*bounds, max(splits)[1]])
    steps = [_leaf_value(totals[:, start:stop]) for start, stop in pairwise(bounds)]
    return np.repeat(steps, np.diff(bounds))


def _split(totals: np.ndarray, start: int, stop: int) -> tuple[float, int]:
    """Return the gain and index of the best split in a bin range.

    Ties, such as across empty bins, resolve to the middle candidate.
    """
    cumulative = totals[:, start:stop].cumsum(axis=1)
    left = cumulative[:, :-1]
    parent = cumulative[:, -1:]
    gains = _gain(left) + _gain(parent - left) - _gain(parent)
    best_splits = np.flatnonzero(gains == gains.max())
    return gains.max(), start + 1 + int(best_splits[len(best_splits) // 2])


def _fit_pairwise_tree(totals: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features; return each cell's Newton step."""
    cumulative = totals.cumsum(axis=1).cumsum(axis=2)
    top_left = cumulative[:, :-1, :-1]
    parent = cumulative[:, -1:, -1:]
    top = cumulative[:, :-1, -1:]
    left = cumulative[:, -1:, :-1]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        parent - top - left + top_left,
    )
    gains = sum(map(_gain, quadrants))
    row_split, col_split = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
    steps = np.empty(totals.shape[1:])
    for rows in (slice(row_split), slice(row_split, None)):
        for columns in (slice(col_split), slice(col_split, None)):
            steps[rows, columns] = _leaf_value(totals[:, rows, columns])
    return steps
