"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

The cutoffs are chosen as in Angelopoulos et al., "Learn then Test" (2021):

1. The tuning set (all documents labelled bad and a quarter of those labelled good) defines a
   sequence of increasingly strict cutoffs, with the lowest-risk steps first.
2. The remaining good documents are the holdout set. Each stratum applies the steps in order while
   an exact binomial test shows that the combined rules reject at most ``max_false_rejection``.
3. Stopping at the first failed test needs no multiple-testing correction within a stratum. Across
   strata, a Bonferroni correction makes all guarantees hold simultaneously.

Every labelled document is used. Only histograms, whose size is fixed by the grid, are collected to
the driver.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from lossbook.llm.binomial import lower_tail, upper_bound
from lossbook.llm.labels import get_valid_labels
from lossbook.llm.signals import SIGNALS, count_signals
from lossbook.llm.text import build_struct_array
from lossbook.llm.workers import map_texts
from lossbook.operators.joins import lookup
from lossbook.runtime.scratch import materialize

# The base rules are fixed and applied first. The guarantee covers only documents that pass them.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each calibrated rule limits a ratio of two signals: (numerator, denominator, grid maximum).
RULES = {
    "symbol_share": ("n_symbols", "word_chars", 1),
    "punctuation_share": ("n_punctuation", "word_chars", 1),
    "capital_share": ("n_capitals", "word_chars", 1),
    "digit_share": ("n_digits", "word_chars", 1),
    "duplicate_line_share": ("n_dup_lines", "n_lines", 1),
    "repeat_word_share": ("n_repeat_words", "n_words", 1),
    "doubled_word_share": ("n_doubled_words", "n_words", 1),
    "top_word_share": ("n_top_word", "n_words", 1),
    "words_per_character": ("n_words", "word_chars", 1),
    "characters_per_word": ("word_chars", "n_words", 40),
}
GRID_CELLS = 200
# On the tuning set, a rule's true rejection rate must exceed its false rejection rate by this factor.
FALSE_REJECTION_COST = 200
TUNING_FOLDS = 4

_CUTOFFS_SCHEMA = (
    "stratum string, holdout long, false_rejections long, risk_bound double, "
    "cutoffs map<string, double>"
)


@dataclass(frozen=True)
class Guarantee:
    """With probability ``confidence``, no stratum rejects over ``max_false_rejection`` of good texts.

    Strata with fewer than ``min_holdout`` good texts are pooled with the null stratum. For these,
    the guarantee applies to the pool as a whole.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_holdout: int = 100

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection and confidence must lie between 0 and 1"
            )


class _TighteningStep(NamedTuple):
    """A rule, the highest grid cell it accepts, and that cell's z-score among good texts."""

    rule: str
    cell: int
    deviations: float


def compute_signals(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
) -> DataFrame:
    """Return each document's ``id``, ``stratum``, ``text_hash``, signals and ``base_failed`` flag.

    The input columns are nested in the ``doc`` struct to avoid name collisions; drop it if it is
    not needed. Null or empty text has no words and fails the base rules.
    """
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    signals = map_texts(docs.sparkSession, text_col, _signal_structs, schema)
    signals_df = docs.select(
        struct("*").alias("doc"),
        col(id_col).alias("id"),
        col(stratum_col).cast("string").alias("stratum"),
        xxhash64(col(text_col).cast("string")).alias("text_hash"),
        signals.alias("signals"),
    ).select("doc", "id", "stratum", "text_hash", "signals.*")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return signals_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    signals_df: DataFrame,
    labels: DataFrame,
    guarantee: Guarantee = Guarantee(),
    *,
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> DataFrame:
    """Return ``cutoffs`` and holdout statistics per ``stratum`` (null for the pooled strata).

    ``risk_bound`` is the exact upper bound on the false rejection rate, given ``false_rejections``
    out of ``holdout`` texts. Label 1 is good; null and conflicting labels are ignored. Texts are
    deduplicated because copies are not independent samples. Where no test passes, for instance
    without labels, there are no cutoffs and only the base rules apply.
    """
    passed_df = signals_df.filter(~col("base_failed")).select(
        "id", "stratum", "text_hash", F.array(*map(_grid_cell, RULES)).alias("cells")
    )
    labelled_df = (
        passed_df.join(get_valid_labels(labels, id_col, label_col), "id")
        .drop("id")
        .distinct()
    )
    labelled_df = materialize(labelled_df)
    is_holdout = (col("label") == 1) & (pmod("text_hash", lit(TUNING_FOLDS)) != 0)
    tuning_df = labelled_df.filter(~is_holdout)
    steps = _prune_steps(
        _tightening_steps(tuning_df), tuning_df.filter(col("label") == 0)
    )
    rejections_df = materialize(
        _rejections_by_step(labelled_df.filter(is_holdout), steps, guarantee)
    )
    alpha = (1 - guarantee.confidence) / max(
        rejections_df.select("stratum").distinct().count(), 1
    )

    def calibrate(stratum: pa.Table) -> pa.Table:
        return _calibrate_stratum(stratum, steps, guarantee.max_false_rejection, alpha)

    return materialize(
        rejections_df.groupBy("stratum").applyInArrow(calibrate, _CUTOFFS_SCHEMA)
    )


def apply_cutoffs(signals_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Add ``failed_rules``, the calibrated rules each row violates, and the ``kept`` flag.

    A value equal to its cutoff passes. Rows are evaluated independently, including duplicates. A
    stratum without its own cutoffs falls back to the pooled cutoffs.
    """
    pooled = cutoffs_df.filter(col("stratum").isNull()).first()
    map_args = [
        lit(x) for entry in (pooled.cutoffs if pooled else {}).items() for x in entry
    ]
    cutoffs = coalesce("cutoffs", create_map(*map_args).cast("map<string, double>"))
    violations = [
        when(_cell_to_ratio(rule, _grid_cell(rule)) > cutoffs[rule], rule)
        for rule in RULES
    ]
    return (
        lookup(
            signals_df,
            cutoffs_df.select("stratum", "cutoffs"),
            ["stratum"],
            few_keys=True,
        )
        .withColumn("failed_rules", array_compact(F.array(*violations)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("cutoffs")
    )


def _signal_structs(texts: pa.StringArray) -> pa.StructArray:
    counts = count_signals(texts)
    return build_struct_array({name: counts[name] for name in SIGNALS})


def _grid_cell(rule: str) -> Column:
    """Return the grid cell index of a rule's ratio, rounding up."""
    numerator, denominator, grid_max = RULES[rule]
    cell = ceil(
        col(numerator) * GRID_CELLS / (greatest(denominator, lit(1)) * grid_max)
    )
    return least(cell, lit(GRID_CELLS)).cast("int")


def _cell_to_ratio(rule: str, cell: Column | int) -> Column | float:
    return cell * RULES[rule][2] / GRID_CELLS


def _tightening_steps(tuning_df: DataFrame) -> list[_TighteningStep]:
    """Generate candidate steps for each rule independently, sorted by increasing risk."""
    histograms = np.zeros((len(RULES), 2, GRID_CELLS + 1))
    cells_df = tuning_df.select("label", posexplode("cells").alias("rule", "cell"))
    for rule, label, cell, count in (
        cells_df.groupBy("rule", "label", "cell").count().collect()
    ):
        histograms[rule, label, cell] = count
    grid = np.arange(GRID_CELLS + 1)
    steps = []
    for rule, histogram in zip(RULES, histograms):
        totals = histogram.sum(axis=1, keepdims=True)
        if not totals.all():
            continue
        true_rejection_rate, false_rejection_rate = (
            totals - histogram.cumsum(axis=1)
        ) / totals
        gain = true_rejection_rate - FALSE_REJECTION_COST * false_rejection_rate
        if gain.max() <= 0:
            continue
        # If the two classes are well separated, stop at the midpoint of the gap.
        strictest_cell = int(np.median(np.flatnonzero(gain == gain.max())))
        mean = np.average(grid, weights=histogram[1])
        std = np.sqrt(np.average((grid - mean) ** 2, weights=histogram[1]) + 1)
        steps += [
            (false_rejection_rate[cell], (mean - cell) / std, rule, cell)
            for cell in range(strictest_cell, GRID_CELLS)
        ]
    return [
        _TighteningStep(rule, cell, -neg_zscore)
        for _, neg_zscore, rule, cell in sorted(steps)
    ]


def _prune_steps(
    steps: list[_TighteningStep], bad_docs_df: DataFrame
) -> list[_TighteningStep]:
    """After the last step to reject new bad texts, keep only steps with at least half its z-score."""
    first_step_df = bad_docs_df.select(_first_rejecting_step(steps).alias("step"))
    (last_index,) = (
        first_step_df.filter(col("step") < len(steps)).agg(F.max("step")).first()
    )
    if last_index is None:
        return []
    min_zscore = steps[last_index].deviations / 2
    return [
        step
        for n, step in enumerate(steps)
        if n <= last_index or step.deviations >= min_zscore
    ]


def _first_rejecting_step(steps: list[_TighteningStep]) -> Column:
    """Return the index of the first step that rejects a text, or ``len(steps)`` if none does."""
    tables = {rule: np.full(GRID_CELLS + 1, len(steps)) for rule in RULES}
    for index, step in enumerate(steps):
        tables[step.rule][step.cell + 1] = index
    arrays = [expr(f"array({', '.join(map(str, table))})") for table in tables.values()]
    return least(*(array[col("cells")[n]] for n, array in enumerate(arrays)))


def _rejections_by_step(
    holdout_df: DataFrame, steps: list[_TighteningStep], guarantee: Guarantee
) -> DataFrame:
    """Count holdout ``texts`` by ``stratum`` and first rejecting ``step``, pooling small strata."""
    counts_df = holdout_df.groupBy(
        "stratum", _first_rejecting_step(steps).alias("step")
    ).count()
    strata_df = counts_df.groupBy("stratum").agg(
        F.sum("count").alias("size"),
        collect_list(struct("step", "count")).alias("counts"),
    )
    stratum_key = when(col("size") >= guarantee.min_holdout, col("stratum"))
    pooled_df = strata_df.select(stratum_key.alias("stratum"), inline("counts"))
    return pooled_df.groupBy("stratum", "step").agg(F.sum("count").alias("texts"))


def _calibrate_stratum(
    stratum: pa.Table, steps: list[_TighteningStep], max_rate: float, alpha: float
) -> pa.Table:
    counts_by_step = dict(
        zip(stratum["step"].to_pylist(), stratum["texts"].to_pylist())
    )
    n_holdout = sum(counts_by_step.values())
    cutoffs, n_rejected = {}, 0
    for step, (rule, cell, _) in enumerate(steps):
        if step == 0 or step in counts_by_step:
            if (
                lower_tail(
                    n_rejected + counts_by_step.get(step, 0), n_holdout, max_rate
                )
                > alpha
            ):
                break
            n_rejected += counts_by_step.get(step, 0)
        cutoffs[rule] = _cell_to_ratio(rule, cell)
    return pa.table(
        {
            "stratum": stratum["stratum"][:1],
            "holdout": [n_holdout],
            "false_rejections": [n_rejected],
            "risk_bound": [
                upper_bound(n_rejected, n_holdout, alpha) if cutoffs else 0.0
            ],
            "cutoffs": pa.array(
                [list(cutoffs.items())], pa.map_(pa.string(), pa.float64())
            ),
        }
    )
