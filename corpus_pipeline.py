"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and is materialized before the next one
starts. The first two stages are fitted on the ``labels`` table in the same directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from lossbook.llm.labels import skip_unlabelled
from lossbook.llm.packing import pack_documents
from lossbook.llm.quality_rules import calibrate_cutoffs, apply_cutoffs, compute_signals
from lossbook.llm.queries import TOXICITY_THRESHOLD, read_table
from lossbook.llm.simhash import drop_near_duplicates
from lossbook.llm.toxicity import fit_toxicity, score_toxicity
from lossbook.runtime.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the base rules and their language's calibrated cutoffs.

    Rows with null, empty or short text are dropped. Nulls in other columns are ignored, and
    duplicate rows get the same result. Retained rows are unchanged, including any extra columns.
    """
    labels = read_table(spark, sf_dir, "labels")
    cutoffs = calibrate_cutoffs(compute_signals(skip_unlabelled(docs, labels)), labels)
    return apply_cutoffs(compute_signals(docs), cutoffs).filter("kept").select("doc.*")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled rows and keep all rows scoring below the threshold.

    Null text is treated as empty, and duplicate rows get the same result. Retained rows are
    unchanged, including any extra columns.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs.select(struct("*").alias("doc"), "text"), model)
    return scored.filter(col("score") < TOXICITY_THRESHOLD).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates.

    Null and empty texts form one group, and exact duplicates are also grouped together. Retained
    rows are unchanged, including any extra columns.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into sequences; a document with no words gets a row with no sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
