"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
)

from lossbook.llm.bpe import Tokenizer, ids_digest
from lossbook.llm.labels import assign_fold
from lossbook.llm.language_model import fit_language_model, score_texts
from lossbook.llm.main_text import extract_main_text
from lossbook.llm.packing import pack_documents
from lossbook.llm.quality_model import fit_quality, score_quality
from lossbook.llm.quality_rules import calibrate_cutoffs, apply_cutoffs, compute_signals
from lossbook.llm.search import quantize_vector, top_k
from lossbook.llm.simhash import near_duplicate_groups
from lossbook.llm.toxicity import fit_toxicity, score_toxicity
from lossbook.llm.warc import read_archives, write_archives
from lossbook.runtime.scratch import materialize, create_scratch_folder
from lossbook.runtime.storage import join_path

TOKENIZER_FILE = "word_bpe_49k.json"
# Minimum scores for classifying a document as toxic or as good quality.
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(join_path(sf_dir, f"{name}.parquet"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text and add its length in characters."""
    articles_df = extract_main_text(read_table(spark, sf_dir, "pages"))
    return articles_df.withColumn("n_chars", length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 inner-product matches for every twentieth embedding, quantized to 1/64."""
    embeddings_df = read_table(spark, sf_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize_vector("embedding", 64).alias("embedding")
    )
    matches_df = top_k(vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, k=20)
    return matches_df.withColumn("score", col("score").try_cast("long"))


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's signals and rule results, using cutoffs calibrated per language."""
    signals_df = materialize(
        compute_signals(read_table(spark, sf_dir, "documents")).drop("doc")
    )
    cutoffs_df = calibrate_cutoffs(signals_df, read_table(spark, sf_dir, "labels"))
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results_df = apply_cutoffs(signals_df, cutoffs_df).withColumnRenamed("id", "doc_id")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", failed_rules
    )


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer(spark, path)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return tokenizer.round_trip(docs).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        ids_digest("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives in scratch space and read their records back."""
    archive_dir = join_path(create_scratch_folder(spark, "warc"), "archives")
    write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("refers_to_page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = assign_fold("doc_id", 5) == 0
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~is_holdout))
    return _predictions(score_toxicity(docs, model), is_holdout, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = assign_fold("doc_id", 4) == 2
    model = fit_quality(docs, read_table(spark, sf_dir, "labels").filter(~is_holdout))
    return _predictions(score_quality(docs, model), is_holdout, QUALITY_THRESHOLD)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute every document's log probability under a model trained on four fifths of them."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = assign_fold("doc_id", 5) == 1
    model = fit_language_model(docs.filter(~is_holdout))
    return score_texts(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id among its near duplicates."""
    groups_df = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's placement in packed training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))


def _predictions(
    scored_df: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_holdout.alias("held_out"), "score", predicted)
