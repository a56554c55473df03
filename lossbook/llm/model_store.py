"""Save and load fitted models as Parquet tables, for reuse across corpora and auditing in SQL.

Each model must be saved to a folder that does not exist yet. A reloaded model produces exactly the
same scores as the original.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lossbook.llm.language_model import LanguageModel
from lossbook.llm.quality_model import FEATURES, AdditiveModel, Term
from lossbook.llm.suffix_tree import SuffixTree
from lossbook.llm.toxicity import ToxicityModel
from lossbook.runtime.storage import join_path

_TERMS_SCHEMA = "place int, features array<string>, edges array<array<double>>, log_odds array<double>"
_TOTALS_SCHEMA = "tokens long, distinct_tokens long, levels int"
_TREE_TABLES = {
    "contexts": ("sequence", "count", "log_backoff", "retained"),
    "sequences": ("sequence", "count", "log_gain"),
}


def save_cutoffs(spark: SparkSession, cutoffs: DataFrame, folder: str) -> None:
    """Write the quality rule ``cutoffs`` for each ``stratum``, with their calibration statistics."""
    cutoffs.write.parquet(folder)


def load_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cutoffs written by ``save_cutoffs``.

    Their risk bound only applies to texts distributed like the holdout set.
    """
    columns = ("stratum", "holdout", "false_rejections", "risk_bound", "cutoffs")
    return spark.read.parquet(folder).select(*columns)


def save_toxicity(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Write each ``feature`` with its ``weight``. The intercept is stored with a null feature."""
    features = pa.concat_arrays([pa.nulls(1, pa.string()), model.features])
    _write_arrays(
        spark,
        folder,
        feature=features,
        weight=np.append(model.intercept, model.weights),
    )


def load_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load the model written by ``save_toxicity``."""
    features, weights = _read_arrays(spark, folder, "feature", "weight")
    return ToxicityModel(
        weights[0].as_py(), features[1:].cast(pa.string()), np.array(weights[1:])
    )


def save_quality(spark: SparkSession, model: AdditiveModel, folder: str) -> None:
    """Write one row per lookup table, with its ``features``, bin ``edges`` and ``log_odds``.

    Pairwise tables are flattened in row-major order. The intercept is the row with no features.
    """
    feature_names = list(FEATURES)
    rows = [(0, [], [], [float(model.intercept)])]
    for position, term in enumerate(model.terms, start=1):
        edges = [bin_edges.tolist() for bin_edges in term.edges]
        rows.append(
            (
                position,
                [feature_names[i] for i in term.features],
                edges,
                term.table.ravel().tolist(),
            )
        )
    spark.createDataFrame(rows, _TERMS_SCHEMA).repartition(1).write.parquet(folder)


def load_quality(spark: SparkSession, folder: str) -> AdditiveModel:
    """Load the model written by ``save_quality``."""
    terms_df = spark.read.parquet(folder).select(
        "place", "features", "edges", "log_odds"
    )
    intercept_row, *term_rows = sorted(terms_df.collect())
    terms = [
        Term(
            tuple(map(list(FEATURES).index, row.features)),
            tuple(map(np.array, row.edges)),
            np.reshape(row.log_odds, [len(bin_edges) + 1 for bin_edges in row.edges]),
        )
        for row in term_rows
    ]
    return AdditiveModel(intercept_row.log_odds[0], tuple(terms))


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Write the ``vocabulary`` and suffix tree tables without collecting them to the driver.

    The ``totals`` table is written last, so a partially written model cannot be loaded.
    """
    model.vocabulary.write.parquet(join_path(folder, "vocabulary"))
    for table_name in _TREE_TABLES:
        getattr(model.tree, table_name).write.parquet(join_path(folder, table_name))
    totals = [(model.tokens, model.distinct_tokens, model.tree.depth)]
    spark.createDataFrame(totals, _TOTALS_SCHEMA).write.parquet(
        join_path(folder, "totals")
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model written by ``save_language_model``. Its tables are read lazily, in place."""
    total_tokens, distinct_tokens, depth = spark.read.parquet(
        join_path(folder, "totals")
    ).first()
    tables = {
        table_name: spark.read.parquet(join_path(folder, table_name)).select(*columns)
        for table_name, columns in _TREE_TABLES.items()
    }
    vocabulary = spark.read.parquet(join_path(folder, "vocabulary"))
    return LanguageModel(
        vocabulary, total_tokens, distinct_tokens, SuffixTree(**tables, depth=depth)
    )


def _write_arrays(
    spark: SparkSession, folder: str, **arrays: pa.Array | np.ndarray
) -> None:
    """Write equal-length arrays as columns, with a ``place`` index column to preserve row order."""
    table = pa.table(arrays)
    indexed_table = table.add_column(0, "place", pa.array(np.arange(len(table))))
    spark.createDataFrame(indexed_table).write.parquet(folder)


def _read_arrays(spark: SparkSession, folder: str, *columns: str) -> list[pa.Array]:
    table = (
        spark.read.parquet(folder).select("place", *columns).toArrow().sort_by("place")
    )
    return [table[column].combine_chunks() for column in columns]
