"""Exact top-k vector search over KD-trees, one per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors are distributed evenly. Each
tree is built once. A task searches a forest (a small group of trees) for one block of queries,
using each query's current kth score to prune the next tree.

The kth score is also shared between tasks by searching in two passes. The first pass searches
sqrt(F) of the F forests. The second searches the rest with each query's kth match as a threshold,
and emits only better matches. A query thus yields about 2k * sqrt(F) rows instead of k * F.

Bounding-box pruning works well if the vectors are clustered or have low intrinsic dimensionality.
On uniformly distributed high-dimensional vectors, the cost approaches that of brute-force search.
"""

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from lossbook.llm.kd_tree import EUCLIDEAN, INNER_PRODUCT, BestMatches, KDTree
from lossbook.llm.workers import prepare_workers
from lossbook.runtime.scratch import materialize

# With the default sizes, a task holds at most about 32 MB each of trees and of queries.
SHARD_VALUES = 2**19
TREES_PER_TASK = 8
MAX_SHARD_ROWS = 16_384

# A query's threshold is the match that candidates must outrank. This sentinel is used until the
# query has k matches.
_NO_THRESHOLD = {"bar_id": 0, "bar_score": -math.inf}


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    metric: str = INNER_PRODUCT,
    leaf_rows: int = 256,
    shard_rows: int | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, id and ``score``.

    Self-matches are excluded. The score is the inner product, or the negative squared distance for
    ``euclidean``. It is a double, so it is exact for integers up to 2**53. Ties go to the lower id.

    Rows with a null id, a null vector, or null or non-finite components are dropped. Shorter
    vectors are zero-padded. Ids are deduplicated, keeping the lexicographically smallest vector. A
    query with fewer than ``k`` candidates returns all of them. Other columns are ignored.
    """
    if k < 1 or leaf_rows < 2 or metric not in (INNER_PRODUCT, EUCLIDEAN):
        raise ValueError(
            f"need k >= 1, leaf_rows >= 2, and {INNER_PRODUCT} or {EUCLIDEAN}"
        )
    spark = vectors.sparkSession
    prepare_workers(spark)
    input_dfs = [
        _get_valid_vectors(df, id_col, vector_col).withColumn("is_query", lit(is_query))
        for df, is_query in ((queries, True), (vectors, False))
    ]
    combined_df = materialize(input_dfs[0].unionByName(input_dfs[1]))
    is_query = col("is_query")
    max_dim = greatest(F.max(size("vector")), lit(1))
    stats_df = combined_df.agg(count_if(is_query), count_if(~is_query), max_dim)
    n_queries, n_vectors, dim = stats_df.first()

    shard_rows = shard_rows or min(MAX_SHARD_ROWS, math.ceil(SHARD_VALUES / dim))
    # Create enough (block, forest) tasks to use the whole cluster, even for small inputs.
    min_splits = max(2, math.ceil(math.sqrt(spark.sparkContext.defaultParallelism)))
    n_shards = max(min_splits, math.ceil(n_vectors / shard_rows))
    n_forests = max(min_splits, math.ceil(n_shards / TREES_PER_TASK))
    n_blocks = max(min_splits, math.ceil(n_queries / (shard_rows * TREES_PER_TASK)))

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = KDTree(
            shard["id"].to_numpy(), _to_matrix(shard["vector"], dim), leaf_rows
        )
        forest_id = shard["shard"][0].as_py() % n_forests
        return pa.table({"forest": [forest_id], "tree": [pickle.dumps(tree)]})

    def search_block(block: pa.Table, forest: pa.Table) -> pa.Table:
        trees = [pickle.loads(tree.as_buffer()) for tree in forest["tree"]]
        chunks = (
            block.slice(start, shard_rows)
            for start in range(0, len(block) or 1, shard_rows)
        )
        return pa.concat_tables(
            _matches(chunk, trees, k, dim, metric) for chunk in chunks
        )

    sharded_df = combined_df.filter(~is_query).select(
        "id", "vector", _bucket(n_shards).alias("shard")
    )

    def search_forests(forest_ids: range, queries_df: DataFrame) -> DataFrame:
        selected_df = sharded_df.filter(
            (col("shard") % n_forests).between(forest_ids[0], forest_ids[-1])
        )
        trees_df = selected_df.groupBy("shard").applyInArrow(
            build_tree, "forest long, tree binary"
        )
        task_trees_df = trees_df.withColumn("block", _explode_range(range(n_blocks)))
        task_queries_df = queries_df.select(
            "*",
            _bucket(n_blocks).alias("block"),
            _explode_range(forest_ids).alias("forest"),
        )
        cogrouped = task_queries_df.groupBy("block", "forest").cogroup(
            task_trees_df.groupBy("block", "forest")
        )
        return cogrouped.applyInArrow(
            search_block, "query_id long, id long, score double"
        )

    n_first_pass = math.isqrt(n_forests)
    queries_df = combined_df.filter(is_query).select("id", "vector")
    initial_queries_df = queries_df.withColumns(
        {name: lit(value) for name, value in _NO_THRESHOLD.items()}
    )
    first_pass_df = materialize(
        _keep_top_matches(search_forests(range(n_first_pass), initial_queries_df), k)
    )
    thresholds_df = (
        first_pass_df.filter(col("rank") == k).drop("rank").toDF("id", *_NO_THRESHOLD)
    )
    second_pass_df = search_forests(
        range(n_first_pass, n_forests),
        queries_df.join(thresholds_df, "id", "left").fillna(_NO_THRESHOLD),
    )
    return _keep_top_matches(
        first_pass_df.drop("rank").unionByName(second_pass_df), k
    ).withColumnRenamed("id", id_col)


def quantize_vector(vector_col: str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or non-finite."""
    vector = col(vector_col).cast("array<double>")
    return when(_all_finite(vector), transform(vector, lambda x: floor(scale * x)))


def _matches(
    queries: pa.Table, trees: list[KDTree], k: int, dim: int, metric: str
) -> pa.Table:
    """Return each query's top ``k`` matches in the trees that outrank its threshold."""
    ids = queries["id"].to_numpy()
    matrix = _to_matrix(queries["vector"], dim)
    threshold_ids, threshold_scores = (
        queries[name].to_numpy()[:, None] for name in _NO_THRESHOLD
    )
    best = BestMatches(len(ids), k)
    best.ids[:], best.scores[:] = threshold_ids, threshold_scores
    for tree in trees:
        tree.search(ids, matrix, best, metric)
    passes_threshold = (best.scores > threshold_scores) | (best.ids < threshold_ids)
    hits = np.nonzero(passes_threshold & (best.scores > -np.inf))
    return pa.table(
        {"query_id": ids[hits[0]], "id": best.ids[hits], "score": best.scores[hits]}
    )


def _keep_top_matches(df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return df.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _get_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = col(vector_col).cast("array<double>")
    vectors_df = df.select(col(id_col).cast("long").alias("id"), vector.alias("vector"))
    valid_df = vectors_df.filter(col("id").isNotNull() & _all_finite(col("vector")))
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _all_finite(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this also rejects NaN.
    return forall(vector, lambda x: F.abs(x) < math.inf)


def _bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("id"), lit(n_buckets))


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]).cast("long"), lit(values[-1])))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    list_array = vectors.combine_chunks()
    matrix = np.zeros((len(list_array), dim))
    has_value = np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]
    matrix[has_value] = list_array.flatten().to_numpy()
    return matrix
