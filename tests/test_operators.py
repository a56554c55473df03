"""Tests for generic operators against plain Python references, covering hot keys, ties and nulls."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise, product

import pytest
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from lossbook.operators import joins, sampling
from lossbook.operators.components import connected_components
from lossbook.operators.joins import join_as_of, fits_broadcast, join_on, lookup
from lossbook.operators.ordered import with_running_totals, with_previous
from lossbook.operators.selection import find_min_amount_where, reaches_percentile
from lossbook.operators.similarity import find_one_edit_pairs
from lossbook.operators.skew import find_hot_keys
from tests.comparison import assert_same_rows, get_physical_plan
from tests.deliveries import create_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, of which a third have key 7 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 5_000)
    return spark.range(60_000, numPartitions=32).select(key.cast("int").alias("key"))


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


class TestLookup:
    @pytest.fixture
    def dimension(self, spark):
        rows = [(key, f"v{key}") for key in range(1, 4_000, 2)] + [
            (7, "again"),
            (None, "none"),
        ]
        return create_dataframe(spark, "key bigint, value string", rows)

    def test_detects_hot_keys_only_in_skewed_data(self, spark, skewed):
        hot_keys = find_hot_keys(skewed, ["key"])
        assert set(skewed.filter(hot_keys.contain(["key"])).distinct().collect()) == {
            (7,),
            (None,),
        }
        assert find_hot_keys(spark.range(60_000), ["id"]) is None

    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    @pytest.mark.parametrize("null_safe", [False, True])
    def test_salted_join_matches_unsalted_join(self, skewed, dimension, how, null_safe):
        salted_df = lookup(skewed, dimension, ["key"], how, null_safe=null_safe)
        unsalted_df = join_on(skewed, dimension, ["key"], how, null_safe=null_safe)
        assert "_salt" in get_physical_plan(salted_df)
        assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())

    def test_spreads_duplicate_hot_key_rows_across_partitions(
        self, skewed, dimension, configure
    ):
        configure({"spark.sql.shuffle.partitions": "32"})
        assert (
            largest_partition_share(join_on(skewed, dimension, ["key"], "left")) > 1 / 3
        )
        assert largest_partition_share(lookup(skewed, dimension, ["key"])) < 0.1

    def test_partitioning_is_deterministic_on_task_retry(
        self, skewed, dimension, monkeypatch
    ):
        """A retried task runs the same plan on the same rows, but may get them in another order."""
        hot_keys = find_hot_keys(skewed, ["key"])
        monkeypatch.setattr(joins, "find_hot_keys", lambda df, keys: hot_keys)

        def get_partition_assignments(order):
            df = skewed.withColumn("row", monotonically_increasing_id())
            joined_df = lookup(
                df.sortWithinPartitions("key", order), dimension, ["key"]
            )
            return set(joined_df.select("row", spark_partition_id()).collect())

        assert get_partition_assignments(asc("row")) == get_partition_assignments(
            desc("row")
        )

    def test_broadcasts_dimension_only_within_size_limit(
        self, skewed, dimension, monkeypatch
    ):
        assert "Broadcast" in get_physical_plan(
            lookup(skewed, dimension, ["key"], few_keys=True)
        )
        monkeypatch.setattr(joins, "SMALL_TABLE_LIMIT", 2**10)
        assert "Broadcast" not in get_physical_plan(
            lookup(skewed, dimension, ["key"], few_keys=True)
        )

    @pytest.mark.parametrize("how", ["left", "left_anti"])
    def test_small_input_prefilters_dimension_with_semi_join(
        self, spark, dimension, configure, how
    ):
        configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
        small_df = create_dataframe(spark, "key int", [(7,), (7,), (8,), (None,)])
        result_df = lookup(small_df, dimension, ["key"], how)
        assert re.search(r"BroadcastHashJoin .* LeftSemi", get_physical_plan(result_df))
        assert_same_rows(
            result_df.collect(), join_on(small_df, dimension, ["key"], how).collect()
        )

    def test_filter_does_not_make_large_table_broadcastable(self, spark):
        assert not fits_broadcast(spark.range(10**12).filter("id % 1000000 = 0"), 2**30)

    def test_rejects_join_types_incompatible_with_salting(self, skewed, dimension):
        with pytest.raises(ValueError, match="full"):
            lookup(skewed, dimension, ["key"], "full")


def test_as_of_join_is_inclusive_of_effective_time(spark):
    states = [(1, None, "a"), (1, 5, None), (1, 8, "c"), (2, 5, "x"), (None, 1, "lost")]
    df = create_dataframe(
        spark, "key int, time int", [(1, 4), (1, 5), (1, 9), (2, 4), (3, 9), (None, 9)]
    )
    result_df = join_as_of(
        df,
        create_dataframe(spark, "key int, time int, tier string", states),
        "key",
        "time",
    )
    assert_same_rows(
        result_df.select("key", "time", "then.tier", "now.tier").collect(),
        [(1, 4, "a", "c"), (1, 5, None, "c"), (1, 9, "c", "c"), (2, 4, None, "x")]
        + [(3, 9, None, None), (None, 9, None, None)],
    )


@pytest.mark.parametrize("ranged", [True, False])
def test_running_totals_carry_across_blocks(spark, ranged):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), n, rng.randrange(9))
        for n in range(2_000)
    ]
    df = create_dataframe(spark, "key string, place int, size int", rows)
    block = None if ranged else floor(col("place") / 70)
    result_df = with_running_totals(
        df, ["key"], ["place"], {"size": col("size")}, block
    )

    expected = []
    for key in ("a", "b", None):
        group_rows = [row for row in rows if row[0] == key]
        running_totals = list(accumulate(size for _, _, size in group_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]
    assert_same_rows(result_df.collect(), expected)


def test_finds_previous_row_across_blocks_of_hot_key(spark):
    rng = random.Random(0)
    keys = [rng.choice([7, None, rng.randrange(500)]) for _ in range(15_000)]
    rows = [(key, rng.randrange(3_000)) for key in keys] + [(7, 1_500)] * 3_000
    result_df = with_previous(
        create_dataframe(spark, "key int, time int", rows), ["key"], ["time"]
    )
    assert "_block" in get_physical_plan(result_df)

    times_by_key = defaultdict(set)
    for key, time in rows:
        times_by_key[key].add(time)
    expected = [
        (key, time, previous_time)
        for key, times in times_by_key.items()
        for previous_time, time in pairwise([None, *sorted(times)])
    ]
    assert_same_rows(
        result_df.select("key", "time", "previous.time").collect(), expected
    )


def test_selection_finds_exact_percentiles_across_distributions(spark):
    rng = random.Random(0)
    groups = {
        "single": [5.0],
        "ties": [rng.choice([-1.0, 0.0, 500.0]) for _ in range(1_000)],
        "one band": [1e6 + rng.random() for _ in range(1_000)],
        "extremes": [
            rng.choice([-1, 1]) * 10.0 ** rng.randrange(-200, 200) for _ in range(1_000)
        ],
        None: [round(rng.lognormvariate(7, 1), 2) for _ in range(999)],
    }
    rows = [
        (key, amount) for key, amounts in groups.items() for amount in [*amounts, None]
    ]
    percentiles = (1, 50, 99, 100)
    targets = {
        str(percentile): reaches_percentile(percentile) for percentile in percentiles
    }
    df = create_dataframe(spark, "key string, loss double", rows)
    result_df = find_min_amount_where(df, ["key"], "loss", targets)

    expected = []
    for (key, amounts), percentile in product(groups.items(), percentiles):
        amount = sorted(amounts)[math.ceil(len(amounts) * percentile / 100) - 1]
        expected.append(
            (key, str(percentile), amount, sum(other < amount for other in amounts))
        )
    assert set(
        result_df.select("key", "target", "amount", "rows_below").collect()
    ) == set(expected)


class TestStratifiedSample:
    @pytest.fixture
    def rows(self):
        """Return a large stratum (one third duplicates) and strata at the 1-in-50 boundaries."""
        small_strata = [
            (f"s{size}", n) for size in (1, 49, 50, 51) for n in range(size)
        ]
        return (
            [(None, n) for n in range(20_000)]
            + [(None, 10_000)] * 10_000
            + small_strata
        )

    def draw(self, spark, rows, seed=0):
        df = create_dataframe(spark, "stratum string, value int", rows)
        return sampling.stratified_sample(df, ["stratum"], 50, seed).collect()

    def test_sizes_and_weights_are_exact(self, spark, rows):
        sample = self.draw(spark, rows)
        sizes = Counter(row.stratum for row in sample)
        assert sizes == {None: 600, "s1": 1, "s49": 1, "s50": 1, "s51": 2}
        assert sum(row.weight for row in sample) == pytest.approx(len(rows))
        assert not Counter((row.stratum, row.value) for row in sample) - Counter(rows)

    def test_samples_duplicates_proportionally_across_chunks(
        self, spark, rows, monkeypatch
    ):
        monkeypatch.setattr(sampling, "_COPIES_PER_CHUNK", 7)
        assert sum(row.value == 10_000 for row in self.draw(spark, rows)) in (200, 201)

    def test_sample_depends_on_content_and_seed_only(
        self, spark, rows, configure, monkeypatch
    ):
        baseline = self.draw(spark, rows)
        assert Counter(baseline) != Counter(self.draw(spark, rows, seed=1))
        configure({"spark.sql.shuffle.partitions": "3"})
        monkeypatch.setattr(sampling, "find_hot_keys", lambda df, keys: None)
        assert Counter(baseline) == Counter(self.draw(spark, rows[::-1]))


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1_000, 1_300), 300)
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled_nodes),
        *((9_999, n) for n in range(2_000, 6_000)),
    ]
    edges += [(-1, -2), (-2, -1), (-3, -2), (-1, -3), (500, 500)]
    result_df = connected_components(
        create_dataframe(spark, "a int, b int", edges), "a", "b"
    )
    components = [
        range(200),
        shuffled_nodes,
        [*range(2_000, 6_000), 9_999],
        [-1, -2, -3],
    ]
    expected = [
        (node, min_id)
        for nodes in components
        for min_id in [min(nodes)]
        for node in nodes
    ]
    assert_same_rows(result_df.collect(), expected)


def is_one_edit_apart(first, second):
    longer, shorter = sorted((first, second), key=len, reverse=True)
    if len(longer) == len(shorter):
        return sum(a != b for a, b in zip(longer, shorter)) == 1
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(0)
    short_texts = {"".join(rng.choices("aé😀", k=rng.randrange(9))) for _ in range(500)}
    text = "".join(rng.choices("abłc ", k=1_500))
    long_texts = {text, text[1:], text[:-1], text + "x", "x" + text[1:-1] + "x"}
    long_texts |= {
        text[:n] + edit + text[n + 1 :]
        for n in (77, 78, 1_499)
        for edit in ("", "未", "xy")
    }
    texts = sorted(short_texts | long_texts)
    rows = [(1, text) for text in texts] + [(2, "aaaa"), (3, "aaab")]
    result_df = find_one_edit_pairs(
        create_dataframe(spark, "key int, text string", rows), ["key"], "text"
    )
    expected = [
        (1, *pair) for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    ]
    assert_same_rows(result_df.collect(), expected)
