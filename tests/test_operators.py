"""Compare the operators with brute-force results, using skewed data and large-data query plans."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import (
    frames,
    graphs,
    grouped,
    itemsets,
    joins,
    ranking,
    windows,
)
from tallyhouse.sources.scratch import materialize
from tests.helpers import assert_tables_equal, frame, sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def chance():
    return random.Random(7)


def sample_skewed_key(rng, num_keys=20):
    """Return a random key, skewed so that key 0 accounts for over a third of the samples."""
    return 0 if rng.random() < 0.4 else rng.randrange(num_keys)


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


class TestRanking:
    @pytest.mark.parametrize("size", [0, 1, 4, 5, 7, 503])
    def test_ntiles_match_unpartitioned_window(self, spark, chance, size):
        values = [(key, chance.choice([None, 1, 1, 1, 2, 3]), 5) for key in range(size)]
        df = frame(spark, "key int, often_tied int, all_tied int", values)
        measures = {
            "up": F.col("often_tied"),
            "down": -F.col("often_tied"),
            "flat": F.col("all_tied"),
        }
        expected_cols = {
            name: F.ntile(5).over(Window.orderBy(value, "key"))
            for name, value in measures.items()
        }
        assert_tables_equal(
            ranking.with_ntiles(df, measures, ["key"]), df.withColumns(expected_cols)
        )

    def test_ntiles_support_per_measure_filter(self, spark):
        df = frame(spark, "key int", [(key,) for key in range(6)])
        key = F.col("key")
        scored_df = ranking.with_ntiles(
            df, {"some": key, "all": key}, ["key"], tiles=2, among={"some": key > 2}
        )
        assert sorted_rows(scored_df) == [
            (0, None, 1),
            (1, None, 1),
            (2, None, 1),
            (3, 1, 2),
            (4, 1, 2),
            (5, 2, 2),
        ]

    def test_row_numbers_are_consecutive_in_code_point_order(self, spark, chance):
        codes = [
            *(f"{number}x" for number in range(300)),
            "",
            "Z",
            "a",
            "Ｚ",
            "\U0001f381",
        ]
        df = frame(
            spark, "code string", [(code,) for code in chance.sample(codes, len(codes))]
        )
        numbered_df = ranking.with_row_number(df, ["code"], "key", first=41)
        assert sorted_rows(numbered_df, "key", "code") == list(
            enumerate(sorted(codes), 41)
        )


class TestSplitWindow:
    @pytest.fixture
    def rows(self, spark, chance):
        values = [
            (sample_skewed_key(chance), time, chance.randint(-5, 9))
            for time in range(900)
        ]
        return frame(spark, "key int, time int, value int", values)

    @pytest.mark.parametrize("group", [["key"], []])
    def test_matches_native_window_functions(self, rows, group):
        value, time = F.col("value"), F.col("time")
        sparse = F.when(time % 400 == 50, value)
        window = Window.partitionBy(*group).orderBy("time")
        pairs = {
            "running": (windows.running_sum(value), F.sum(value).over(window)),
            "whole": (
                windows.group_sum(value),
                F.sum(value).over(Window.partitionBy(*group)),
            ),
            "highest": (windows.running_max(sparse), F.max(sparse).over(window)),
            "earlier": (
                windows.running_max(sparse, -1),
                F.max(sparse).over(window.rowsBetween(-1000, -1)),
            ),
            "before": (windows.previous(time), F.lag(time).over(window)),
            "after": (windows.lead_monotonic(time), F.lead(time).over(window)),
        }
        split_cols, expected_cols = (
            {name: pair[i] for name, pair in pairs.items()} for i in (0, 1)
        )
        assert_tables_equal(
            windows.SplitWindow(group, ["time"]).with_columns(rows, split_cols),
            rows.withColumns(expected_cols),
        )

    def test_hot_key_spans_multiple_ranges(self, rows):
        ranged_df = windows.SplitWindow(["key"], ["time"]).cut(rows)
        assert (
            len(set(sorted_rows(ranged_df.filter("key = 0"), windows.RANGE_COLUMN)))
            >= 3
        )


class TestLookup:
    @pytest.fixture
    def rows(self, spark):
        """Return a skewed DataFrame where a third of the keys are 0 and a quarter are null."""
        key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 8 < 3 THEN NULL ELSE id % 1000 END AS key"
        return spark.range(240_000, numPartitions=12).selectExpr(key_expr)

    @pytest.fixture
    def dimension(self, spark):
        return spark.range(0, 1000, 2).selectExpr("id AS key", "id * 10 AS value")

    @pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
    @pytest.mark.parametrize("memory_limit", ["-1", "2k"], ids=["sorted", "hashed"])
    def test_salted_join_matches_unsalted_join(
        self, spark, rows, dimension, how, memory_limit
    ):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", memory_limit)
        actual = joins.lookup(rows, dimension, ["key"], how)
        expected = rows.join(dimension, "key", how)
        assert_tables_equal(
            actual.groupBy(*actual.columns).count(),
            expected.groupBy(*expected.columns).count(),
        )

    def test_only_hot_keys_are_selected_for_salting(self, rows):
        assert sorted_rows(joins.find_hot_keys(rows, ["key"]), "key") == [(0,), (None,)]

    def test_hot_key_is_spread_across_partitions(self, rows, dimension):
        joined_df = joins.lookup(rows, dimension, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        assert max_partition_share(rows.join(dimension, "key", "left")) > 1 / 3
        assert joined_df.filter("key = 0").select("task").distinct().count() >= 3

    def test_star_join_redistributes_duplicate_rows_from_single_partition(
        self, spark, dimension
    ):
        fact_df = spark.range(600_000, numPartitions=3).selectExpr(
            "if(id < 200000, 0, id % 500 * 2) AS key", "key AS other"
        )
        joined_df = joins.star_join(
            fact_df, {"key": dimension, "other": dimension.toDF("other", "again")}
        )
        assert max_partition_share(joined_df) < 2 / 8
        assert joined_df.filter("value = again AND value = key * 10").count() == 600_000

    def test_derived_dimension_is_materialized_only_if_estimated_large(
        self, spark, rows
    ):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
        aggregated_df = rows.groupBy("key").count()
        small_df = spark.range(3)
        assert not joins.fits_broadcast_threshold(aggregated_df)
        assert joins.fits_broadcast_threshold(joins.materialize_if_large(aggregated_df))
        assert joins.materialize_if_large(small_df) is small_df


class TestGroupedPicks:
    ROWS = [
        ("tie", "b"),
        ("tie", "a"),
        ("null tie", None),
        ("null tie", "a"),
        ("only null", None),
    ]
    ROWS += [("clear", "z"), ("clear", "z"), ("clear", "a")]

    def test_most_frequent_breaks_ties_nulls_first_by_default(self, spark):
        modes_df = grouped.most_frequent(
            frame(spark, "key string, text string", self.ROWS), "key", "text"
        )
        assert dict(sorted_rows(modes_df)) == {
            "tie": "a",
            "null tie": None,
            "only null": None,
            "clear": "z",
        }

    def test_most_frequent_can_prefer_non_null_values(self, spark):
        df = frame(spark, "key string, text string", self.ROWS)
        modes_df = grouped.most_frequent(df, "key", "text", null_competes=False)
        assert dict(sorted_rows(modes_df)) == {
            "tie": "a",
            "null tie": "a",
            "only null": None,
            "clear": "z",
        }

    def test_lower_medians_are_exact(self, spark, chance):
        groups = defaultdict(list)
        for _ in range(800):
            groups[sample_skewed_key(chance, 200)].append(chance.randrange(300))
        df = frame(
            spark,
            "key int, value int",
            [(key, value) for key in groups for value in groups[key]],
        )
        expected = sorted(
            (key, len(values), statistics.median_low(values))
            for key, values in groups.items()
        )
        assert sorted_rows(grouped.lower_median(df, "key", "value")) == expected


class TestGraphs:
    def test_connected_components_of_chain_hub_and_ring(self, spark, chance):
        chain = chance.sample(range(100, 160), 60)
        spokes = range(200, 240)
        ring = [300, 301, 302, 300]
        edges = [
            *itertools.pairwise(chain),
            *((250, spoke) for spoke in spokes),
            *itertools.pairwise(ring),
            (9, 9),
        ]
        actual = graphs.connected_components(
            frame(spark, "a bigint, b bigint", edges + edges[:5])
        )
        components = [set(chain), {250, *spokes}, set(ring)]
        assert sorted_rows(actual) == sorted(
            (node, min(nodes)) for nodes in components for node in nodes - {min(nodes)}
        )

    def test_page_rank_with_salted_hub_matches_power_iteration(self, spark, chance):
        pairs = {(0, node) for node in range(1, 30)} | {
            tuple(sorted(chance.sample(range(40), 2))) for _ in range(50)
        }
        edges = [(a, b, chance.randint(5, 20)) for a, b in sorted(pairs)]
        weights = defaultdict(dict)
        for a, b, weight in edges:
            weights[a][b] = weights[b][a] = weight
        scores = dict.fromkeys(weights, 1 / len(weights))
        for _ in range(8):
            contribs = {
                node: scores[node] / sum(weights[node].values()) for node in weights
            }
            scores = {
                node: 0.15 / len(weights)
                + 0.85
                * sum(contribs[src] * weight for src, weight in neighbors.items())
                for node, neighbors in weights.items()
            }
        ranks = sorted_rows(
            graphs.page_rank(
                frame(spark, "a int, b int, weight int", edges),
                8,
                0.85,
                edges_per_lane=6,
            )
        )
        assert {node: degree for node, degree, _ in ranks} == {
            node: len(weights[node]) for node in weights
        }
        assert {node: score for node, _, score in ranks} == pytest.approx(scores)


class TestItemsets:
    @pytest.fixture
    def baskets(self, chance):
        """Return many small baskets, plus more large ones than pair counting can handle separately."""
        sizes = [
            *(chance.randint(1, 6) for _ in range(120)),
            18,
            20,
            22,
            25,
            28,
            30,
            30,
        ]
        return [sorted(chance.sample(range(30), size)) for size in sizes]

    @pytest.fixture
    def memberships(self, spark, baskets):
        rows = [
            (str(basket_id), item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ]
        return materialize(frame(spark, "basket string, item int", rows))

    @staticmethod
    def count_subsets(baskets, size):
        return Counter(
            subset
            for basket in baskets
            for subset in itertools.combinations(basket, size)
        )

    @pytest.mark.parametrize("min_baskets", [1, 3, 7])
    def test_pair_counts_are_exact_across_tiles(
        self, baskets, memberships, min_baskets
    ):
        item_counts = self.count_subsets(baskets, 1)
        pair_counts = self.count_subsets(baskets, 2)
        expected = [
            (a, b, count, item_counts[a,], item_counts[b,])
            for (a, b), count in pair_counts.items()
            if count >= min_baskets
        ]
        assert sorted_rows(
            itemsets.frequent_pairs(memberships, min_baskets, tile_size=5)
        ) == sorted(expected)

    def test_avoids_pair_explosion_for_basket_with_all_items(self, spark):
        num_items = 40_000
        small_df = spark.range(num_items * 4).selectExpr(
            "string(id div 2) AS basket", f"id % {num_items} AS item"
        )
        all_items_df = spark.range(num_items).selectExpr(
            "'everything' AS basket", "id AS item"
        )
        pairs_df = itemsets.frequent_pairs(
            materialize(small_df.union(all_items_df)), min_baskets=5
        )
        assert sorted_rows(pairs_df) == [
            (item, item + 1, 5, 5, 5) for item in range(0, num_items, 2)
        ]

    def test_avoids_pair_explosion_for_large_baskets_with_low_overlap(self, spark):
        num_items = 400_000
        small_df = spark.range(num_items * 4).selectExpr(
            "string(id) AS basket", f"id % {num_items} AS item"
        )
        large_df = spark.range(num_items).selectExpr(
            "concat('huge', id % 20) AS basket", "id AS item"
        )
        shared_df = spark.range(60).selectExpr(
            "concat('huge', id % 20) AS basket", "id div 20 - 3 AS item"
        )
        pairs_df = itemsets.frequent_pairs(
            materialize(small_df.union(large_df).union(shared_df)), min_baskets=5
        )
        assert sorted_rows(pairs_df) == [
            (a, b, 20, 20, 20) for a, b in itertools.combinations(range(-3, 0), 2)
        ]

    def test_itemset_counts_are_exact_at_every_size(self, baskets, memberships):
        counts = sum(
            (self.count_subsets(baskets, size) for size in (2, 3, 4)), Counter()
        )
        actual = {
            tuple(items): count
            for items, count in sorted_rows(
                itemsets.frequent_itemsets(memberships, 7, 4)
            )
        }
        assert actual == {items: count for items, count in counts.items() if count >= 7}
        assert {len(items) for items in actual} == {2, 3, 4}


class TestFrames:
    def test_explode_sequence_crosses_chunk_boundaries(self, spark):
        limits = [("a", 1), ("b", 4), ("c", 9)]
        exploded_df = frames.explode_sequence(
            frame(spark, "key string, last int", limits), "last", "number", chunk_size=4
        )
        assert sorted_rows(exploded_df) == [
            (key, number) for key, last in limits for number in range(1, last + 1)
        ]

    def test_deduplicates_within_batches_without_shuffle(self, spark):
        duplicates_df = spark.range(9000, numPartitions=2).selectExpr(
            "nullif(id % 2, 0) AS key"
        )
        assert sorted_rows(frames.deduplicate_within_batches(duplicates_df)) == [
            (1,),
            (1,),
            (None,),
            (None,),
        ]

    def test_row_counts_include_empty_dataframes(self, spark):
        counts_df = frames.row_counts({"some": spark.range(3), "none": spark.range(0)})
        assert dict(sorted_rows(counts_df)) == {"some": 3, "none": 0}
