"""Test the generic operators against brute-force results on random, skewed data."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from subtide.errors import DataQualityError, MissingColumnsError
from subtide.operators import constraints, joins, keyed, ranking, sessions, timeline
from subtide.operators.sampling import sample_exact_size
from tests.support import (
    assert_matches_csv,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    settings,
)


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.fixture
def hot_rows(spark):
    """Return 24,000 skewed rows in 8 partitions: a third have key 0 and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id") % 5000)
    return spark.range(24_000, numPartitions=8).select(key.cast("long").alias("key"))


class TestJoins:
    @pytest.mark.usefixtures("no_broadcast")
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_lookup_matches_plain_join(self, spark, hot_rows, how):
        lookup_df = spark.range(0, 5000, 2).select(
            F.col("id").alias("key"), (F.col("id") * 7).alias("value")
        )
        assert_rows_equal(
            joins.lookup_join(hot_rows, lookup_df, "key", how),
            hot_rows.join(lookup_df, "key", how),
        )

    @pytest.mark.usefixtures("no_broadcast")
    def test_salting_spreads_identical_rows_across_partitions(self, spark, hot_rows):
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            joined_df = joins.lookup_join(
                hot_rows, spark.range(5000).toDF("key"), "key", "left"
            )
            partition_sizes = Counter(
                partition
                for (partition,) in joined_df.select(F.spark_partition_id()).collect()
            )
        assert max(partition_sizes.values()) < 24_000 / 3

    @pytest.mark.usefixtures("no_broadcast")
    def test_salted_lookup_handles_empty_input(self, spark, hot_rows):
        assert joins.lookup_join(
            hot_rows.where("key < 0"), spark.range(5).toDF("key"), "key"
        ).isEmpty()

    def test_lookup_is_broadcast_only_within_threshold(self, spark):
        small_df, medium_df, large_df = (
            spark.range(row_count).toDF("key") for row_count in (10**3, 10**7, 10**12)
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            large_df.join(joins.with_join_hint(small_df), "key")
        )
        assert "ShuffledHashJoin" in get_physical_plan(
            large_df.join(joins.with_join_hint(medium_df), "key")
        )
        assert "SortMergeJoin" in get_physical_plan(
            large_df.join(joins.with_join_hint(large_df), "key")
        )

    @pytest.mark.parametrize("rows_per_tile", [1, 1000])
    def test_interval_join_matches_brute_force(
        self, spark, dice, monkeypatch, rows_per_tile
    ):
        monkeypatch.setattr(joins, "_ROWS_PER_TILE", rows_per_tile)
        max_gap = timedelta(hours=5)
        left, right = (
            [
                (
                    dice.choice("aab"),
                    datetime(2024, 3, 9) + timedelta(hours=dice.randrange(60)),
                )
                for _ in range(50)
            ]
            for _ in range(2)
        )
        dfs = create_df(spark, "k string, c timestamp_ntz", left), create_df(
            spark, "k string, e timestamp_ntz", right
        )
        expected = [
            (k, c, e)
            for k, c in left
            for right_key, e in right
            if k == right_key and c <= e <= c + max_gap
        ]
        assert_rows_equal(joins.interval_join(*dfs, "k", "c", "e", max_gap), expected)

    def test_null_group_keys_match_each_other(self, spark):
        left = create_df(spark, "g string, a int", "x,1\n,2")
        right = create_df(spark, "g string, b int", ",3\ny,4")
        assert_matches_csv(
            joins.null_safe_join(left, right, ["g"], "left"), "x,1,\n,2,3"
        )
        assert_matches_csv(
            joins.union_and_sum([left, right], ["g"]), "x,1,0\n,2,3\ny,0,4"
        )


class TestKeyed:
    def test_first_and_last_per_key_return_entire_rows(self, spark):
        df = create_df(
            spark, "value string, k string, n int", "old,a,1\n,a,3\nmid,a,2\nonly,b,9"
        )
        assert_matches_csv(keyed.first_per_key(df, ["k"], ["n"]), "old,a,1\nonly,b,9")
        assert_matches_csv(keyed.last_per_key(df, ["k"], ["n"]), ",a,3\nonly,b,9")

    @pytest.mark.usefixtures("no_broadcast")
    def test_composite_keys_match_on_all_columns(self, spark):
        def build_keys(df):
            return df.select(
                F.col("id").cast("string").alias("a"), (F.col("id") % 3).alias("b")
            )

        stored_df = build_keys(spark.range(50_000))
        batch_df = build_keys(spark.range(40_000, 60_000, 7))
        assert_rows_equal(
            keyed.filter_by_batch_keys(stored_df, batch_df, ["a", "b"]),
            stored_df.intersect(batch_df),
        )
        assert_rows_equal(
            keyed.filter_new_rows(batch_df, stored_df, ["a", "b"]),
            batch_df.subtract(stored_df),
        )

    def test_upsert_replaces_entire_rows(self, spark):
        stored = create_df(spark, "k int, a string, b string", "1,x,y\n2,x,\n3,x,y")
        merged = keyed.upsert_by_key(
            stored,
            create_df(spark, "b string, a string, k int", ",x,1\n,x,2\nn,n,4"),
            ["k"],
        )
        expected = "1,x,,updated\n2,x,,unchanged\n3,x,y,unchanged\n4,n,n,inserted"
        assert_matches_csv(keyed.classify_changes(merged, stored, ["k"]), expected)


class TestTimeline:
    def test_running_coverage_matches_range_join(self, spark, dice):
        intervals = [
            (dice.choice("aaabcd"), dice.randrange(40), dice.choice([None, *range(45)]))
            for _ in range(30)
        ]
        changes_df = timeline.coverage_changes(
            create_df(spark, "k string, s int, e int", intervals), ["k"], "s", "e"
        )
        per_step_df = changes_df.groupBy("step").agg(F.sum("change").alias("change"))
        filled_df = timeline.fill_timeline(
            per_step_df, "step", 10, 60, running={"covered": F.sum("change")}
        )
        expected = [
            (t, len({k for k, s, e in intervals if s <= t and (e is None or e > t)}))
            for t in range(10, 61)
        ]
        assert_rows_equal(filled_df.select("step", "covered"), expected)

    def test_fill_includes_earlier_steps_and_carries_totals_forward(self, spark):
        sparse = create_df(
            spark, "g string, step int, n int", "a,0,5\na,3,1\n,2,7\nlate,999999999,1"
        )
        filled = timeline.fill_timeline(
            sparse, "step", 1, 3, by=["g"], running={"total": F.sum("n")}
        )
        assert_matches_csv(
            filled,
            "1,a,0,5\n2,a,0,5\n3,a,1,6\n1,,0,0\n2,,7,7\n3,,0,7\n1,late,0,0\n2,late,0,0\n3,late,0,0",
        )

    def test_empty_or_null_range_returns_no_rows(self, spark):
        sparse = create_df(spark, "step int, n int", "2,1")
        assert timeline.fill_timeline(sparse, "step", 3, 1).isEmpty()
        assert timeline.fill_timeline(
            sparse, "step", F.lit(None).cast("int"), 5
        ).isEmpty()


class TestRanking:
    @pytest.mark.parametrize("bucket_width", [1, 7, 10**6])
    def test_exact_quantiles_match_numpy(self, spark, dice, bucket_width):
        groups = {
            "one": [5],
            "two": [-3, 40],
            None: [dice.choice([9, dice.randrange(-50, 50)]) for _ in range(200)],
        }
        rows = [
            (name, value) for name, values in groups.items() for value in values
        ] + [("two", None), ("no", None)]
        quantiles = {"low": 0.0, "median": 0.5, "tail": 0.9, "high": 1.0}
        df = create_df(spark, "g string, v bigint", rows)
        actual = ranking.exact_quantiles(df, ["g"], F.col("v"), quantiles, bucket_width)
        expected = [
            (name, *np.quantile(values, [*quantiles.values()]).tolist())
            for name, values in groups.items()
        ]
        assert_rows_equal(actual, expected)

    def test_quantiles_pre_aggregate_before_joining(self, spark, hot_rows):
        quantiles_df = ranking.exact_quantiles(
            hot_rows, [], F.col("key"), {"median": 0.5}, 100
        )
        plan_nodes = re.findall(
            r"- (HashAggregate|Exchange|\w+Join|Range)\b",
            get_physical_plan(quantiles_df),
        )
        assert [parent for parent, node in pairwise(plan_nodes) if node == "Range"] == [
            "HashAggregate"
        ] * 2

    def test_running_totals_span_range_partitions(self, spark, dice):
        rows = [(dice.choice([10, 10, dice.randrange(100)]), key) for key in range(500)]
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            amounts = {"place": F.lit(1), "total": F.col("v")}
            actual = ranking.with_running_totals(
                create_df(spark, "v int, k int", rows),
                [F.desc("v"), F.asc("k")],
                amounts,
            )
        rows.sort(key=lambda row: (-row[0], row[1]))
        totals = list(accumulate(value for value, _ in rows))
        assert_rows_equal(
            actual,
            [
                (*row, index + 1, totals[index], 500, totals[-1])
                for index, row in enumerate(rows)
            ],
        )


class TestSampling:
    def drawn(self, df, size, seed=42):
        return {key for (key,) in sample_exact_size(df, "id", size, seed).collect()}

    def test_depends_on_seed_and_keys_only(self, spark):
        sample = self.drawn(spark.range(3000, numPartitions=2), 500)
        assert len(sample) == 500
        assert sample == self.drawn(spark.range(2999, -1, -1, numPartitions=7), 500)
        assert len(sample & self.drawn(spark.range(3000), 500, seed=43)) < 150

    def test_sample_is_uniform_and_subset_of_larger_sample(self, spark):
        small, large = (
            self.drawn(spark.range(40_000), size) for size in (5_000, 20_000)
        )
        assert len(large) == 20_000 and small < large
        assert all(
            abs(count / 5_000 - 0.1) < 0.02
            for count in Counter(key // 4_000 for key in small).values()
        )

    @pytest.mark.parametrize("size", [0, -1, 10, 11])
    def test_returns_all_rows_when_size_is_nonpositive_or_at_least_row_count(
        self, spark, size
    ):
        assert self.drawn(spark.range(10), size) == set(range(10))


def test_sessionization_matches_sequential_scan(spark, dice):
    gap = timedelta(minutes=30)
    deltas = [
        timedelta(0),
        timedelta(minutes=7),
        gap,
        gap + timedelta(microseconds=1),
        timedelta(hours=9),
    ]
    timestamps = list(
        accumulate(
            (dice.choice(deltas) for _ in range(400)), initial=datetime(1969, 12, 20)
        )
    )
    groups = [[timestamps[0]]]
    for ts in timestamps[1:]:
        if ts - groups[-1][-1] > gap:
            groups.append([])
        groups[-1].append(ts)
    df = create_df(
        spark,
        "k string, at timestamp_ntz",
        [("a", ts) for ts in dice.sample(timestamps, len(timestamps))],
    )
    actual = sessions.merge_into_sessions(
        sessions.build_partial_sessions(df, "k", "at", gap, {"n": F.count("*")}),
        "k",
        gap,
    )
    assert_rows_equal(
        actual,
        [
            ("a", i, group[0], group[-1], len(group))
            for i, group in enumerate(groups, start=1)
        ],
    )


class TestConstraints:
    def test_missing_columns_are_reported_in_sorted_order(self, spark):
        with pytest.raises(MissingColumnsError, match="Region, plan$"):
            constraints.require_columns(
                create_df(spark, "id int, region string", []), ["plan", "id", "Region"]
            )

    def test_composite_key_violations(self, spark):
        df = create_df(
            spark,
            "a int, b int, v string",
            "1,1,x\n1,2,x\n2,2,x\n2,2,x\n3,3,x\n3,3,\n3,3,\n4,,x",
        )
        assert_matches_csv(
            constraints.find_key_violations(df, ["a", "b"]),
            "2,2,repeated,2,1\n3,3,repeated,3,2\n4,,null,1,1",
        )

    def test_key_violation_check_does_not_shuffle_payload_columns(self, spark):
        df = spark.range(9).selectExpr("id % 4 AS k", "repeat('x', int(id)) AS payload")
        plan = get_physical_plan(constraints.find_key_violations(df, ["k"]))
        shuffle_nodes = re.findall(
            r"(?:Exchange hashpartitioning|HashAggregate)\(.*", plan
        )
        assert shuffle_nodes and not any("payload" in node for node in shuffle_nodes)

    def test_enforce_constraints_reports_all_violations(self, spark):
        assert (
            constraints.enforce_constraints(
                create_df(spark, "k int, v int", "1,1\n2,"), "good", ["k"], []
            )
            == 2
        )
        with pytest.raises(
            DataQualityError,
            match=r"bad: k is null; v is null; 1 repeated values of \(k\)",
        ):
            constraints.enforce_constraints(
                create_df(spark, "k int, v int", "1,1\n1,\n,3"), "bad", ["k"], ["v"]
            )
