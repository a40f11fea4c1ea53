"""Test source targets against an iterative reference, and that dependent rounding preserves expectations and totals."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from subtide.llm import mixing
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets and weight > 0
        }
        targets = {
            name: (budget - sum(capped_targets.values()))
            * weight
            / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: max_copies * sizes[name]
            for name in uncapped_weights
            if targets[name] > max_copies * sizes[name]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | capped_targets | targets
        capped_targets |= newly_capped


@pytest.mark.parametrize("ratio", [0.3, 1.5, 3.0])
def test_source_targets_match_reference_allocation(spark, ratio):
    rng = random.Random(1)
    sizes = {f"s{index}": rng.choice([0, 5, 80, 3000]) for index in range(40)}
    weights = {name: float(rng.randrange(5)) for name in sizes}
    rows = [(name, sizes[name], weights[name]) for name in sizes]
    actual = mixing.compute_source_targets(
        create_df(spark, "source string, source_size long, weight double", rows),
        ratio,
        2,
    )
    expected = reference_budget_allocation(
        sizes, weights, ratio * sum(sizes.values()), 2
    )
    assert dict(actual.select("source", "target").collect()) == pytest.approx(expected)


def test_weights_cycle_by_code_point_with_null_last(spark):
    names = ["", "Z", "a10", "a2", "\uffff", "😀", None]
    weighted_sources = mixing.cyclic_weights([5, 2, 1])(
        create_df(spark, "source string", [(name,) for name in reversed(names)])
    )
    assert dict(weighted_sources.collect()) == dict(
        zip(names, [5, 2, 1, 5, 2, 1, 5], strict=True)
    )


def test_dependent_rounding_preserves_expectations_and_totals(spark):
    sizes = [1, 3, 3, 10, 40, 7, 2]
    probabilities = [0.9, 0.1, 0.5, 0.35, 0.6, 0.75, 0.2]
    n_pools = 3000
    index = (F.col("id") % len(sizes)).cast("int")
    entries = spark.range(n_pools * len(sizes)).select(
        F.col("id").cast("string").cast("binary").alias("digest"),
        F.floor(F.col("id") / len(sizes)).alias("pool"),
        F.lit(len(sizes)).alias("pool_entries"),
        F.lit(sizes)[index].alias("size"),
        (F.lit(sizes)[index] * F.lit(probabilities)[index]).alias("mass"),
    )
    rounded_up = mixing.apply_dependent_rounding(
        entries, len(sizes), fan_in=2, seed=0
    ).collect()
    selected = [divmod(int(digest), len(sizes)) for (digest,) in rounded_up]
    assert len(set(selected)) == len(selected)
    selection_counts = Counter(index for _, index in selected)
    totals = Counter()
    assert [
        selection_counts[index] / n_pools for index in range(len(sizes))
    ] == pytest.approx(probabilities, abs=0.035)
    for pool, index in selected:
        totals[pool] += sizes[index]
    expected_total = sum(
        size * probability
        for size, probability in zip(sizes, probabilities, strict=True)
    )
    assert all(
        abs(totals[pool] - expected_total) < max(sizes) for pool in range(n_pools)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark,
):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            "w " * rng.randrange(20),
            None,
            rng.choice(["hot", "hot", "hot", "b", None]),
        )
        for doc_id in range(6000)
    ]
    weights = mixing.named_weights({"hot": 2, "b": 1, None: 5})
    plan = mixing.plan_mix(documents(spark, rows), weights)
    words_by_target = defaultdict(int)
    for row in plan.collect():
        assert (
            row.copies - row.target // row.source_size in (0, 1)
            and row.copies <= 2
            or row["size"] == 0
        )
        words_by_target[row.target] += row.copies * row["size"]
    assert len(words_by_target) == 3 and all(
        abs(n_words - target) < 19 for target, n_words in words_by_target.items()
    )
    assert_rows_equal(
        plan, mixing.plan_mix(documents(spark, rows[::-1], partitions=7), weights)
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", get_physical_plan(plan)
    )


def test_mix_handles_edge_cases_and_duplicates_and_preserves_columns(spark):
    rows = make_edge_case_rows() + [(7, "same row", None, "echo")] * 1000
    corpus = with_conflicting_columns(documents(spark, rows))
    plan = mixing.plan_mix(
        corpus, mixing.named_weights({"odd": 20, "echo": 1}), budget_ratio=1.5
    )
    plan_rows = plan.collect()
    assert_rows_equal(
        [(row.doc_id, row["size"]) for row in plan_rows],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    duplicates = [row for row in plan_rows if row.source == "echo"]
    assert {row.copies for row in duplicates} == {1, 2} and abs(
        2 * sum(r.copies for r in duplicates) - duplicates[0].target
    ) < 2
    assert all(
        row.copies == 0 for row in plan_rows if row.source is None or row["size"] == 0
    )

    mixed = mixing.apply_mix(corpus, plan)
    assert mixed.dtypes == corpus.dtypes
    assert_rows_equal(
        mixed.select("doc_id", "copies"),
        [(row.doc_id, "mine") for row in plan_rows for _ in range(row.copies)],
    )
