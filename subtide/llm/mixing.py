"""Mix sources to target weights using pivotal dependent rounding. Uses only built-in Spark expressions.

A source's target divided by its size is the expected number of copies of each of its documents. The integer part is
assigned directly. Fractional parts are rounded jointly (Deville and Tillé, 1998; weighted by size, Srinivasan, 2001):
expected mass, in words, is moved at random between two documents until one of them is fully included or excluded.
This preserves each document's expectation, and preserves the source total exactly until one fractional document remains.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.functions.columns import row_digest
from subtide.llm.rows import explode_copies, replicate_rows
from subtide.llm.words import word_count
from subtide.operators.joins import lookup_join, union_by_name
from subtide.operators.ranking import with_running_totals
from subtide.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

_RANDOM_BITS = 53


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source by name. The `None` key matches a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(
            sources, [F.col("source").asc_nulls_last()], {"place": F.lit(1)}
        )
        weight = F.lit([float(weight) for weight in weights])[
            ((F.col("place") - 1) % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def compute_source_targets(
    sources: DataFrame, budget_ratio: float, max_copies: int
) -> DataFrame:
    """Add a `target` column that allocates `budget_ratio` times the total `source_size` in proportion to `weight`.

    Targets are capped at `max_copies` times the source size, and the excess is redistributed (water-filling), so all
    uncapped sources get the same number of words per unit of weight. With sources sorted in the order they reach their
    caps, that rate is the maximum over sources of the rate if only the preceding ones were capped, so no iteration is
    needed.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_copies
    sort_keys = [cap / weight, F.col("source")]
    running_totals = with_running_totals(
        sources.where(weight > 0), sort_keys, {"full": cap, "served": weight}
    )
    budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
    remaining_words = budget - (F.col("full") - cap)
    remaining_weight = F.col("served_overall") - F.col("served") + weight
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target",
        F.least(cap.cast("double"), F.greatest(weight, F.lit(0.0)) * words_per_weight),
    )


def _deterministic_uniform(*keys: Column) -> Column:
    """Hash the keys to a uniform value in [0, 1), so that task retries and reruns are reproducible."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - _RANDOM_BITS) / float(
        2**_RANDOM_BITS
    )


def _round_pair(left: Column, right: Column, draw: Column) -> Column:
    """Move as much mass as possible to one of two entries at random, preserving expectations, and return both."""
    total_mass = left["mass"] + right["mass"]
    left_max = F.least(total_mass, left["size"])
    right_max = F.least(total_mass, right["size"])
    left_min = total_mass - right_max
    move_to_left = draw * (left_max - left_min) < left["mass"] - left_min
    return F.array(
        left.withField("mass", F.when(move_to_left, left_max).otherwise(left_min)),
        right.withField(
            "mass", F.when(move_to_left, total_mass - left_max).otherwise(right_max)
        ),
    )


def _pivotal_sample(entries: Column, seed: Column) -> Column:
    """Round an array of entries pairwise. Return the rounded-up digests (`won`) and the remaining `residual` entry."""

    def merge_entry(state: Column, entry: Column) -> Column:
        def update_state(acc: Column, pair: Column) -> Column:
            first_is_rounded = (pair[0]["mass"] <= 0) | (
                pair[0]["mass"] >= pair[0]["size"]
            )
            rounded = pair[(~first_is_rounded).cast("int")]
            residual = pair[first_is_rounded.cast("int")]
            selected = F.when(
                rounded["mass"] > 0, F.array_append(acc["won"], rounded["digest"])
            ).otherwise(acc["won"])
            return F.struct(selected.alias("won"), residual.alias("residual"))

        # Aggregating over a one-element array binds the rounded pair to a variable, so it is evaluated only once.
        return F.aggregate(
            F.array(
                _round_pair(
                    state["residual"],
                    entry,
                    _deterministic_uniform(entry["digest"], seed),
                )
            ),
            state,
            update_state,
        )

    initial_state = F.struct(
        F.array().cast("array<binary>").alias("won"), entries[0].alias("residual")
    )
    return F.aggregate(F.slice(entries, 2, F.size(entries)), initial_state, merge_entry)


def apply_dependent_rounding(
    entries: DataFrame, max_pool_entries: int, fan_in: int, seed: int
) -> DataFrame:
    """Round each entry up with probability `mass` / `size`, and return the `digest` of those rounded up.

    Within a `pool` of `pool_entries` entries, the total size rounded up matches the total mass to within one entry's
    size. This is a tree aggregation: entries are hashed into nodes of about `fan_in`, and each node passes one residual
    to the next level, so a pool of any size is distributed across all tasks. Large entries are rounded first, which
    tends to keep residuals small.
    """
    selections, level = [], 0
    while level == 0 or fan_in**level < max_pool_entries:
        level += 1
        n_nodes = F.ceil(F.col("pool_entries") / fan_in**level)
        node_id = F.pmod(F.xxhash64("digest", F.lit(f"node {seed} {level}")), n_nodes)
        entry = F.struct(F.col("size").cast("double").alias("size"), "digest", "mass")
        members = F.sort_array(F.collect_list(entry), asc=False)
        grouped = entries.groupBy("pool", "pool_entries", node_id).agg(
            members.alias("members")
        )
        outcome = _pivotal_sample(F.col("members"), F.lit(f"duel {seed} {level}"))
        sampled = materialize(
            grouped.select("pool", "pool_entries", outcome.alias("outcome"))
        )
        selections.append(sampled.select(F.explode("outcome.won").alias("digest")))
        entries = sampled.select("pool", "pool_entries", "outcome.residual.*")
    root_draw = _deterministic_uniform(F.col("digest"), F.lit(f"root {seed}"))
    return union_by_name(
        [
            *selections,
            entries.where(root_draw * F.col("size") < F.col("mass")).select("digest"),
        ]
    )


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    *,
    budget_ratio: float = 1.0,
    max_copies: int = 2,
    fan_in: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `digest`. Sizes and targets are in words;
    see `compute_source_targets`. A source's sampled word count differs from its target by less than its longest
    document, and no document gets more than `max_copies` copies. The result depends only on the rows and the seed, not
    on row order or partitioning.

    There is one output row per input row, so empty input gives empty output. A null source is treated as a separate
    source, and a null id as an ordinary id. A null or empty text has size 0 and no copies. Copies are split as evenly
    as possible among duplicate rows. Other columns only contribute to the digest.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    doc_sizes = documents.select(
        row_digest(),
        "doc_id",
        F.col("source").cast("string"),
        word_count().alias("size"),
    )
    deduplicated = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats"))
    )
    sources = deduplicated.groupBy("source").agg(
        F.sum(F.col("size") * F.col("repeats")).alias("source_size"),
        F.count("*").alias("pool_entries"),
    )
    pool_key = F.to_json(F.struct("source"))
    targets = compute_source_targets(
        materialize(weighting(sources)), budget_ratio, max_copies
    )
    targets = targets.select(
        pool_key.alias("pool"), "pool_entries", "source_size", "target"
    )

    expected = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size") * F.col("repeats")
    ).otherwise(0.0)
    allocations = lookup_join(
        deduplicated.withColumn("pool", pool_key), targets, "pool"
    ).withColumns(
        {
            "certain": F.floor(expected),
            "mass": (expected - F.floor(expected)) * F.col("size"),
        }
    )
    max_pool_entries = targets.agg(F.max("pool_entries")).first()[0] or 0
    rounded_up = apply_dependent_rounding(
        allocations.where(F.col("mass") > 0), max_pool_entries, fan_in, seed
    )

    rounded_allocations = allocations.join(
        rounded_up.withColumn("extra", F.lit(1)), "digest", "left"
    )
    total_copies = F.col("certain") + F.coalesce("extra", F.lit(0))
    copies = F.floor((total_copies + F.col("repeat")) / F.col("repeats")).alias(
        "copies"
    )
    exploded = explode_copies(rounded_allocations, F.col("repeats"), "repeat")
    return exploded.select(
        "doc_id", "source", "size", "source_size", "target", copies, "digest"
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, according to the `plan_mix` output for the same documents."""
    return replicate_rows(
        documents, plan.groupBy("digest").agg(F.sum("copies").alias("copies"))
    )
