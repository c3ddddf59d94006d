"""Test source mixing against a reference that fully sorts each source by its sampling hash."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, table, words_of
from tests.support import get_executed_plan, collect_sorted_rows
from wattledger.llm import mixing

SCHEMA = "doc_id long, source string, text string"


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {"B": 10, "a": 100, "b": 400, "é": 90, None: 400}
    docs = table(
        spark,
        SCHEMA,
        [(n, source, "w " * size) for n, (source, size) in enumerate(sizes.items())],
    )
    sizes_df = mixing.measure_documents(docs)
    mix = mixing.plan_mix(
        sizes_df, mixing.round_robin_weights([5, 2, 1]), [1.5, 3.0], max_epochs=2
    )
    # The three small sources are capped at 400 of the 1500 words in total. "b" and the null source split the rest 1:2.
    targets = {"B": 20, "a": 200, "b": 1100 / 3, "é": 180, None: 2200 / 3}
    assert dict(
        collect_sorted_rows(mix.annotate(docs, 1.5), "source", "target")
    ) == pytest.approx(targets)
    assert collect_sorted_rows(mix.annotate(docs, 3.0), "copies") == [(2,)] * 5


def test_thresholds_match_full_sort_and_samples_are_nested(spark):
    rng, shares = random.Random(0), [0.1, 0.6, 1.5]
    rows = [
        (n, rng.choice(["hot"] * 6 + ["b", "c", "unwanted"]), "w " * rng.randint(1, 40))
        for n in range(20_000)
    ]
    docs = table(spark, SCHEMA, rows)
    sizes_df = mixing.measure_documents(docs)
    mix = mixing.plan_mix(
        sizes_df,
        mixing.weights_by_source({"hot": 3, "b": 2, "c": 1}),
        shares,
        max_epochs=3,
    )
    hash_by_id = dict(
        collect_sorted_rows(
            sizes_df.select(
                "doc_id", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
            )
        )
    )

    previous_sample = Counter()
    for share in shares:
        expected = Counter()
        for source, target in collect_sorted_rows(
            mix.annotate(sizes_df, share).select("source", "target").distinct()
        ):
            candidates = (
                sorted(
                    (hash_by_id[n], n, len(text) // 2)
                    for n, name, text in rows
                    if name == source
                )
                * 3
            )
            running_totals = list(
                accumulate((size for *_, size in candidates), initial=0)
            )
            cutoff = min(
                range(len(running_totals)),
                key=lambda count: (abs(running_totals[count] - target), -count),
            )
            expected.update(n for _, n, _ in candidates[:cutoff])
        sampled_df = mix.take(docs, share)
        assert (
            Counter(n for (n,) in collect_sorted_rows(sampled_df, "doc_id")) == expected
            and previous_sample <= expected
        )
        assert sampled_df.columns == docs.columns
        assert "Sort" not in get_executed_plan(
            sampled_df
        ) and "hashpartitioning" not in get_executed_plan(sampled_df)
        previous_sample = expected


def test_edge_case_rows_are_measured_and_mixing_is_deterministic(spark):
    rows = [
        (n, [None, ""][n % 2], text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "w " * 200_000])
    ]
    rows += (
        [(None, "s", "a b")] * 2 + [(9, "s", "a b c")] * 2 + [(10, "wordless", None)]
    )

    def run_mix(docs) -> list[tuple]:
        sizes_df = mixing.measure_documents(docs)
        mix = mixing.plan_mix(
            sizes_df, mixing.round_robin_weights([1]), [0.5], max_epochs=2
        )
        return collect_sorted_rows(
            mix.annotate(sizes_df, 0.5), "doc_id", "size", "copies"
        )

    actual = run_mix(table(spark, SCHEMA, rows))
    assert Counter(row[:2] for row in actual) == Counter(
        (n, len(words_of(text))) for n, _, text in rows
    )
    assert actual == run_mix(
        table(spark, SCHEMA, rows[::-1]).repartition(5)
    ) and actual[-1] == (10, 0, 0)
    assert run_mix(table(spark, SCHEMA, [])) == []
