"""Test DataFrame operators against pure Python reference results on skewed random data."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, get_executed_plan, collect_sorted_rows
from wattledger.errors import MissingColumnsError
from wattledger.operators import joins, merge, ranking, runs, slices
from wattledger.operators.components import connected_components
from wattledger.operators.staging import run_concurrently, stage

SCHEMA = "key STRING, position INT, value INT"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    keys = ["hot"] * 12 + ["", "b", "c", "d"]
    return [("alone", 0, 1)] + [
        (rng.choice(keys), n, rng.choice([None, 1, 1, 2])) for n in range(1, 120)
    ]


def group_rows_by_key(rows) -> dict[str, list[tuple]]:
    return {
        key: list(group) for key, group in groupby(sorted(rows), key=lambda row: row[0])
    }


def test_keep_last_preserves_entire_rows_with_nulls(spark, rows):
    deduplicated_df = merge.keep_last(
        make_df(spark, SCHEMA, rows * 2), ["key"], ["position"]
    )
    assert collect_sorted_rows(deduplicated_df) == [
        series[-1] for series in group_rows_by_key(rows).values()
    ]


def test_hot_keys_are_reduced_before_shuffle(spark, rows):
    df = make_df(spark, SCHEMA, rows)
    assert (
        "partial_max"
        in get_executed_plan(merge.keep_last(df, ["key"], ["position"])).split(
            "Exchange"
        )[1]
    )
    assert (
        "WindowGroupLimit"
        in get_executed_plan(ranking.keep_first(df, ["key"], ["position"])).split(
            "Exchange"
        )[1]
    )


def test_union_as_text_preserves_leading_zeros_and_double_precision(spark):
    stored_df = make_df(spark, "code STRING, size STRING", [("01", "5")])
    batch_df = make_df(spark, "code BIGINT, size DOUBLE", [(1, 0.1 + 0.2), (-1, 1e21)])
    union_rows = collect_sorted_rows(
        merge.union_as_text(stored_df, batch_df, ["code", "size"])
    )
    assert [(code, float(size)) for code, size in union_rows] == [
        ("-1", 1e21),
        ("01", 5),
        ("1", 0.1 + 0.2),
    ]
    with pytest.raises(
        MissingColumnsError, match="The batch lacks required columns: size"
    ):
        merge.union_as_text(stored_df, batch_df.drop("size"), ["code", "size"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, as_if_huge, how):
    df = make_df(spark, SCHEMA, [*rows, (None, 999, 1)])
    lookup_df = make_df(
        spark,
        "key STRING, label INT",
        [("hot", 1), ("hot", 2), ("b", 3), (None, 4), ("other", 5)],
    )
    joined_df = joins.lookup_join(df, lookup_df, ["key"], ["position"], how)
    assert "_salt" in get_executed_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_temporary_columns_do_not_overwrite_input_columns(spark, rows, as_if_huge):
    colliding_columns = {
        name: F.lit(name) for name in ("_place", "_SALT", "_salt_", "_salts")
    }
    df = make_df(spark, SCHEMA, rows).withColumns(colliding_columns)
    joined_df = joins.lookup_join(
        df, make_df(spark, "key STRING", [("hot",)]), ["key"], ["position"]
    )
    first_df = ranking.keep_first(joined_df, ["key"], ["position"])
    assert first_df.columns == df.columns and collect_sorted_rows(
        first_df, *colliding_columns
    ) == [tuple(colliding_columns)]


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert joins.fits_broadcast(spark.range(100_000))
    assert not joins.fits_broadcast(
        spark.range(100).withColumn("name", F.repeat(F.lit("x"), 1_000_000))
    )


def test_small_file_with_large_uncompressed_rows_is_not_broadcast(spark, tmp_path):
    spark.range(4000).select(
        F.array(F.repeat(F.lit("x"), 100_000)).alias("names")
    ).write.parquet(f"{tmp_path}/lookup")
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 1_000_000
    assert not joins.fits_broadcast(spark.read.parquet(f"{tmp_path}/lookup"))


def test_session_config_can_disable_broadcast(spark):
    assert joins.fits_broadcast(stage(spark.range(1), "one row"))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not joins.fits_broadcast(stage(session.range(1), "one row"))


def test_substring_join_finds_exactly_the_contained_terms(spark):
    rng = random.Random(7)

    def make_random_string(max_length: int) -> str:
        return "".join(rng.choices("ab _\n\U0001f50c", k=rng.randint(0, max_length)))

    texts = [(n, make_random_string(9), make_random_string(3)) for n in range(60)]
    terms = sorted({make_random_string(5) for _ in range(150)})
    matches_df = joins.substring_join(
        make_df(spark, "id INT, first STRING, second STRING", texts),
        F.array("first", "second"),
        make_df(spark, "term STRING", [(term,) for term in terms]),
        "term",
    )
    assert collect_sorted_rows(matches_df, "id", "term") == [
        (n, t) for n, first, second in texts for t in terms if t in first or t in second
    ]


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_are_consecutive_across_partitions(spark, rows, many_ranges):
    df = make_df(spark, SCHEMA, rows)
    numbered_df = ranking.number_rows(df, [F.desc("position")])
    assert len(numbered_df.inputFiles()) > 4
    assert collect_sorted_rows(numbered_df, "position", "row_no") == [
        (n, len(rows) - n) for n in range(len(rows))
    ]
    expected = [
        (*row, n)
        for series in group_rows_by_key(rows).values()
        for n, row in enumerate(series, 1)
    ]
    assert (
        collect_sorted_rows(ranking.number_rows(df, ["position"], ["key"])) == expected
    )


@pytest.mark.parametrize("limit", [0, 12, 1000])
@pytest.mark.parametrize(("column", "kind"), [("key", "string"), ("position", "int")])
def test_pagination_handles_in_range_and_out_of_range_offsets(
    spark, rows, monkeypatch, limit, column, kind
):
    monkeypatch.setattr(slices, "TOP_K_LIMIT", limit)
    sorted_rows = sorted(rows, key=lambda row: row[column == "position"], reverse=True)
    numbered_rows = [(*row, row_no) for row_no, row in enumerate(sorted_rows, 1)]
    df = make_df(spark, SCHEMA, rows)
    order = [F.desc(column), "position"]
    bucket = -slices.sort_bucket(F.col(column), kind)
    for offset in (0, 85, 115, 120, 2**70):
        assert (
            slices.paginate_rows(df, order, bucket, offset, 10).collect()
            == numbered_rows[offset : offset + 10]
        )


@pytest.mark.parametrize("limit", [0, 20, 1000])
def test_value_runs_are_independent_of_skew_threshold(
    spark, rows, monkeypatch, many_ranges, limit
):
    expected = []
    for key, series in group_rows_by_key(rows).items():
        value_runs = [
            list(group) for _, group in groupby(series, key=lambda row: row[2])
        ]
        starts = [run[0][1] for run in value_runs] + [None]
        expected += [
            (key, n + 1, starts[n], run[0][2], len(run), starts[n + 1])
            for n, run in enumerate(value_runs)
        ]

    monkeypatch.setattr(ranking, "GROUP_ROW_LIMIT", limit)
    df = make_df(spark, SCHEMA, rows + rows[:30])
    runs_df = runs.find_value_runs_with_skew(
        df, ["key"], ["position"], ["value"], runs.crowded_keys(df, ["key"])
    )
    assert (
        collect_sorted_rows(
            runs_df,
            "key",
            "run_no",
            "position",
            "value",
            "run_rows",
            "next_start.position",
        )
        == expected
    )


def test_connected_components_on_long_chains_and_star_graphs(spark):
    shuffled_nodes = random.Random(9).sample(range(300, 600), 300)
    chain_edges = [(n, n + 1) for n in range(200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges = chain_edges + [(999, n) for n in range(700, 800)] + [(5000, 5000), (1, 0)]
    roots = dict(
        connected_components(make_df(spark, "a INT, b INT", edges), "a", "b").collect()
    )
    components = [range(201), range(300, 600), [*range(700, 800), 999]]
    assert roots == {
        node: component[0] for component in components for node in component[1:]
    }


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
