"""Larger tables get more tasks rather than larger tasks, and their rows are not shuffled unnecessarily."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
)
from wattledger.ingest import overlap
from wattledger.ingest.landed import merge_landed
from wattledger.model import summaries
from wattledger.model.tables import Model
from wattledger.operators import joins, merge, ranking, task_sizes
from wattledger.operators.staging import stage
from wattledger.plans import loads, loads_sql, raw, raw_sql, streams, streams_sql
from wattledger.schemas import (
    FACILITY_SCHEMA,
    GENERATOR_SCHEMA,
    LANDED_ROW_SCHEMA,
    OUTAGE_SCHEMA,
    VIEW_REQUEST_SCHEMA,
)
from wattledger.sources.dataset import read_landed, read_raw
from wattledger.streaming.landing import (
    run_available_now,
    for_each_batch,
    read_landing_stream,
)
from wattledger.views import saved


@pytest.fixture
def coarse(spark, monkeypatch):
    """Return a session with one shuffle partition, and lower the target task size so the data needs multiple tasks."""
    monkeypatch.setattr(task_sizes, "TASK_BYTES", 2048)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture
def store_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write, excluding scratch tables and logs."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **kwargs):
        if "/warehouse" in path and "/logs/" not in path:
            plans.append(get_executed_plan(writer._df))
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_shuffle_partition_counts(*plans: str) -> list[int]:
    return [
        int(count)
        for plan in plans
        for count in re.findall(r"Exchange \w+partitioning\(.*, (\d+)\), ", plan)
    ]


def assert_correct_and_distributed(result_df, expected) -> None:
    assert min(get_shuffle_partition_counts(get_executed_plan(result_df))) > 1
    assert_same_table(result_df.toArrow(), expected)


def test_stream_reads_small_splits_without_changing_session_config(
    coarse, awkward_dir, warehouse
):
    original_conf = coarse.conf.getAll
    partition_counts = []
    stream_df = read_landing_stream(
        coarse, f"{awkward_dir}/landed_rows.parquet", LANDED_ROW_SCHEMA
    )
    run_available_now(
        for_each_batch(
            warehouse,
            "splits",
            stream_df,
            lambda batch_df, _: partition_counts.append(
                batch_df.rdd.getNumPartitions()
            ),
        )
    )
    assert min(partition_counts) > 1
    assert stream_df.sparkSession is coarse and coarse.conf.getAll == original_conf


def test_cutoff_is_looked_up_only_for_pulls_with_late_rows(spark):
    df = make_df(
        spark,
        "feed_id BIGINT, pull_no INT, period STRING",
        [(1, 1, "b"), (1, 2, "b"), (1, 3, "a")],
    )
    pulls_df = overlap.get_latest_period_per_pull(df)
    result_df = overlap.with_pull_cutoff(df, pulls_df, pulls_df)
    assert collect_sorted_rows(result_df, "pull_no", "cutoff") == [
        (1, None),
        (2, None),
        (3, "b"),
    ]


def test_streaming_overlap_upsert_writes_with_multiple_tasks(
    coarse, awkward_dir, store_plans
):
    result_df = streams.stream_overlap_upsert(coarse, awkward_dir)
    assert_same_table(
        result_df.toArrow(), run_sql(awkward_dir, streams_sql.STREAM_OVERLAP_UPSERT)
    )
    assert min(get_shuffle_partition_counts(*store_plans[-2:])) > 1


def test_merge_with_extra_fields_shuffles_once(
    spark, awkward_dir, warehouse, store_plans
):
    warehouse.raw.overwrite(read_raw(spark, awkward_dir))
    store_plans.clear()
    merge_landed(warehouse, read_landed(spark, awkward_dir), ["unit", "remark"])
    assert len(get_shuffle_partition_counts(*store_plans)) == 1


@pytest.mark.parametrize(("limit", "shuffles"), [(10_000, 1), (50, 2)])
def test_skewed_key_is_partially_deduplicated_before_final_shuffle(
    coarse, monkeypatch, limit, shuffles
):
    monkeypatch.setattr(ranking, "GROUP_ROW_LIMIT", limit)
    batch_df = stage(coarse.range(2_000).withColumn("key", F.lit(1)), "batch")
    merged_df = merge.upsert_rows(
        batch_df.filter("id = 0"),
        batch_df,
        ["key"],
        ["id"],
        ranges={"half": F.col("key") % 2},
    )
    assert get_executed_plan(merged_df).count("Exchange") == shuffles
    assert collect_sorted_rows(merged_df) == [(1_999, 1)]


def test_overlap_filter_deduplicates_with_multiple_tasks(coarse, awkward_dir):
    assert_correct_and_distributed(
        raw.overlap_filter(coarse, awkward_dir),
        run_sql(awkward_dir, raw_sql.OVERLAP_FILTER),
    )
    assert read_landed(coarse, awkward_dir).rdd.getNumPartitions() > 1


def test_data_files_use_zstd_compression(spark, awkward_dir, warehouse):
    merge_landed(warehouse, read_landed(spark, awkward_dir))
    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in Path(warehouse.raw.path).rglob("*.parquet")
    ]
    assert {row_group.column(0).compression for row_group in row_groups} == {"ZSTD"}


@pytest.mark.parametrize("order", [["version"], []])
def test_range_partitioned_upsert_matches_join_based_upsert(spark, order):
    def make_versioned_df(*rows):
        return make_df(
            spark,
            f"key INT, version INT, {merge.CHANGE_COLUMNS}",
            [(*row, "a", "b") for row in rows],
        )

    existing_df = make_versioned_df((1, 9), (2, 1), (2, 1), (None, 1))
    batch_df = make_versioned_df((1, 2), (1, None), (3, 1), (None, 2), (None, 3))
    args = (existing_df, batch_df, ["key"], order, "run")
    assert collect_sorted_rows(
        merge.upsert_rows(*args, {"half": F.col("key") % 2})
    ) == collect_sorted_rows(merge.upsert_rows(*args))


def test_streaming_upsert_shuffles_micro_batch_once(spark, awkward_dir, store_plans):
    result_df = streams.stream_upsert(spark, awkward_dir)
    assert_same_table(
        result_df.toArrow(), run_sql(awkward_dir, streams_sql.STREAM_UPSERT)
    )
    assert len(get_shuffle_partition_counts(*store_plans[-2:])) == 1


def test_latest_row_selection_uses_multiple_tasks(coarse, awkward_dir):
    assert_correct_and_distributed(
        raw.raw_keep_last(coarse, awkward_dir),
        run_sql(awkward_dir, raw_sql.RAW_KEEP_LAST),
    )


def test_snapshot_uses_multiple_tasks(coarse, awkward_dir, store_plans):
    assert_same_table(
        raw.raw_snapshot(coarse, awkward_dir).toArrow(),
        run_sql(awkward_dir, raw_sql.RAW_SNAPSHOT),
    )
    assert min(get_shuffle_partition_counts(*store_plans)) > 1


def test_snapshot_sorts_only_after_single_shuffle(coarse, awkward_dir, store_plans):
    raw.raw_snapshot(coarse, awkward_dir)
    for plan in (
        store_plans[-1],
        get_executed_plan(raw.raw_keep_last(coarse, awkward_dir)),
    ):
        assert plan.count("Exchange") == 1
        assert "Sort" not in plan.partition("Exchange")[2]


@pytest.mark.parametrize("in_ranges", [False, True])
def test_latest_row_of_skewed_key_is_selected_without_sorting_input_splits(
    coarse, monkeypatch, in_ranges
):
    monkeypatch.setattr(ranking, "GROUP_ROW_LIMIT", 50)
    df = stage(
        coarse.range(2_000).withColumn("key", F.when(F.col("id") > 2, 1)), "versions"
    )
    latest_df = merge.get_latest_rows_after_shuffle(
        df, ["key"], ["id"], {"half": F.col("key") % 2} if in_ranges else None
    )
    *_, partial_dedup_stage, scan_stage = get_executed_plan(latest_df).split("Exchange")
    assert "WindowGroupLimit" in partial_dedup_stage and "Sort" not in scan_stage
    assert set(map(tuple, latest_df.collect())) == {(2, None), (1_999, 1)}


def test_late_row_report_uses_multiple_tasks(coarse, awkward_dir):
    assert_correct_and_distributed(
        raw.ignored_revisions(coarse, awkward_dir),
        run_sql(awkward_dir, raw_sql.IGNORED_REVISIONS),
    )


def test_refresh_summarises_raw_table_for_quality_checks_only_after_load(
    coarse, awkward_dir, monkeypatch
):
    calls = []
    original_summarise = summaries.summarise_raw
    monkeypatch.setattr(task_sizes, "TASK_BYTES", 65_536)
    monkeypatch.setattr(
        summaries,
        "summarise_raw",
        lambda df: calls.append(df) or original_summarise(df),
    )
    assert_same_table(
        loads.refresh(coarse, awkward_dir).toArrow(),
        run_sql(awkward_dir, loads_sql.REFRESH),
    )
    assert len(calls) == 1


def test_hourly_quality_journal_and_aggregation_use_multiple_tasks(
    coarse, awkward_dir, store_plans
):
    result_df = streams.stream_quality_windows(coarse, awkward_dir)
    assert_same_table(
        result_df.toArrow(), run_sql(awkward_dir, streams_sql.STREAM_QUALITY_WINDOWS)
    )
    assert min(get_shuffle_partition_counts(*store_plans)) > 1


def test_multiple_sort_columns_do_not_shuffle_readings(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    generators = [(f"7_{code}", "7", str(code)) for code in range(100)]
    model = Model(
        make_df(session, FACILITY_SCHEMA, [("7", "Birch Point")]),
        make_df(session, GENERATOR_SCHEMA, generators),
        make_df(
            session,
            OUTAGE_SCHEMA,
            [
                (date(2025, 1, 1), generator_id, 100.0, 0.0, 0.0)
                for generator_id, _, _ in generators
            ],
        ),
    )
    requests = [
        (request_no, "generator", None, None, 1, 1, sort_column, "asc")
        for request_no, sort_column in enumerate(saved.TEXT_COLUMNS)
    ]
    result_df = saved.execute_requests(
        model, make_df(session, VIEW_REQUEST_SCHEMA, requests)
    )
    assert not re.search(
        r"Exchange hashpartitioning\(.*entity_id", get_executed_plan(result_df)
    )
    assert collect_sorted_rows(result_df, "total_items", "generator_id") == [
        (100, "7_0")
    ] * len(requests)
