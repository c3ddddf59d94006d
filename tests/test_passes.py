"""Check that merges into the raw table minimize input scans without changing the results."""

from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, get_executed_plan, collect_sorted_rows, write_table
from wattledger.ingest.landed import merge_landed
from wattledger.operators import census, joins, merge, ranking, task_sizes
from wattledger.operators.staging import stage
from wattledger.schemas import DELIVERY_KEY, LANDED_ROW_SCHEMA
from wattledger.streaming import raw
from wattledger.streaming.landing import run_available_now, read_landing_stream

BATCH_ROWS = 3_000


def make_reading(
    row_seq: int,
    period: str | None,
    facility: str = "46",
    pull_no: int | None = 1,
    feed_id=1,
) -> tuple:
    return (
        feed_id,
        pull_no,
        row_seq,
        None,
        period,
        facility,
        "Birch Point",
        "1",
        "100",
        str(row_seq),
        "0",
    )


@pytest.fixture
def landing(tmp_path, monkeypatch) -> str:
    """Create a landing directory with a batch that is treated as large and repeatedly updates 30 keys."""
    monkeypatch.setattr(task_sizes, "TASK_BYTES", 16_384)
    (landing_dir := tmp_path / "landing").mkdir()
    rows = [
        make_reading(row_seq, f"2025-03-0{row_seq % 3 + 1}", str(row_seq % 10))
        for row_seq in range(BATCH_ROWS)
    ]
    write_table(landing_dir / "1.parquet", LANDED_ROW_SCHEMA, rows)
    return str(landing_dir)


def count_batch_scans(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of input records read, as a rounded multiple of ``BATCH_ROWS``."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        tracker.getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    return round(
        sum(
            context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )
        / BATCH_ROWS
    )


def test_merge_scans_batch_once_to_count_and_once_to_write(spark, warehouse, landing):
    warehouse.raw.overwrite(
        make_df(spark, LANDED_ROW_SCHEMA, [make_reading(0, "2025-03-01")])
    )
    batch_df = spark.read.parquet(landing)
    assert (
        count_batch_scans(
            spark, lambda: merge_landed(warehouse, batch_df, ["unit", "remark"])
        )
        == 2
    )
    assert warehouse.raw.read().count() == 31


def test_stream_detects_rejects_without_extra_scan(spark, warehouse, landing):
    job = raw.upsert_landed_rows(
        warehouse, read_landing_stream(spark, landing, LANDED_ROW_SCHEMA)
    )
    assert count_batch_scans(spark, lambda: run_available_now(job)) == 2
    assert collect_sorted_rows(warehouse.raw.read(), "row_seq") == [
        (row_seq,) for row_seq in range(BATCH_ROWS - 30, BATCH_ROWS)
    ]


def test_incremental_pulls_compute_cutoffs_without_extra_scan(
    spark, warehouse, landing
):
    job = raw.upsert_incremental_pulls(
        warehouse, read_landing_stream(spark, landing, LANDED_ROW_SCHEMA)
    )
    assert count_batch_scans(spark, lambda: run_available_now(job)) == 2
    assert warehouse.raw.read().count() == 30


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_partition_with_only_late_rows_is_not_rewritten(
    spark, warehouse, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    warehouse.raw.overwrite(
        make_df(
            spark,
            LANDED_ROW_SCHEMA,
            [make_reading(0, "2025-03-01"), make_reading(1, "2025-03-02", "7")],
        )
    )
    files_before = warehouse.raw.stored_files()
    rows = [make_reading(day + 1, f"2025-03-0{day}") for day in (1, 2, 3)] + [
        make_reading(5, "2025-03-02", pull_no=2)
    ]
    write_table(tmp_path / "late.parquet", LANDED_ROW_SCHEMA, rows)
    landing_stream = read_landing_stream(
        spark, str(tmp_path / "late.parquet"), LANDED_ROW_SCHEMA
    )
    run_available_now(raw.upsert_incremental_pulls(warehouse, landing_stream))
    assert collect_sorted_rows(warehouse.raw.read(), "row_seq") == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]
    assert [
        warehouse.raw.stored_files()[day] == files
        for day, files in files_before.items()
    ] == [True, False]


@pytest.mark.parametrize(
    "make_job", [raw.upsert_landed_rows, raw.upsert_incremental_pulls]
)
def test_streams_handle_empty_batches_null_keys_and_duplicates(
    spark, warehouse, tmp_path, make_job
):
    invalid_rows = [
        make_reading(1, None),
        make_reading(1, None),
        make_reading(2, "", " ", pull_no=None),
    ]
    valid_rows = [
        make_reading(3, "soon"),
        make_reading(3, "soon"),
        make_reading(4, "2025-03-01", feed_id=None, pull_no=None),
    ]
    (landing_dir := tmp_path / "odd").mkdir()
    for batch_no, rows in enumerate(([], invalid_rows, valid_rows)):
        write_table(landing_dir / f"{batch_no}.parquet", LANDED_ROW_SCHEMA, rows)
    run_available_now(
        make_job(
            warehouse,
            read_landing_stream(
                spark, str(landing_dir), LANDED_ROW_SCHEMA, files_per_batch=1
            ),
        )
    )
    assert collect_sorted_rows(warehouse.raw.read(), *DELIVERY_KEY) == [
        (None, None, 4),
        (1, 1, 3),
    ]
    rejects = collect_sorted_rows(
        warehouse.log(raw.LANDED_REJECT_LOG).read(), *DELIVERY_KEY, "missing_fields"
    )
    assert rejects == [(1, None, 2, "period, facility"), (1, 1, 1, "period")]


@pytest.mark.parametrize("least_task_rows", [0, 1_000])
@pytest.mark.parametrize("order", [["version"], []])
def test_histogram_preserves_merge_results_with_null_keys_and_duplicates(
    spark, monkeypatch, order, least_task_rows
):
    def make_versioned_df(*rows):
        return make_df(
            spark,
            f"key INT, version INT, {merge.CHANGE_COLUMNS}",
            [(*row, "a", "b") for row in rows],
        )

    monkeypatch.setattr(census, "LEAST_TASK_ROWS", least_task_rows)
    stored_df = make_versioned_df((1, 9), (2, 1), (2, 1), (None, 1), (None, 1))
    batch_df = make_versioned_df(
        (1, 2), (1, None), (3, 1), (3, 1), (None, 2), (None, 3)
    )
    range_columns = {"half": F.coalesce(F.col("key") % 2, F.lit(0))}
    histogram = census.compute_histogram(
        stored_df, ["key"], range_columns
    ) + census.compute_histogram(batch_df, ["key"], range_columns)
    upsert_args = (stored_df, batch_df, ["key"], order, "run", range_columns)
    newest_rows_args = (stored_df, batch_df, ["key"], order, range_columns)
    assert collect_sorted_rows(
        merge.upsert_rows(*upsert_args, histogram)
    ) == collect_sorted_rows(merge.upsert_rows(*upsert_args))
    assert collect_sorted_rows(
        merge.newest_rows(*newest_rows_args, histogram)
    ) == collect_sorted_rows(merge.newest_rows(*newest_rows_args))


def test_batch_without_valid_rows_does_not_rewrite_files(spark, warehouse):
    warehouse.raw.overwrite(
        make_df(spark, LANDED_ROW_SCHEMA, [make_reading(0, "2025-03-01")])
    )
    files_before = warehouse.raw.stored_files()
    for rows in ([], [make_reading(1, None), make_reading(2, "2025-03-01", " ")]):
        merge_landed(warehouse, make_df(spark, LANDED_ROW_SCHEMA, rows))
    assert warehouse.raw.stored_files() == files_before


def test_repartition_splits_large_range_evenly_and_coalesces_small_ranges(
    spark, monkeypatch
):
    monkeypatch.setattr(census, "MOST_TASK_ROWS", 2_000)
    monkeypatch.setattr(census, "LEAST_TASK_ROWS", 100)
    range_columns = {"day": F.least(F.floor(F.col("id") / 1_000), F.lit(10))}
    df = spark.range(40_000)
    repartitioned_df, _ = census.repartition_by_histogram(
        df.withColumns(range_columns),
        ["day"],
        census.compute_histogram(df, ["id"], range_columns),
    )
    assignments = collect_sorted_rows(
        repartitioned_df.select(range_columns["day"], F.spark_partition_id())
    )
    partition_sizes = Counter(partition_id for _, partition_id in assignments)
    assert len(partition_sizes) == 20 and max(partition_sizes.values()) < 2_200
    assert {assignment for assignment in assignments if assignment[0] < 10} == {
        (day, day // 2) for day in range(10)
    }


@pytest.mark.parametrize(
    ("limit", "shuffles"),
    [
        (100_000, ["shufflepartitionid"]),
        (10_000, ["rangepartitioning"]),
        (50, ["rangepartitioning", "hash"]),
    ],
)
def test_histogram_detects_skewed_keys(spark, monkeypatch, limit, shuffles):
    monkeypatch.setattr(task_sizes, "TASK_BYTES", 2048)
    monkeypatch.setattr(census, "LEAST_TASK_ROWS", 0)
    monkeypatch.setattr(ranking, "GROUP_ROW_LIMIT", limit)
    monkeypatch.setattr(census, "sample_share", lambda: 1.0)
    batch_df = stage(spark.range(2_000).withColumn("key", F.lit(1)), "batch")
    range_columns = {"half": F.col("key") % 2}
    histogram = census.compute_histogram(batch_df, ["key"], range_columns)
    merged_df = merge.newest_rows(
        batch_df.filter("id = 0"), batch_df, ["key"], ["id"], range_columns, histogram
    )
    _, *exchanges = get_executed_plan(merged_df).split(" Exchange ")
    assert len(exchanges) == len(shuffles) and all(
        map(str.startswith, exchanges, shuffles)
    )
    assert collect_sorted_rows(merged_df) == [(1_999, 1)]
