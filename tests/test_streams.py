"""Streaming jobs match the single-batch result regardless of micro-batch boundaries, crashes and restarts."""

import os
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_same_table,
    make_df,
    collect_sorted_rows,
    run_sql,
)
from wattledger import Partitioning, Warehouse
from wattledger.cli import STREAMS
from wattledger.plans import raw_sql, streams_sql
from wattledger.schemas import LANDED_ROW_SCHEMA
from wattledger.sources.dataset import read_raw
from wattledger.sources.store import KeyedTable, TableSpec
from wattledger.sources.warehouse import RAW
from wattledger.streaming import boards, monitors
from wattledger.streaming.landing import run_available_now, read_landing_stream
from wattledger.streaming.raw import LANDED_REJECT_LOG

JOBS = {
    "upsert": ("landed_rows", RAW, streams_sql.STREAM_UPSERT),
    "incremental": ("landed_rows", RAW, streams_sql.STREAM_OVERLAP_UPSERT),
    "pages": ("feed_pages", RAW, streams_sql.STREAM_PAGE_INGEST),
    "facility-totals": (
        "landed_rows",
        boards.FACILITY_TOTALS,
        streams_sql.STREAM_FACILITY_VIEW,
    ),
    "unit-status": ("landed_rows", boards.UNIT_STATUS, streams_sql.STREAM_UNIT_STATUS),
    "alerts": ("landed_rows", boards.ALERTS, streams_sql.STREAM_OUTAGE_ALERTS),
    "hourly-quality": (
        "landed_rows",
        monitors.HOURLY_QUALITY,
        streams_sql.STREAM_QUALITY_WINDOWS,
    ),
    "error-bursts": (
        "app_logs",
        monitors.ERROR_BURSTS,
        streams_sql.STREAM_ERROR_BURSTS,
    ),
}
COUNTING_JOBS = ("hourly-quality", "error-bursts")


def write_landing_file(landing_dir: Path, rows: pa.Table) -> None:
    file_no = len(list(landing_dir.iterdir())) + 1
    pq.write_table(rows, landing_dir / f"{file_no}.parquet")
    os.utime(landing_dir / f"{file_no}.parquet", (file_no * 1000, file_no * 1000))


class CrashingWarehouse(Warehouse):
    """Warehouse that raises after each write to the given table, before the stream commits the micro-batch."""

    def __init__(self, spark, root: Path, table_spec: TableSpec) -> None:
        self.crashing_layout = table_spec
        super().__init__(spark, root)

    def table(self, table_spec: TableSpec) -> KeyedTable:
        table = super().table(table_spec)
        original_write = table.overwrite_partitions

        def write_then_crash(*args) -> None:
            original_write(*args)
            raise RuntimeError("crash before the batch is committed")

        if table_spec is self.crashing_layout:
            table.overwrite_partitions = write_then_crash
        return table


@pytest.mark.parametrize("job", JOBS)
def test_result_is_unaffected_by_micro_batching_crashes_and_restarts(
    spark, awkward_dir, tmp_path, with_other_cases, job
):
    with_other_cases(
        lambda job: assert_job_output(spark, awkward_dir, tmp_path / job, job)
    )


def assert_job_output(spark, dataset_dir: str, work_dir: Path, job: str) -> None:
    table_name, table_spec, reference_sql = JOBS[job]
    make_job, schema = STREAMS[job]
    rows = pq.read_table(f"{dataset_dir}/{table_name}.parquet")
    rows = rows.sort_by("pull_no") if job == "incremental" else rows
    chunk_size = rows.num_rows // 3
    landing_dir = work_dir / "landing"
    root = work_dir / "warehouse"
    landing_dir.mkdir(parents=True)

    def open_warehouse() -> Warehouse:
        return Warehouse(spark, root)

    def run_job(warehouse: Warehouse) -> None:
        run_available_now(
            make_job(
                warehouse,
                read_landing_stream(spark, str(landing_dir), schema, files_per_batch=1),
            )
        )

    Warehouse.create(spark, root, Partitioning(by_day=True, feed_shards=2))
    if job in ("upsert", "incremental"):
        open_warehouse().raw.overwrite(read_raw(spark, dataset_dir))
    write_landing_file(landing_dir, rows[:chunk_size])
    run_job(open_warehouse())

    write_landing_file(landing_dir, rows[chunk_size : 2 * chunk_size])
    with pytest.raises(StreamingQueryException, match="crash before"):
        run_job(CrashingWarehouse(spark, root, table_spec))

    redelivered_rows = rows[: 0 if job in COUNTING_JOBS else chunk_size]
    write_landing_file(
        landing_dir, pa.concat_tables([rows[2 * chunk_size :], redelivered_rows])
    )
    run_job(open_warehouse())

    result_df = open_warehouse().table(table_spec).read()
    expected = run_sql(dataset_dir, reference_sql)
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)

    run_job(open_warehouse())
    assert sorted(open_warehouse().table(table_spec).read().inputFiles()) == sorted(
        result_df.inputFiles()
    )
    if job == "upsert":
        rejected_df = open_warehouse().log(LANDED_REJECT_LOG).read()
        assert len(collect_sorted_rows(rejected_df.select("run_id").distinct())) == 3
        assert_same_table(
            rejected_df.drop("run_id").distinct().toArrow(),
            run_sql(dataset_dir, raw_sql.VALID_SPLIT),
        )


def make_landed_row(day: int, pull_no: int, outage: str = "100") -> tuple:
    noon = datetime(2025, 3, day, 12, tzinfo=timezone.utc)
    return (
        1,
        pull_no,
        day,
        noon,
        f"2025-03-0{day}",
        "46",
        "Birch Point",
        "1",
        "100",
        outage,
        outage,
    )


@pytest.mark.parametrize(
    "job", ["upsert", "facility-totals", "alerts", "hourly-quality", "error-bursts"]
)
def test_later_batch_does_not_rewrite_other_day_partitions(
    spark, tmp_path, with_other_cases, job
):
    def assert_files_preserved(job: str) -> None:
        (make_job, schema), landing_dir, root = (
            STREAMS[job],
            tmp_path / job / "landing",
            tmp_path / job / "warehouse",
        )
        landing_dir.mkdir(parents=True)
        files_after_batch = []
        for day in (1, 2):
            row = make_landed_row(day, pull_no=day)
            write_landing_file(
                landing_dir,
                make_arrow_table(
                    schema,
                    [
                        (
                            (day, row[3], 1, "ERROR", "", "")
                            if job == "error-bursts"
                            else row
                        )
                    ],
                ),
            )
            run_available_now(
                make_job(
                    Warehouse(spark, root),
                    read_landing_stream(spark, str(landing_dir), schema),
                )
            )
            files_after_batch.append(set(root.glob("*/period_month=*/**/*.parquet")))
        assert files_after_batch[0] and files_after_batch[0] < files_after_batch[1]

    with_other_cases(assert_files_preserved)


def test_landed_row_overwrites_batch_loaded_row_from_later_pull(
    spark, warehouse, tmp_path
):
    warehouse.raw.upsert(
        make_df(
            spark,
            f"{LANDED_ROW_SCHEMA}, page_offset BIGINT",
            [(*make_landed_row(1, 2, "5"), 0)],
        )
    )
    (landing_dir := tmp_path / "landing").mkdir()
    write_landing_file(
        landing_dir, make_arrow_table(LANDED_ROW_SCHEMA, [make_landed_row(1, 1, "7")])
    )
    run_available_now(
        STREAMS["upsert"][0](
            warehouse, read_landing_stream(spark, str(landing_dir), LANDED_ROW_SCHEMA)
        )
    )
    assert collect_sorted_rows(warehouse.raw.read(), "pull_no", "outage") == [(1, "7")]
