"""Table storage, scratch space, and errors for missing tables or columns."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_df, get_executed_plan, collect_sorted_rows, write_table
from wattledger import Partitioning, Warehouse, build_model, files, read_model
from wattledger.errors import (
    MissingColumnsError,
    MissingTableError,
    ModelNotBuiltError,
    NoSharedFolderError,
    WattledgerError,
)
from wattledger.ingest.landed import merge_landed, rebuild_raw
from wattledger.model.summaries import extract_periods, raw_summary
from wattledger.operators.merge import change_type_for_run, upsert_rows
from wattledger.operators.staging import stage
from wattledger.schemas import FACILITY_SCHEMA, RAW_FIELDS, RAW_FIELDS_DDL, RAW_KEY
from wattledger.sources.dataset import read_raw
from wattledger.sources.store import KeyedTable
from wattledger.sources.warehouse import RAW


def make_landed_df(spark, *readings):
    """Landed rows from tuples of feed, period, facility and outage."""
    rows = [
        (feed_id, 1, row_seq, period, facility, "Birch Point", "1", "100", outage, "0")
        for row_seq, (feed_id, period, facility, outage) in enumerate(readings)
    ]
    return make_df(
        spark, f"feed_id BIGINT, pull_no INT, row_seq BIGINT, {RAW_FIELDS_DDL}", rows
    )


def stored(warehouse, *extra_columns) -> list[tuple]:
    reopened = Warehouse(warehouse.spark, warehouse.root)
    return collect_sorted_rows(
        reopened.raw.read(), "feed_id", "period", "facility", "outage", *extra_columns
    )


def list_data_files(warehouse, month: int) -> list[Path]:
    return sorted(Path(warehouse.raw.path, f"period_month={month}").rglob("*.parquet"))


def test_upsert_creates_table_rewrites_only_affected_months_and_is_idempotent(
    spark, warehouse
):
    merge_landed(
        warehouse,
        make_landed_df(
            spark, (1, "2025-01-31", "46", "1"), (1, "2025-02-01", "46", "2")
        ),
    )
    january_files = list_data_files(warehouse, 202501)
    batch_df = make_landed_df(
        spark,
        (1, "2025-02-01", "46", "9"),
        (1, "2025-02-01", "46", "3"),
        (1, "soon", " 46", "4"),
    )
    expected = [
        (1, "2025-01-31", "46", "1"),
        (1, "2025-02-01", "46", "3"),
        (1, "soon", " 46", "4"),
    ]
    for _ in range(2):
        merge_landed(warehouse, batch_df)
        assert stored(warehouse) == expected
    assert january_files and list_data_files(warehouse, 202501) == january_files


def test_single_row_upsert_rewrites_one_partition_and_reports_only_its_changes(
    spark, warehouse
):
    merge_landed(
        warehouse,
        make_landed_df(
            spark,
            *(
                (1, f"2025-01-0{day}", facility, "0")
                for day in (1, 2)
                for facility in "ab"
            ),
        ),
    )
    first_day_file, second_day_file = list_data_files(warehouse, 202501)
    run_id = merge_landed(warehouse, make_landed_df(spark, (1, "2025-01-02", "b", "5")))
    assert first_day_file.exists() and not second_day_file.exists()
    assert [row[-1] for row in stored(warehouse, change_type_for_run(run_id))] == [
        "kept",
        "kept",
        "kept",
        "replaced",
    ]


def test_small_batch_upsert_does_not_sort_or_shuffle_existing_rows(spark):
    existing_df, batch_df = (
        stage(make_landed_df(spark, (1, "2025-01-01", "46", "0")), label)
        for label in ("old", "new")
    )
    plan_above_scan = get_executed_plan(
        upsert_rows(existing_df, batch_df, RAW_KEY, ["row_seq"])
    ).partition("/old-")[0]
    assert "LeftAnti" in plan_above_scan
    assert not [
        node
        for node in ("Exchange", "Sort", "Aggregate", "Window")
        if node in plan_above_scan
    ]


def test_recovers_all_rows_after_crash_during_partition_swap(
    spark, warehouse, monkeypatch
):
    existing_rows = [
        (1, "2025-01-01", "46", "1"),
        (2, "2025-01-01", "7", "2"),
        (2, "2025-01-02", "7", "3"),
    ]
    warehouse.raw.overwrite(make_landed_df(spark, *existing_rows))

    def delete_partition_then_crash(*_):
        list_data_files(warehouse, 202501)[0].unlink()
        raise OSError("crash in mid-swap")

    monkeypatch.setattr(warehouse.raw, "_write", delete_partition_then_crash)
    with pytest.raises(OSError, match="mid-swap"):
        merge_landed(warehouse, make_landed_df(spark, (1, "2025-01-01", "46", "9")))
    assert stored(warehouse) == existing_rows[2:]

    for outage in "45":
        merge_landed(
            Warehouse(spark, warehouse.root),
            make_landed_df(spark, (3, "2025-01-01", outage, outage)),
        )
    assert stored(warehouse) == [
        (1, "2025-01-01", "46", "9"),
        *existing_rows[1:],
        *((3, "2025-01-01", n, n) for n in "45"),
    ]


def test_summary_stays_in_sync_across_rebuilds_and_merges(spark, warehouse):
    def collect_summary() -> list[tuple]:
        return collect_sorted_rows(
            extract_periods(raw_summary(warehouse)), "feed_id", "period", "raw_rows"
        )

    rebuild_raw(
        warehouse,
        make_landed_df(spark, (1, "2025-01-31", "46", "1"), (2, "soon", "46", "1")),
    )
    assert collect_summary() == [(1, "2025-01-31", 1), (2, "soon", 1)]
    merge_landed(warehouse, make_landed_df(spark, (1, "2025-01-31", "47", "1")))
    assert collect_summary() == [(1, "2025-01-31", 2), (2, "soon", 1)]
    rebuild_raw(warehouse, make_landed_df(spark, (3, "2025-02-01", "46", "1")))
    assert collect_summary() == [(3, "2025-02-01", 1)]


def test_monthly_partitioning_is_inferred_without_metadata(spark, tmp_path):
    raw_table = KeyedTable(spark, str(tmp_path), RAW, Partitioning(by_day=False))
    raw_table.overwrite(make_landed_df(spark, (1, "2025-01-31", "46", "1")))
    assert not Warehouse(spark, tmp_path).partitioning.by_day


def test_replacing_feed_clears_its_stale_partitions(spark, warehouse):
    feed_rows = [(1, "2024-12-31", "46", "1"), (1, "2025-01-31", "46", "1")]
    other_feed_rows = [
        (2, "2025-01-31", "7", "2"),
        (2, "2025-02-01", "7", "2"),
        (2, "2025-03-01", "7", "2"),
    ]
    warehouse.raw.overwrite(make_landed_df(spark, *feed_rows, *other_feed_rows))
    march_files = list_data_files(warehouse, 202503)
    warehouse.raw.replace_groups(
        make_df(spark, "feed_id BIGINT", [(1,)]),
        make_landed_df(spark, (1, "2025-02-01", "46", "5")),
    )
    assert stored(warehouse) == [(1, "2025-02-01", "46", "5"), *other_feed_rows]
    assert list_data_files(warehouse, 202503) == march_files


def test_finer_partitioning_avoids_rewriting_other_days_and_feeds(spark, tmp_path):
    Warehouse.create(spark, tmp_path, Partitioning(by_day=True, feed_shards=64))
    warehouse = Warehouse(spark, tmp_path)
    warehouse.raw.overwrite(
        make_landed_df(
            spark,
            *(
                (feed, f"2025-01-0{day}", "46", "0")
                for feed in (1, 2)
                for day in (1, 2)
            ),
        )
    )
    original_files = set(tmp_path.rglob("*.parquet"))

    first_feed_df = make_df(spark, "feed_id BIGINT", [(1,)])
    assert collect_sorted_rows(
        warehouse.raw.scan_shards_of(first_feed_df), "feed_id"
    ) == [(1,), (1,)]
    merge_landed(warehouse, make_landed_df(spark, (1, "2025-01-02", "46", "5")))
    assert (
        len(original_files) == 4 and sum(path.exists() for path in original_files) == 3
    )
    warehouse.raw.replace_groups(
        first_feed_df, make_landed_df(spark, (1, "2025-01-03", "46", "7"))
    )
    assert sum(path.exists() for path in original_files) == 2
    assert [row[:2] for row in stored(warehouse)] == [
        (1, "2025-01-03"),
        (2, "2025-01-01"),
        (2, "2025-01-02"),
    ]

    with pytest.raises(WattledgerError, match="not empty"):
        Warehouse.create(spark, tmp_path, Partitioning())


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    columns = {name: F.col("id").cast("string") for name in RAW_FIELDS}
    columns |= {"feed_id": F.lit(1), "period": F.lit("2025-01-31")}
    warehouse = Warehouse(session, tmp_path)
    warehouse.raw.overwrite(
        session.range(100_000, numPartitions=8).withColumns(columns).drop("id")
    )
    assert (
        len(list_data_files(warehouse, 202501)) == 8
        and warehouse.raw.read().count() == 100_000
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.raw.overwrite(make_landed_df(spark, (1, "2025-01-31", "46", "1")))
    failing_df = stage(
        make_landed_df(spark, (1, "2025-01-30", "46", "2")), "batch"
    ).withColumn("outage", F.raise_error("period"))
    with pytest.raises(PySparkException):
        warehouse.raw.overwrite(failing_df)
    assert stored(warehouse) == [(1, "2025-01-31", "46", "1")]


def test_rebuild_overwrites_table_unless_all_rows_are_invalid(spark, warehouse):
    assert rebuild_raw(warehouse, make_landed_df(spark, (1, "2025-01-31", "46", "1")))
    assert not rebuild_raw(
        warehouse, make_landed_df(spark, (1, "2025-02-01", "46", " "))
    )
    assert stored(warehouse) == [(1, "2025-01-31", "46", "1")]
    assert rebuild_raw(warehouse, make_landed_df(spark, (2, "2025-02-01", "46", "2")))
    assert stored(warehouse) == [(2, "2025-02-01", "46", "2")]


def test_later_upserts_preserve_extra_fields(spark, warehouse):
    rebuild_raw(
        warehouse,
        make_landed_df(spark, (1, "2025-01-30", "46", "1")).withColumn(
            "outage-units", F.lit("MW")
        ),
    )
    merge_landed(
        Warehouse(spark, warehouse.root),
        make_landed_df(spark, (1, "2025-01-31", "46", "2")),
    )
    assert stored(warehouse, "outage-units") == [
        (1, "2025-01-30", "46", "1", "MW"),
        (1, "2025-01-31", "46", "2", None),
    ]


def test_rows_are_sorted_within_data_files(spark, tmp_path):
    warehouse = Warehouse.create(spark, tmp_path, Partitioning(by_day=False))
    sorted_keys = [
        (1, "2025-01-31", " 46"),
        (1, "2025-01-31", "204"),
        (1, "2025-01-31", "46"),
        (1, "2025-01-02", "1"),
    ]
    warehouse.raw.overwrite(
        make_landed_df(spark, *((*key, "0") for key in reversed(sorted_keys)))
    )
    (path,) = list_data_files(warehouse, 202501)
    written_rows = (
        pq.ParquetFile(path).read(["feed_id", "period", "facility"]).to_pylist()
    )
    assert [tuple(row.values()) for row in written_rows] == sorted_keys


def test_log_write_is_idempotent_per_run(spark, warehouse):
    log = warehouse.log("notes")
    for run_id in ("first", "second", "second"):
        log.write(run_id, spark.range(1))
    assert collect_sorted_rows(log.read()) == [(0, "first"), (0, "second")]


def test_errors_identify_missing_tables_and_columns(spark, warehouse, tmp_path):
    with pytest.raises(MissingTableError, match="raw_readings"):
        read_raw(spark, tmp_path)
    with pytest.raises(MissingTableError, match="run a load first"):
        build_model(warehouse)

    write_table(
        tmp_path / "raw_readings.parquet",
        "feed_id BIGINT, period STRING, facilityName STRING",
        [],
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        read_raw(spark, tmp_path)
    assert exc_info.value.columns == (
        "facility",
        "generator",
        "capacity",
        "outage",
        "percentoutage",
    )
    with pytest.raises(MissingColumnsError, match="outage"):
        warehouse.raw.overwrite(make_landed_df(spark).drop("outage"))


def test_missing_model_raises_model_not_built_error(spark, warehouse, tmp_path):
    write_table(tmp_path / "facilities.parquet", FACILITY_SCHEMA, [])
    with pytest.raises(ModelNotBuiltError, match="generators"):
        read_model(spark, tmp_path)
    with pytest.raises(ModelNotBuiltError, match="facilities, generators, outages"):
        warehouse.model()


def test_scratch_scope_removes_only_its_own_files(spark):
    outer_df = stage(spark.range(3), "outer")
    with files.scratch_scope(spark):
        inner_file, *_ = stage(spark.range(3), "inner").inputFiles()
    assert not files.exists(spark, inner_file)
    assert outer_df.count() == 3


def test_scratch_path_uses_configured_shared_directory(spark, tmp_path):
    session = SimpleNamespace(
        conf={files.SHARED_DIR_CONFIG_KEY: str(tmp_path)},
        sparkContext=spark.sparkContext,
    )
    assert files.scratch_path(session, "rows").startswith(f"file:{tmp_path}/")


def test_scratch_path_on_cluster_does_not_fall_back_to_local_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(NoSharedFolderError):
        files.scratch_path(cluster_session, "rows")
