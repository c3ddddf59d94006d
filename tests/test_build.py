"""Tests for rebuilding an existing warehouse model."""

from pathlib import Path

from tests.support import make_df, collect_sorted_rows
from wattledger import Warehouse, build_model, build_model_with_quarantine
from wattledger.model.build import merge_into_archive
from wattledger.model.integrity import find_integrity_violations
from wattledger.schemas import RAW_FIELDS_DDL
from wattledger.sources.dataset import read_raw

INITIAL_READINGS = [
    (1, "2025-01-31", "0"),
    (1, "2025-02-01", "0"),
    (1, "2025-03-01", "0"),
    (2, "2025-02-01", "7"),
]


def raw_rows(spark, readings):
    rows = [
        (feed_id, period, "46", "Birch Point", "1", "100", outage, "0")
        for feed_id, period, outage in readings
    ]
    return make_df(spark, f"feed_id BIGINT, {RAW_FIELDS_DDL}", rows)


def collect_model_rows(warehouse: Warehouse) -> list[tuple]:
    rows = collect_sorted_rows(
        warehouse.model().generator_view(), "feed_id", "period_date", "outage_mw"
    )
    return [(feed_id, str(day), f"{outage:g}") for feed_id, day, outage in rows]


def test_incremental_build_writes_only_changed_days(spark, warehouse):
    build_model(warehouse, raw_rows(spark, INITIAL_READINGS), only_changes=True)
    january_files = list(
        Path(warehouse.outages.path, "period_month=202501").rglob("*.parquet")
    )

    updated_readings = [
        (1, "2025-01-31", "0"),
        (1, "2025-02-01", "50"),
        (1, "2025-04-01", "0"),
    ]
    invalid_readings = [(2, "2025-02-01", "n/a")]
    build_model(
        warehouse,
        raw_rows(spark, updated_readings + invalid_readings),
        only_changes=True,
    )
    assert collect_model_rows(warehouse) == [*updated_readings, (2, "2025-02-01", "7")]
    assert january_files and all(path.exists() for path in january_files)

    files_before_rerun = set(Path(warehouse.outages.path).rglob("*.parquet"))
    build_model(
        warehouse,
        raw_rows(spark, updated_readings + invalid_readings),
        only_changes=True,
    )
    assert set(Path(warehouse.outages.path).rglob("*.parquet")) == files_before_rerun


def test_incremental_build_detects_changes_from_quarantine_build(spark, warehouse):
    build_model(warehouse, raw_rows(spark, INITIAL_READINGS), only_changes=True)
    build_model_with_quarantine(
        warehouse, raw_rows(spark, [(1, "2025-01-31", "9"), (2, "2025-02-01", "n/a")])
    )
    assert collect_model_rows(warehouse) == [(1, "2025-01-31", "9")]
    build_model(warehouse, raw_rows(spark, INITIAL_READINGS), only_changes=True)
    assert collect_model_rows(warehouse) == INITIAL_READINGS


def test_quarantine_preserves_raw_rows_and_model_integrity(
    spark, warehouse, awkward_dir
):
    raw_df = read_raw(spark, awkward_dir)
    quarantined_df = build_model_with_quarantine(warehouse, raw_df)
    assert {reason for (reason,) in collect_sorted_rows(quarantined_df, "reason")} == {
        "bad_value",
        "generator_conflict",
    }
    assert set(collect_sorted_rows(quarantined_df.drop("reason"))) < set(
        collect_sorted_rows(raw_df)
    )
    assert find_integrity_violations(warehouse.model()).isEmpty()


def test_archive_merge_counts_skipped_rows(spark, warehouse):
    counts_df = merge_into_archive(
        warehouse, raw_rows(spark, [*INITIAL_READINGS, (2, "soon", "0")])
    )
    assert collect_sorted_rows(counts_df) == [(1, 3, 0), (2, 2, 1)]
    assert collect_sorted_rows(warehouse.archive.read(), "outage_mw") == [
        (0,),
        (0,),
        (7,),
    ]
