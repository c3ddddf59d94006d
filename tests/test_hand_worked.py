"""Test named queries against hand-computed results. All data, including the invalid records, is synthetic."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.support import write_table
from wattledger import schemas
from wattledger.cli import NAMED_QUERIES


def day(day_of_month: int) -> date:
    return date(2025, 3, day_of_month)


def timestamp_at_minute(minute: float) -> datetime:
    return datetime(2025, 3, 5, 23, tzinfo=timezone.utc) + timedelta(minutes=minute)


def make_fields(
    period: int | str,
    outage: str = "0",
    facility: str = "46",
    name: str = "Birch",
    code: str = "1",
) -> tuple:
    """Build the seven source fields of a reading. Capacity is 100 MW, so the outage percentage equals the outage MW."""
    return (
        str(day(period)) if isinstance(period, int) else period,
        facility,
        name,
        code,
        "100",
        outage,
        outage,
    )


def attempt(
    feed_id: int,
    kind: str,
    offset: int,
    attempt_no: int,
    status: int | None,
    body: dict | None,
) -> tuple:
    return (
        feed_id,
        1,
        kind,
        offset,
        attempt_no,
        timestamp_at_minute(0),
        status,
        body and json.dumps(body),
        "timed out: ?api_key=made-up",
    )


def page(*rows: tuple) -> dict:
    return {
        "response": {"data": [dict(zip(schemas.SOURCE_FIELDS, row)) for row in rows]}
    }


TABLES = {
    "raw_readings": (
        f"feed_id BIGINT, {schemas.RAW_FIELDS_DDL}",
        [
            # Feed 1 is valid. Feed 2 has the same reading key in three different formats.
            *((1, *make_fields(day_of_month)) for day_of_month in (1, 2, 3)),
            (2, *make_fields(1, "10")),
            (2, *make_fields(1, "20", facility=" 46")),
            (2, *make_fields("2025-3-1", "30")),
            # Feed 3 has an invalid date, an invalid number and conflicting facility names. Feed 4 has a generator ID collision.
            (3, *make_fields("2025-02-30")),
            (3, *make_fields(1, "n/a", name="Alder ")),
            (4, *make_fields(1, facility="12_2")),
            (4, *make_fields(2, facility="12", code="2_1")),
        ],
    ),
    "feeds": (
        schemas.FEED_SCHEMA,
        [
            (
                1,
                "",
                2,
                None,
                '{"full_extract_completed": true, "last_successful_period": "2025-03-03"}',
            ),
            (2, "", 2, "full", '{"last_successful_period": "2025-03-01"}'),
            (5, "", 2, "auto", '{"last_successful_period": "2025-03'),
        ],
    ),
    "feed_pages": (
        schemas.ATTEMPT_SCHEMA,
        [
            attempt(1, "count", 0, 0, 200, {"response": {"total": "5"}}),
            *[attempt(1, "page", 0, 0, None, None)] * 2,
            attempt(
                1,
                "page",
                0,
                1,
                200,
                page(make_fields(4), make_fields(4, name=" ", code="")),
            ),
            attempt(1, "page", 2, 0, 200, page(make_fields(3))),
            attempt(1, "page", 4, 0, 200, page(make_fields(2, "7"))),
            attempt(2, "count", 0, 0, 403, {"message": "refused"}),
        ],
    ),
    "landed_rows": (
        f"{schemas.LANDED_ROW_SCHEMA}, remark STRING",
        [
            # Pull 3 retracts the full outage from pull 2 and revises a day before the incremental load cutoff.
            *[(1, 3, 0, timestamp_at_minute(0), *make_fields(4, "40"), None)] * 2,
            (1, 3, 1, timestamp_at_minute(1), *make_fields(3, "100"), None),
            (1, 3, 2, timestamp_at_minute(59), *make_fields(4, "", code="3"), None),
            (1, 2, 0, timestamp_at_minute(60), *make_fields(4, "100"), None),
            (1, 2, 1, timestamp_at_minute(61), *make_fields(4, "10", code="2"), None),
            (1, 2, 2, timestamp_at_minute(62), *make_fields(4, "n/a", code="3"), None),
        ],
    ),
    "app_logs": (
        schemas.LOG_LINE_SCHEMA,
        [
            (line_no, timestamp_at_minute(minute), feed_id, severity, "loads", "")
            for line_no, (minute, feed_id, severity) in enumerate(
                [
                    (55, 1, "WARNING"),
                    (65, 1, "ERROR"),
                    (70, 1, "INFO"),
                    (75.5, 1, "CRITICAL"),
                    (60, None, "ERROR"),
                ]
            )
        ],
    ),
    "facilities": (schemas.FACILITY_SCHEMA, [("46", "Birch"), ("7", "Cedar")]),
    "generators": (
        schemas.GENERATOR_SCHEMA,
        [("46_1", "46", "1"), ("46_2", "46", "2"), ("7_1", "7", "1")],
    ),
    "outages": (
        schemas.OUTAGE_SCHEMA,
        [
            (day(1), "46_1", 100, 100, 100),
            (day(2), "46_1", 100, 50, 50),
            (day(3), "46_1", 100, 0, 0),
            (day(6), "46_1", 200, 50, 25),
            (day(1), "46_2", 100, 100, 100),
            (day(1), "7_1", 50, 100, 20),
            (date(2024, 3, 31), "7_1", 50, 0, 0),
            (day(1), "orphan", 0, 0, 0),
        ],
    ),
}

EXPECTED = {
    "null_profile": [(1, "outage_mw", 2, 7), (1, "percent_outage", 2, 7)],
    "facility_conflicts": [(3, "46", 2, "Alder", "Birch", 2)],
    "generator_conflicts": [
        (4, "12", "2_1", "12_2_1", 2, 1),
        (4, "12_2", "1", "12_2_1", 2, 1),
    ],
    "transform_summary": [
        (1, "ok", 3, 1, 1, 3),
        (2, "ok", 3, 1, 1, 1),
        (3, "bad_value", 2, None, None, None),
        (4, "generator_conflict", 2, None, None, None),
    ],
    "outages_fact": [
        *((1, day(day_of_month), "46_1", 100, 0, 0) for day_of_month in (1, 2, 3)),
        (2, day(1), "46_1", 100, 10, 10),
        *((4, day(day_of_month), "12_2_1", 100, 0, 0) for day_of_month in (1, 2)),
    ],
    "high_watermark": [
        (1, "2025-03-03", "2025-03-03", True, 3),
        (2, "2025-3-1", "2025-03-01", False, 3),
        (5, None, None, True, 0),
    ],
    "page_ledger": [
        (1, 1, 0, 2, 1, 1, 1, "2025-03-04", False, False),
        (1, 1, 2, 1, 1, 0, 1, "2025-03-03", False, True),
        (1, 1, 4, 1, 1, 0, 0, "2025-03-02", True, False),
    ],
    "load_log": [
        (
            1,
            "page",
            0,
            "retry",
            0,
            "WARNING",
            "network",
            "timed out: ?api_key=***REDACTED***",
        ),
        (1, "page", 0, "invalid_row", 1, "WARNING", None, "facilityName, generator"),
        (2, "count", 0, "failed", 0, "ERROR", "auth", "refused"),
        (5, "count", 0, "failed", 0, "ERROR", None, None),
    ],
    "snapshot_diff": [
        (1, "2025-03-01", "46", "1", "removed", "0", None),
        (1, "2025-03-02", "46", "1", "changed", "0", "7"),
        (1, "2025-03-04", "46", "1", "added", None, "0"),
    ],
    "ignored_revisions": [(1, 3, 1, "2025-03-03", "46", "1", "2025-03-04")],
    "fleet_daily_totals": [
        (date(2024, 3, 31), 1, 0, 0, 50, 0, 0),
        (day(1), 3, 3, 2, 250, 300, 120),
        (day(2), 1, 1, 1, 100, 50, 50),
        (day(3), 1, 0, 0, 100, 0, 0),
        (day(6), 1, 1, 1, 200, 50, 25),
    ],
    "facility_monthly_report": [
        ("46", day(1), "Birch", 4, 7200, 50, None),
        ("7", date(2024, 3, 1), "Cedar", 1, 0, 0, None),
        ("7", day(1), "Cedar", 1, 2400, 200, 0),
    ],
    "monthly_worst_facilities": [
        (date(2024, 3, 1), 1, "7", "Cedar", 0, 0),
        (day(1), 1, "46", "Birch", 7200, 75),
        (day(1), 2, "7", "Cedar", 2400, 25),
    ],
    "concurrent_outages": [("46", day(1), day(1), 2, 2)],
    "outage_episodes": [
        ("46_1", day(1), day(2), 2, 100, 3600, True),
        ("46_1", day(6), day(6), 1, 25, 1200, False),
        ("46_2", day(1), day(1), 1, 100, 2400, False),
        ("7_1", day(1), day(1), 1, 20, 2400, False),
    ],
    "rolling_outage_rate": [
        *(
            (day(n), "46_1", *window)
            for n, window in {1: (1, 100), 2: (2, 75), 3: (3, 50), 6: (4, 40)}.items()
        ),
        *(
            (day(1), generator_id, 1, percent)
            for generator_id, percent in {"46_2": 100, "7_1": 200, "orphan": 0}.items()
        ),
        (date(2024, 3, 31), "7_1", 1, 0),
    ],
    "reporting_gaps": [
        ("46_1", day(4), day(5), 2, 0, 25),
        ("7_1", date(2024, 4, 1), date(2025, 2, 28), 334, 0, 20),
    ],
    "capacity_history": [
        ("46_1", day(1), day(6), 100, None, 3),
        ("46_1", day(6), None, 200, 100, 1),
        ("46_2", day(1), None, 100, None, 1),
        ("7_1", date(2024, 3, 31), None, 50, None, 2),
        ("orphan", day(1), None, 0, None, 1),
    ],
    "measure_audit": [
        (day(1), "7_1", "outage_over_capacity", 50, 100, 20),
        (day(1), "7_1", "percent_mismatch", 50, 100, 20),
        (day(1), "orphan", "zero_capacity", 0, 0, 0),
    ],
    "stream_facility_view": [
        (1, day(3), "46", 1, 100, 100, 100),
        (1, day(4), "46", 2, 200, 50, 25),
    ],
    "stream_unit_status": [
        (1, "46_1", day(4), "Birch", 100, 40, 40, True),
        (1, "46_2", day(4), "Birch", 100, 10, 10, True),
    ],
    "stream_outage_alerts": [
        (1, day(3), "46_1", 3, 100, False),
        (1, day(4), "46_1", 2, 40, True),
    ],
    "stream_quality_windows": [
        (timestamp_at_minute(0), 3, 1, 1, 0),
        (timestamp_at_minute(60), 3, 0, 0, 1),
    ],
    "stream_error_bursts": [
        (1, timestamp_at_minute(55), timestamp_at_minute(65), 2, 1),
        (1, timestamp_at_minute(75.5), timestamp_at_minute(75.5), 1, 1),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("by-hand")
    for name, (schema, rows) in TABLES.items():
        write_table(path / f"{name}.parquet", schema, rows)
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, folder, with_other_cases, name):
    def assert_expected_rows(name: str) -> None:
        rows = [
            tuple(row.values())
            for row in NAMED_QUERIES[name](spark, folder).toArrow().to_pylist()
        ]
        assert set(rows) == set(EXPECTED[name]) and len(rows) == len(EXPECTED[name])

    with_other_cases(assert_expected_rows)
