"""End-to-end test of two refreshes over nine synthetic rows, with hand-computed expected values."""

import json
from datetime import date

import pytest

from tests.support import make_df, collect_sorted_rows, write_table
from wattledger import RecordedPull, ViewRequest, fetch_page, refresh_feeds
from wattledger.schemas import ATTEMPT_SCHEMA, FEED_SCHEMA, SOURCE_FIELDS

ROWS = [
    ("2026-03-27", "805", "Alder Ridge", "1", 848.8, 0, 0),
    ("2026-03-27", "805", "Alder Ridge", "2", 1000, 250, 25),
    ("2026-03-27", "46", "Birch Point", "1", 1200, 1200, 100),
    ("2026-03-27", "204", "Cedar Bay", "1", 0, 0, 0),
    ("2026-03-27", "46", "Birch Point", "1", 1200, 600, 50),
    ("2026-03-26", "805", "Alder Ridge", "1", 848.8, 848.8, 100),
    ("2026-03-26", " 46 ", "Birch Point", "1", 1200, 0, 0),
    ("2026-03-26", "204", "  ", "1", None, 0, 0),
    ("2026-03-25", "46", "Birch Point", "1", 1200, 300, 25),
]
SMOOTH, TROUBLED = 1, 2
REPORT_COLUMNS = (
    "run_status",
    "load_mode",
    "total_rows_valid",
    "total_rows_invalid",
    "pages_processed",
    "next_offset",
)


def attempts() -> list[tuple]:
    """Build attempts for two pulls of two feeds, three rows per page. The last page of TROUBLED's first pull fails."""
    records = []
    for feed_id, pull_no in [(SMOOTH, 1), (SMOOTH, 2), (TROUBLED, 1), (TROUBLED, 2)]:
        for kind, offset in [("count", 0), ("page", 0), ("page", 3), ("page", 6)]:
            data = [dict(zip(SOURCE_FIELDS, row)) for row in ROWS[offset : offset + 3]]
            status = 404 if (feed_id, pull_no, offset) == (TROUBLED, 1, 6) else 200
            body = json.dumps({"response": {"total": len(ROWS), "data": data}})
            records.append(
                (feed_id, pull_no, kind, offset, 0, None, status, body, None)
            )
    return records


def test_two_refreshes_end_to_end(spark, warehouse, tmp_path):
    write_table(tmp_path / "attempts.parquet", ATTEMPT_SCHEMA, attempts())
    recorded_attempts = spark.read.parquet(str(tmp_path / "attempts.parquet"))
    feeds = make_df(
        spark,
        FEED_SCHEMA,
        [(feed_id, "unused", 3, "auto", None) for feed_id in (SMOOTH, TROUBLED)],
    )

    first_report = refresh_feeds(warehouse, feeds, RecordedPull(recorded_attempts, 1))
    assert collect_sorted_rows(
        first_report, "feed_id", *REPORT_COLUMNS, "raw_rows"
    ) == [
        (SMOOTH, "success", "full", 8, 1, 3, None, 7),
        (TROUBLED, "load_failed", "full", 6, 0, 2, 6, 5),
    ]
    second_report = refresh_feeds(warehouse, feeds, RecordedPull(recorded_attempts, 2))
    assert collect_sorted_rows(
        second_report, "feed_id", *REPORT_COLUMNS, "raw_rows"
    ) == [
        (SMOOTH, "success", "incremental", 5, 1, 3, None, 7),
        (TROUBLED, "success", "full", 2, 1, 1, None, 7),
    ]
    assert (
        collect_sorted_rows(
            second_report, "facilities_rows", "generators_rows", "outages_rows"
        )
        == [(3, 4, 7)] * 2
    )

    request = ViewRequest(view="facility", sort_by="percent_outage", sort_order="desc")
    for feed_id in (SMOOTH, TROUBLED):
        assert [
            tuple(item.values())
            for item in fetch_page(warehouse.model(feed_id), request)["items"]
        ] == [
            (date(2026, 3, 26), "805", "Alder Ridge", 848.8, 848.8, 100),
            (date(2026, 3, 27), "46", "Birch Point", 1200, 600, 50),
            (date(2026, 3, 25), "46", "Birch Point", 1200, 300, 25),
            (
                date(2026, 3, 27),
                "805",
                "Alder Ridge",
                1848.8,
                250,
                pytest.approx(13.522284725),
            ),
            (date(2026, 3, 26), "46", "Birch Point", 1200, 0, 0),
            (date(2026, 3, 27), "204", "Cedar Bay", 0, 0, 0),
        ]
