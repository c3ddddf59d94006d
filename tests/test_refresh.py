"""Consecutive refreshes of one warehouse from a live source that is simulated on the executors.

The endpoints, the API key and all readings are synthetic test data.
"""

import json
import re
import uuid
from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from tests.support import make_df, get_executed_plan, collect_sorted_rows
from wattledger import (
    LivePull,
    PagedSource,
    Partitioning,
    RecordedPull,
    Warehouse,
    build_model_with_quarantine,
    refresh_feeds,
)
from wattledger.errors import WattledgerError
from wattledger.ingest.loads import EVENT_LOG, extract, plan_next_loads, run_loads
from wattledger.schemas import ATTEMPT_SCHEMA, SOURCE_FIELDS
from wattledger.sources.store import KeyedTable

API_KEY = "made-up-key"
PAGE_SIZE = 2


def make_reading(day: int, outage: str = "0", name: str = "Birch Point") -> dict:
    return dict(
        zip(SOURCE_FIELDS, (f"2025-03-{day:02d}", "46", name, "1", "1200", outage, "0"))
    )


def make_history(latest_day: int) -> list[dict]:
    return [make_reading(day) for day in range(latest_day, 0, -1)]


class FakeSources:
    """Fake API that serves ``rows`` per feed, injects ``faults``, and records page requests as marker files."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.pull_no = 0

    def feeds(self, *feed_ids: int):
        rows = [
            (n, f"https://readings.example.invalid/{n}", PAGE_SIZE, None)
            for n in feed_ids
        ]
        return make_df(
            self.spark,
            "feed_id BIGINT, endpoint STRING, page_size INT, requested_mode STRING",
            rows,
        )

    def pull(
        self,
        rows: dict[int, list],
        faults: dict[tuple[int, int], int | None] | None = None,
    ) -> LivePull:
        self.pull_no += 1
        calls_dir = self.folder / f"calls-{self.pull_no}"
        calls_dir.mkdir()

        def transport(url: str, _timeout: float) -> tuple[int, str]:
            feed_id = int(urlsplit(url).path[1:])
            params = parse_qs(urlsplit(url).query)
            offset = int(params["offset"][0])
            length = int(params["length"][0])
            if length > 1:
                (calls_dir / f"{feed_id} {offset} {uuid.uuid4().hex}").touch()
            status = (faults or {}).get((feed_id, offset), 200)
            if status is None:
                raise TimeoutError(f"no reply from {url}")
            if status != 200:
                return status, json.dumps({"error": f"cannot serve {url}"})
            response = {
                "total": len(rows[feed_id]),
                "data": rows[feed_id][offset : offset + length],
            }
            return status, json.dumps(
                {"response": response, "request": {"api_key": params["api_key"][0]}}
            )

        return LivePull(
            PagedSource(API_KEY, connections=2, backoff_seconds=0, transport=transport),
            self.pull_no,
        )

    def offsets_asked(self, feed_id: int) -> Counter:
        calls = (
            path.name.split()
            for path in (self.folder / f"calls-{self.pull_no}").iterdir()
        )
        return Counter(int(offset) for feed, offset, _ in calls if int(feed) == feed_id)


@pytest.fixture
def sources(spark, tmp_path) -> FakeSources:
    return FakeSources(spark, tmp_path)


def load(warehouse, feeds_df, pull):
    return run_loads(warehouse, plan_next_loads(warehouse, feeds_df), pull)


def saved(warehouse) -> list[tuple]:
    return collect_sorted_rows(warehouse.progress.read().drop("last_run_at"))


def test_feeds_succeed_fail_and_recover_independently(spark, tmp_path, sources):
    warehouse = Warehouse.create(
        spark, tmp_path / "warehouse", Partitioning(by_day=True, feed_shards=2)
    )
    feeds_df = sources.feeds(1, 2, 3, 4)
    rows = {
        1: [make_reading(20), make_reading(20, name=" "), *make_history(19)],
        2: make_history(8),
        3: make_history(20),
        4: make_history(3),
    }
    report_df = refresh_feeds(
        warehouse, feeds_df, sources.pull(rows, {(2, 4): 503, (3, 2): 403})
    )

    assert collect_sorted_rows(
        report_df, "feed_id", "run_status", "raw_rows", "outages_rows"
    ) == [
        (1, "success", 20, 20),
        (2, "load_failed", 4, None),
        (3, "load_failed", 0, None),
        (4, "success", 3, 3),
    ]
    assert saved(warehouse) == [
        (1, True, None, "2025-03-20", None),
        (2, False, 4, "2025-03-08", None),
        (4, True, None, "2025-03-03", None),
    ]
    assert sources.offsets_asked(2)[4] == 4
    assert sources.offsets_asked(3) == {0: 1, 2: 1}
    errors = dict(collect_sorted_rows(report_df, "feed_id", "error"))
    assert errors[2].startswith(
        "the page at offset 4 failed (server: 503: cannot serve"
    )
    assert "api_key=***REDACTED***" in errors[3] and API_KEY not in errors[3]
    events_df = warehouse.log(EVENT_LOG).read()
    assert collect_sorted_rows(
        events_df, "feed_id", "page_offset", "event_type", "item_no", "verdict"
    ) == [
        (1, 0, "invalid_row", 1, None),
        (2, 4, "failed", 0, "server"),
        *((2, 4, "retry", attempt, "server") for attempt in range(3)),
        (3, 2, "failed", 0, "auth"),
    ]
    assert ("facilityName",) in collect_sorted_rows(
        events_df, "detail"
    ) and API_KEY not in str(collect_sorted_rows(events_df))

    revised_rows = [
        make_reading(21),
        make_reading(20, "600"),
        make_reading(19, "999"),
        *make_history(18),
    ]
    report_df = refresh_feeds(
        warehouse,
        feeds_df,
        sources.pull(
            rows | {1: revised_rows, 4: [make_reading(4, "n/a"), *make_history(3)]}
        ),
    )

    assert collect_sorted_rows(
        report_df,
        "feed_id",
        "run_status",
        "load_mode",
        "total_rows_valid",
        "raw_rows",
        "error",
    ) == [
        (1, "success", "incremental", 2, 21, None),
        (2, "success", "full", 4, 8, None),
        (3, "success", "full", 20, 20, None),
        (4, "model_failed", "incremental", 2, 4, "bad_value"),
    ]
    assert sources.offsets_asked(1) == {0: 1, 2: 1}
    assert sources.offsets_asked(2) == {4: 1, 6: 1}
    view_df = warehouse.model().generator_view()
    assert collect_sorted_rows(view_df.groupBy("feed_id").count()) == [
        (1, 21),
        (2, 8),
        (3, 20),
        (4, 3),
    ]
    assert collect_sorted_rows(
        view_df.filter("outage_mw > 0"), "period_date", "outage_mw"
    ) == [(date(2025, 3, 20), 600)]
    single_day_df = warehouse.model(feed_id=1).on_day(date(2025, 3, 20)).facility_view()
    assert re.search(
        r"PartitionFilters: .*feed_shard#\d+ = .*month#\d+ = 202503.*day#\d+ = 20",
        get_executed_plan(single_day_df),
    )
    assert collect_sorted_rows(single_day_df) == [
        (date(2025, 3, 20), "46", "Birch Point", 1200, 600, 50)
    ]

    quarantined_df = build_model_with_quarantine(warehouse)
    assert collect_sorted_rows(quarantined_df, "feed_id", "outage", "reason") == [
        (4, "n/a", "bad_value")
    ]
    assert warehouse.model().generator_view().count() == 52


def test_interrupted_incremental_load_resumes_without_gaps(warehouse, sources):
    feeds_df = sources.feeds(1)
    load(warehouse, feeds_df, sources.pull({1: make_history(2)}))
    summary_df = load(
        warehouse, feeds_df, sources.pull({1: make_history(7)}, {(1, 2): None})
    )
    assert (
        "network: TimeoutError" in summary_df.first().error
        and API_KEY not in summary_df.first().error
    )
    assert saved(warehouse) == [(1, True, None, "2025-03-07", "2025-03-02")]

    load(warehouse, feeds_df, sources.pull({1: make_history(7)}))
    assert saved(warehouse) == [(1, True, None, "2025-03-07", None)]
    assert warehouse.raw.read().count() == 7


def test_progress_is_not_saved_when_raw_write_fails(warehouse, sources, monkeypatch):
    def fail_write(*_):
        raise OSError("disk full")

    monkeypatch.setattr(warehouse.raw, "overwrite_partitions", fail_write)
    with pytest.raises(OSError, match="disk full"):
        load(warehouse, sources.feeds(1), sources.pull({1: make_history(2)}))
    assert saved(warehouse) == []


def test_load_reports_error_when_pages_have_no_valid_rows(warehouse, sources):
    summary_df = load(
        warehouse, sources.feeds(1), sources.pull({1: [make_reading(1, name="")]})
    )
    assert collect_sorted_rows(summary_df, "outcome", "error") == [
        ("no_rows", "the pages hold no valid row")
    ]
    assert saved(warehouse) == []


def make_recorded_pull(
    spark, rows: list[dict], pull_no: int = 1, **pull_options
) -> RecordedPull:
    responses = [("count", 0, {"total": len(rows)})]
    responses += [
        ("page", offset, {"data": rows[offset : offset + PAGE_SIZE]})
        for offset in range(0, len(rows), PAGE_SIZE)
    ]
    bodies = {
        (kind, offset): json.dumps({"response": response})
        for kind, offset, response in responses
    }
    attempts = [
        (1, pull_no, *request, 0, None, 200, body, None)
        for request, body in bodies.items()
    ]
    return RecordedPull(
        make_df(spark, ATTEMPT_SCHEMA, attempts), pull_no, **pull_options
    )


def test_daily_refresh_does_not_read_or_write_earlier_months(
    spark, warehouse, sources, monkeypatch
):
    existing_rows = [
        *make_history(3),
        *(
            make_reading(1) | {"period": period}
            for period in ("2025-02-28", "2025-01-31")
        ),
    ]
    refresh_feeds(warehouse, sources.feeds(1), make_recorded_pull(spark, existing_rows))
    original_files = {
        path
        for table in (warehouse.raw, warehouse.outages)
        for path in Path(table.path).rglob("*.parquet")
    }
    input_files = []

    def track_input_files(method):
        def wrapper(table, *args):
            df = method(table, *args)
            input_files.extend(df.inputFiles())
            return df

        return wrapper

    for name in ("read", "scan"):
        monkeypatch.setattr(
            KeyedTable, name, track_input_files(getattr(KeyedTable, name))
        )
    report_df = refresh_feeds(
        Warehouse(spark, warehouse.root),
        sources.feeds(1),
        make_recorded_pull(spark, [make_reading(4), *existing_rows], 2),
    )
    assert collect_sorted_rows(report_df, "run_status", "raw_rows", "outages_rows") == [
        ("success", 6, 6)
    ]
    assert set(re.findall(r"period_month=(\d+)", " ".join(input_files))) == {"202503"}
    assert [
        path.parent.parent.name for path in original_files if not path.exists()
    ] == ["period_day=3"]


def test_rows_after_stop_page_are_not_staged(spark):
    schema = "feed_id BIGINT, page_size INT, load_action STRING, start_offset BIGINT, cutoff STRING"
    plan_df = make_df(spark, schema, [(1, PAGE_SIZE, "incremental", 0, "2025-03-26")])
    extraction = extract(
        plan_df,
        make_recorded_pull(spark, make_history(30), first_wave_pages=2, growth=4),
    )
    assert collect_sorted_rows(extraction.entries.select("page_offset").distinct()) == [
        (0,),
        (2,),
        (4,),
        (6,),
    ]
    assert collect_sorted_rows(
        extraction.summary, "outcome", "total_rows_reported", "total_rows_valid"
    ) == [("complete", 30, 5)]


def test_load_evolves_schema_with_requested_extra_fields(spark, warehouse, sources):
    load(
        warehouse,
        sources.feeds(1),
        make_recorded_pull(spark, [make_reading(1) | {"outage.units": "dropped"}]),
    )
    plan_df = plan_next_loads(warehouse, sources.feeds(1))
    pull = make_recorded_pull(
        spark,
        [
            make_reading(3) | {"outage.units": [1.5]},
            make_reading(2) | {"Outage.Units": "MW"},
        ],
        2,
    )
    run_loads(warehouse, plan_df, pull, extra_fields=["outage.units"])
    stored_rows = collect_sorted_rows(
        Warehouse(spark, warehouse.root).raw.read(), "period", "`outage.units`"
    )
    assert stored_rows == [
        ("2025-03-01", None),
        ("2025-03-02", None),
        ("2025-03-03", "[1.5]"),
    ]
    with pytest.raises(WattledgerError, match="Outage, attempt"):
        run_loads(warehouse, plan_df, pull, extra_fields=["Outage", "attempt"])
