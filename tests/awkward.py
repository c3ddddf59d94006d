"""Generate a small random dataset with a high proportion of edge cases.

All values are synthetic test data, including the names, the API keys and the deliberately corrupted text.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from tests.support import write_table
from wattledger import schemas

START = datetime(2025, 3, 31, 22, tzinfo=timezone.utc)
FEED_IDS = range(-2, 58)
DAYS = ["2025-01-30", "2025-01-31", "2025-02-01", "2025-02-02", "2025-03-01"]
FACILITY_NAMES = [
    "Birch Ridge",
    "birch ridge",
    "Étang 100%",
    'Долина "B"',
    "Bridge_7",
    "Zed \U0001f50c",
    "Zed \uff5e",
    "A",
]

BLANKS = [None, "", " ", "\xa0", " \x1f"]
NONCANONICAL_DAYS = [
    " 2025-02-01",
    "2025-2-1",
    "2025-02-02\u3000",
    "\n2025-01-31",
    "0001-1-1",
]
INVALID_DAYS = [
    "2025-02",
    "2025-02-30",
    "0000-01-01",
    "2025-02-01T00:00",
    "\x1f2025-02-01",
    "later",
]
NUMBERS = [
    "0",
    "0",
    "100",
    "100.0",
    "1e2",
    "+5",
    "5.",
    ".5",
    "-12.5",
    "-0",
    "250",
    "150",
]
INVALID_NUMBERS = ["n/a", " 12.5", "NaN", "1.5d", "1e999", "0x1p3", "7\n", "\u0663"]
MALFORMED_BODIES = [
    None,
    "",
    "<html>down</html>",
    '{"response": {"total": 3, "data": [',
    '{"response": {}} trailing',
    '[{"response": {}}]',
    "null",
    '{"Response": {}}',
    '{"response": "{}"}',
    '{"response": {"total": null, "data": null}}',
    '{"response": {"total": -1, "data": "[]"}}',
    '{"response": {"total": "many", "data": {}}}',
]
ERROR_BODIES = [
    None,
    " \x1f",
    "\xa0 down for API_KEY=made-up&x=1 \n",
    '{"error": "no", "message": "unused"}',
    '{"error": {"code": 7}, "message": "try {\'api_key\': \'made-up\'}"}',
    '{"error": 5, "asked": {"api_key": "made-up"}}',
    '{"error": ""}',
    '["error"]',
]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    feeds = [_generate_feed(rng, feed_id) for feed_id in FEED_IDS]
    typed_schema = (
        "feed_id BIGINT, row_seq BIGINT, period STRING, facility BIGINT, facilityname STRING, "
        "generator BIGINT, capacity DOUBLE, outage DOUBLE, percentoutage BIGINT"
    )
    tables = {
        "feeds": (schemas.FEED_SCHEMA, feeds[1:]),
        "feed_pages": (
            schemas.ATTEMPT_SCHEMA,
            _with_duplicates(rng, _generate_attempts(rng, feeds)),
        ),
        "raw_readings": (
            f"feed_id BIGINT, {schemas.RAW_FIELDS_DDL}",
            _generate_stored_rows(rng),
        ),
        "landed_rows": (
            f"{schemas.LANDED_ROW_SCHEMA}, remark STRING",
            _with_duplicates(rng, _generate_landed_rows(rng)),
        ),
        "typed_rows": (typed_schema, [(1, 0, DAYS[0], -46, " ", 1, 0.1, None, 7)] * 2),
        "view_requests": (
            schemas.VIEW_REQUEST_SCHEMA,
            [_generate_request(rng, request_id) for request_id in range(150)],
        ),
        "app_logs": (
            schemas.LOG_LINE_SCHEMA,
            [_generate_log_line(rng, line_id) for line_id in range(300)],
        ),
        **_model(rng),
    }
    for name, (schema, rows) in tables.items():
        write_table(output_dir / f"{name}.parquet", schema, rng.sample(rows, len(rows)))


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_fields(
    rng: random.Random, feed_id: int, day: str, blanks: float = 0.02
) -> list:
    """Generate a row's seven fields. Invalid values, facility renames and ID collisions each affect one feed in six."""
    facility = rng.choice(["46", " 46", "46\t", "204", "12"])
    name = FACILITY_NAMES[int(facility) % 5] + rng.choice(["", "", "\xa0"])
    generator = rng.choice(["1", "1", "01", " 1", "U2", "u2"])
    period = rng.choice(NONCANONICAL_DAYS) if rng.random() < 0.04 else day
    measures = rng.choices(NUMBERS, k=3)
    if feed_id % 6 == 0 and rng.random() < 0.2:
        period, measures[0] = rng.choice(
            [(rng.choice(INVALID_DAYS), "1"), (period, rng.choice(INVALID_NUMBERS))]
        )
    if feed_id % 6 == 1 and rng.random() < 0.3:
        name = rng.choice(FACILITY_NAMES)
    if feed_id % 6 == 2 and rng.random() < 0.4:
        facility, generator, name = (
            *rng.choice([("12_2", "1"), ("12", "2_1")]),
            FACILITY_NAMES[2],
        )
    values = [period, facility, name, generator, *measures]
    return [rng.choice(BLANKS) if rng.random() < blanks else value for value in values]


def _generate_feed(rng: random.Random, feed_id: int) -> tuple:
    state = json.dumps(
        {
            "full_extract_completed": rng.choice(
                [True, True, True, False, False, "true", 1, None]
            ),
            "next_offset": rng.choice(
                [None, 0, -3, 2, 4, 6, 6, 6, "6", 6.5, 999, 2**63 - 1, 2**63]
            ),
            "last_successful_period": rng.choice(
                [*DAYS, *DAYS, "2026-01-01", "", None, 20250201]
            ),
        }
    )
    state = rng.choice([state] * 16 + [None, state[:30], f"[{state}]", state + "}"])
    mode = rng.choice([None] * 4 + ["auto"] * 9 + ["full", "full", "FULL", "auto "])
    return (
        feed_id,
        f"https://readings.example.invalid/{feed_id}",
        rng.choice([2, 3]),
        mode,
        state,
    )


def _generate_attempts(rng: random.Random, feeds: list[tuple]) -> list[tuple]:
    attempts = []
    for feed_id, _, page_size, *_ in feeds:
        for pull_no in (1, 2):
            days = sorted(
                rng.choices(DAYS, k=rng.choice([0, 1, 9, 12, 14, 14])), reverse=True
            )
            blank_rate = 0.9 if feed_id % 17 == 0 else 0.02
            entries = [
                dict(
                    zip(
                        schemas.SOURCE_FIELDS,
                        _generate_fields(rng, feed_id, day, blank_rate),
                    )
                )
                for day in days
            ]
            entries = [
                rng.choice([entry] * 30 + [5, None, [], {**entry, "outage": 12.5}])
                for entry in entries
            ]
            requests = [("count", 0, {"total": rng.choice([str, int])(len(entries))})]
            for offset in range(
                0, len(entries) + page_size, rng.choice([page_size] * 4 + [1])
            ):
                page = {"data": entries[offset : offset + page_size]}
                requests.append(("page", offset, rng.choice([page] * 20 + [{}])))
            for kind, offset, response in requests:
                outcomes = _generate_retry_sequence(
                    rng, json.dumps({"response": response})
                )
                attempts += [
                    (feed_id, pull_no, kind, offset, n, START, *outcome)
                    for n, outcome in enumerate(outcomes)
                ]
    return attempts


def _generate_retry_sequence(rng: random.Random, body: str) -> list[tuple]:
    success = (200, body, None)
    network_error = (None, None, rng.choice([None, "timeout on ?api_key=made-up"]))

    def make_http_error(*statuses: int) -> tuple:
        return rng.choice(statuses), rng.choice(ERROR_BODIES), None

    failure_scenarios = [
        [],
        [network_error, success],
        [make_http_error(500, 599), network_error, make_http_error(503), success],
        [
            make_http_error(500),
            network_error,
            network_error,
            make_http_error(502),
            success,
        ],
        [make_http_error(429, 404, 600), success],
        [make_http_error(401, 403)],
        [network_error],
        *([(200, rng.choice(MALFORMED_BODIES), None), success] for _ in range(3)),
    ]
    return rng.choice(failure_scenarios) if rng.random() < 0.13 else [success]


def _generate_stored_rows(rng: random.Random) -> list[tuple]:
    rows_by_key = {}
    for feed_id in [*rng.sample(FEED_IDS, 50), 99]:
        for _ in range(12):
            row = (
                feed_id,
                *_generate_fields(rng, feed_id, rng.choice(DAYS[:3]), blanks=0),
            )
            rows_by_key[row[0], row[1], row[2], row[4]] = row
    return list(rows_by_key.values())


def _generate_landed_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for feed_id in [*FEED_IDS[:9], 77]:
        for pull_no in range(1, 6):
            for row_seq in rng.sample(range(100), 20):
                landed_at = START + timedelta(
                    minutes=rng.choice([0, 59, 60, 119, 120, 4000, -50000])
                )
                fields = _generate_fields(rng, feed_id, rng.choice(DAYS[:pull_no]))
                rows.append(
                    (
                        feed_id,
                        pull_no,
                        row_seq,
                        landed_at,
                        *fields,
                        rng.choice([None, "checked"]),
                    )
                )
    facility_ids = rng.sample(range(1000, 2000), 40)
    for link_index, pair in enumerate(zip(facility_ids, facility_ids[1:])):
        for side, (facility_id, name) in enumerate(
            zip(pair, (f"Chain {link_index}", f" CHAIN {link_index}"))
        ):
            rows.append(
                (
                    80 + side,
                    1,
                    link_index,
                    START,
                    DAYS[0],
                    str(facility_id),
                    name,
                    "1",
                    "1",
                    "0",
                    "0",
                    None,
                )
            )
    return rows


def _model(rng: random.Random) -> dict[str, tuple[str, list]]:
    facilities = [(str(n * 7), rng.choice(FACILITY_NAMES)) for n in range(1, 12)]
    facility_ids = [fid for fid, _ in facilities[1:]] + ["lost"]
    generators = [
        (f"{fid}_{code}", fid, code)
        for fid in facility_ids
        for code in ["1", "01", "U2"][: rng.randint(1, 3)]
    ]
    outages = []
    for generator_id in [generator_id for generator_id, *_ in generators[1:]] + [
        "stray"
    ]:
        capacity, outage_pct = 800.0, 0.0
        for day in range(rng.choice([1, 420, 420, 420])):
            if rng.random() < 0.03:
                capacity = rng.choice([0.0, 800.0, 812.25, 1200.75])
            if rng.random() < 0.2:
                outage_pct = rng.choice(
                    [
                        0.0,
                        0.0,
                        0.0,
                        -0.0,
                        100.0,
                        100.0,
                        0.25,
                        0.15,
                        0.04,
                        -0.04,
                        37.5,
                        104.0,
                    ]
                )
            outage = rng.choice([capacity * outage_pct / 100] * 30 + [9.95])
            if rng.random() < 0.95:
                outages.append(
                    (
                        date(2023, 9, 1) + timedelta(days=day),
                        generator_id,
                        capacity,
                        outage,
                        outage_pct,
                    )
                )
    return {
        "facilities": (schemas.FACILITY_SCHEMA, facilities),
        "generators": (
            schemas.GENERATOR_SCHEMA,
            [*generators, ("gone_1", "gone", "1")],
        ),
        "outages": (schemas.OUTAGE_SCHEMA, outages),
    }


def _generate_request(rng: random.Random, request_id: int) -> tuple:
    def sample_value(valid_values: list, invalid_values: list):
        return rng.choice(invalid_values if rng.random() < 0.04 else valid_values)

    return (
        request_id,
        sample_value([None, "generator", "facility", "facility"], ["Facility", ""]),
        sample_value(
            [None, None, "2024-02-29", "2024-10-15", "1999-01-01"],
            ["2023-02-29", "2024-3-7", "0000-01-01"],
        ),
        rng.choice(
            [None] * 5
            + [
                " \x1f",
                " RIDGE\xa0",
                "éTANG",
                "%",
                "_",
                "4_1",
                "u2",
                ".*",
                "\U0001f50c",
                "a 1",
            ]
        ),
        sample_value([None, 1, 2, 3, 17, 60, 2**63 - 1], [0, -1]),
        sample_value([None, 1, 7, 100], [0, 101]),
        sample_value(
            [None, "", *schemas.GENERATOR_VIEW_COLUMNS, *schemas.FACILITY_VIEW_COLUMNS],
            ["Period_Date"],
        ),
        sample_value([None, "asc", "desc", "desc"], ["DESC"]),
    )


def _generate_log_line(rng: random.Random, line_id: int) -> tuple:
    logged_at = START + timedelta(
        minutes=5 * rng.randrange(120), microseconds=rng.choice([0, 0, 0, 1])
    )
    severity = rng.choice(["INFO", "WARNING", "WARNING", "ERROR", "CRITICAL", "error"])
    fragments = [
        "api_key=",
        "old_API_KEY=",
        "'api_key':",
        '"Api_Key":\n',
        "made-up",
        "'",
        '"',
        "&",
        " ",
        "\xa0",
        "$1",
    ]
    message = rng.choice([None] + ["".join(rng.choices(fragments, k=9))] * 9)
    return line_id, logged_at, rng.choice([None, 1, 2, 3]), severity, "loads", message
