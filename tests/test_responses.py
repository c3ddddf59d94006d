"""Response classification and row parsing. All response bodies, including corrupted ones, are synthetic."""

import json
import random

import pytest

from tests.support import make_df, collect_sorted_rows
from wattledger.schemas import ATTEMPT_SCHEMA
from wattledger.sources import responses


def classified(spark, bodies, kind="page"):
    rows = [
        (1, 1, kind, offset, 0, None, 200, body, None)
        for offset, body in enumerate(bodies)
    ]
    return responses.classify_attempts(make_df(spark, ATTEMPT_SCHEMA, rows))


def test_body_must_be_single_strict_json_value(spark):
    cases = {
        "bad_json": [
            None,
            "",
            " ",
            '{"response": {}',
            *(
                '{"response": {"data": []}}' + suffix
                for suffix in (" x", "{}", ",1", ",{}", "]", "]}")
            ),
            '{"response": {"data": []},}',
            "{'response': {'data': []}}",
            *(
                f'{{"response": {{"data": [], "other": {value}}}}}'
                for value in ("NaN", "01", '"\\x"', '"\t"')
            ),
            '{"response": {"data": [{"outage": 01.50}]}}',
            '{"response": {"data": [{"outage": [1 2]}]}}',
            '{"response": {"data": [{"period": "a\tb"}]}}',
        ],
        "not_object": ["null", "5", '"{}"', '[{"response": {"data": []}}]'],
        "no_response": [
            "{}",
            '{"Response": {}}',
            '{"response": null}',
            '{"response": []}',
            '{"response": "{}"}',
        ],
        "bad_data": [
            f'{{"response": {{"data": {data}}}}}'
            for data in ("null", '"[]"', '""', "{}", "0")
        ],
        "ok": [
            '\n {"response": {}} ',
            '{"response": {"total": "many", "data": []}}',
            '{"r\\u0065sponse": {}}',
        ],
    }
    expected = {body: verdict for verdict, bodies in cases.items() for body in bodies}
    assert (
        dict(collect_sorted_rows(classified(spark, expected), "body", "verdict"))
        == expected
    )


def test_total_must_be_unsigned_integer_of_at_most_18_digits(spark):
    valid_totals = {"12": 12, '"012"': 12, "0": 0, "9" * 18: int("9" * 18)}
    invalid_totals = [
        "12.0",
        "1e2",
        "-0",
        "-1",
        '"+1"',
        '" 1"',
        '"1\\n"',
        '""',
        "null",
        "true",
        "[1]",
        "9" * 19,
    ]
    expected = {
        f'{{"response": {{"total": {text}}}}}': total
        for text, total in (valid_totals | dict.fromkeys(invalid_totals)).items()
    }
    expected['{"response": {"data": null}}'] = 0
    assert (
        dict(collect_sorted_rows(classified(spark, expected, "count"), "body", "total"))
        == expected
    )


@pytest.mark.parametrize("colon", [":", " :\n "])
def test_non_string_values_preserve_raw_json_text(spark, colon):
    literals = [
        "1200",
        "1.50",
        "1e3",
        "1E+3",
        "-0",
        "-0.0",
        "100.0",
        "0.0000001",
        "1e999",
        "9" * 45,
        "true",
    ]
    literals += [
        "1" + "0" * 20,
        "123456789012345678.123456789012345678",
        '{"b": 1.0, "a": ["]\\"", {}]}',
        "[ ]",
    ]
    rng = random.Random(2)
    literals += [
        f"{rng.uniform(-1, 1) * 10 ** rng.randint(-5, 9):.{rng.randint(0, 9)}f}"
        for _ in range(3000)
    ]
    bodies = [
        f'{{"response": {{"data": [{{"outage"{colon}{text}, "period": "é"}}]}}}}'
        for text in literals
    ]
    entries_df = responses.explode_page_entries(
        classified(spark, bodies), "page_offset"
    )
    assert collect_sorted_rows(entries_df, "page_offset", "outage", "period") == [
        (n, text, "é") for n, text in enumerate(literals)
    ]


def test_malformed_entries_preserve_row_index(spark):
    data = '[5, {"period": " a\\u00e9\\n", "Outage": "1", "capacity": 1.0}, null, "x", [], '
    data += '{"outage": "\\"outage\\":1.0"}]'
    entries_df = responses.explode_page_entries(
        classified(spark, [f'{{"response": {{"data": {data}}}}}']), "page_offset"
    )
    assert collect_sorted_rows(entries_df, "row_index", "period", "outage") == [
        (0, None, None),
        (1, " aé\n", None),
        (2, None, None),
        (3, None, None),
        (4, None, None),
        (5, None, '"outage":1.0'),
    ]


def test_parses_deep_nesting_long_tokens_and_escapes(spark):
    nested_values = [
        "[" * depth + '{"outage": 1.50, "b": 2.50}' + "]" * depth
        for depth in (17, 100, 50_000)
    ]
    cases = {f'"outage": {text}': text for text in (*nested_values, "7" * 5000)}
    cases |= {
        f'"outage": "1", "other": {text}': "1"
        for text in (nested_values[-1], "7" * 1200, f'{{"{"k" * 60_000}": 1}}')
    }
    cases |= {
        '"\\u006futage": 1.50': "1.50",
        '"outag\\u0065":1e3': "1e3",
        '"outage": "\\ud800", "period": 1.50': "?",
    }
    bodies = [f'{{"response": {{"data": [{{{text}}}]}}}}' for text in cases]
    entries_df = responses.explode_page_entries(
        classified(spark, bodies), "page_offset"
    )
    assert collect_sorted_rows(entries_df, "page_offset", "outage") == list(
        enumerate(cases.values())
    )

    malformed_bodies = [
        bodies[2].replace("2.50", "2.50,"),
        bodies[2].replace("}]]", "}]", 1),
        bodies[2].replace('"b"', "[1]"),
    ]
    assert (
        collect_sorted_rows(classified(spark, malformed_bodies), "verdict")
        == [("bad_json",)] * 3
    )
    counts_df = classified(
        spark,
        [f'{{"response": {{"t\\u006ftal": {text}}}}}' for text in ("12", "12.0")],
        "count",
    )
    assert collect_sorted_rows(counts_df, "verdict", "total") == [
        ("bad_total", None),
        ("ok", 12),
    ]


def test_typical_bodies_skip_python_fallback(spark, monkeypatch):
    monkeypatch.setattr(
        responses, "read_body", lambda *_: ("read by Python", None, None)
    )
    values = ('"1.50\\n"', "12.5", "1.50")
    bodies = [
        f'{{"response": {{"total": 1, "data": [{{"outage": {text}}}]}}}}'
        for text in values
    ]
    rows = [
        (1, 1, kind, n, 0, None, 200, body, None)
        for kind in ("count", "page")
        for n, body in enumerate(bodies)
    ]
    classified_df = responses.classify_attempts(
        make_df(spark, ATTEMPT_SCHEMA, rows), ["only in this test"]
    )
    assert set(collect_sorted_rows(classified_df, "page_offset", "verdict")) == {
        (0, "ok"),
        (1, "ok"),
        (2, "read by Python"),
    }


def read_with_python(body: str) -> tuple[str, list | None]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(
            body, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return "bad_json", None
    if not isinstance(document, dict):
        return "not_object", None
    if not isinstance(document.get("response"), dict):
        return "no_response", None
    data = document["response"].get("data", [])
    if not isinstance(data, list):
        return "bad_data", None
    return "ok", [
        entry.get("outage") if isinstance(entry, dict) else None for entry in data
    ]


def test_parsing_fuzzed_pages_matches_python_json_parser(spark):
    rng = random.Random(4)
    entries = [
        '{"period": "a\\"b", "outage": 12.5}',
        '{"outage":"0","x":[1,{}]}',
        '{"capacity":[2],"outage":10}',
        "7",
    ]
    bodies = set()
    for _ in range(5000):
        body = f'{{"response": {{"total": 3, "data": [{", ".join(rng.choices(entries, k=2))}]}}}}'
        for _ in range(rng.randint(1, 2)):
            index = rng.randint(0, len(body))
            body = (
                body[:index]
                + rng.choice(["", *'{}[]",:\\0.e-+ \n\t\0/é'])
                + body[index + rng.randint(0, 1) :]
            )
        bodies.add(body)

    actual = collect_sorted_rows(
        classified(spark, bodies), "body", "verdict", "entries.outage"
    )
    assert actual == [(body, *read_with_python(body)) for body in sorted(bodies)]


def test_megabyte_page_is_fully_parsed_on_slowest_path(spark):
    long_string = '\\"é' * 50_000
    rows = ['{"outage": 1.50}'] * 50_000
    body = f'{{"response": {{"data": [{{"outage": ["{long_string}"]}}, 5, {", ".join(rows)}]}}}}'
    entries_df = responses.explode_page_entries(
        classified(spark, [body]), "page_offset"
    )
    assert collect_sorted_rows(entries_df.groupBy("outage").count()) == [
        (None, 1),
        ("1.50", 50_000),
        (f'["{long_string}"]', 1),
    ]


def test_final_response_is_first_non_retryable_attempt(spark):
    expected_attempts = {
        (503, None, 200): 2,
        (429, 200): 0,
        (500, 500, 500, 599, 200): 3,
        (None,): 0,
        (500, 600, 200): 1,
    }
    rows = [
        (1, 1, "page", offset, attempt, None, status, None, None)
        for offset, statuses in enumerate(expected_attempts)
        for attempt, status in enumerate(statuses)
    ]
    final_attempts_df = responses.answers(make_df(spark, ATTEMPT_SCHEMA, rows * 2))
    assert collect_sorted_rows(final_attempts_df, "page_offset", "attempt") == list(
        enumerate(expected_attempts.values())
    )


def test_page_offsets_span_multiple_blocks(spark):
    schema = (
        "feed_id BIGINT, pull_no INT, page_size INT, start_offset BIGINT, total BIGINT"
    )
    scans_df = make_df(
        spark,
        schema,
        [(1, 1, 3, 5, 7001), (2, 1, 3, 0, 0), (3, 1, 3, 9, 9), (4, 1, 3, 0, None)],
    )
    assert collect_sorted_rows(
        responses.explode_page_offsets(scans_df), "feed_id", "page_offset"
    ) == [(1, n) for n in range(5, 7001, 3)]
