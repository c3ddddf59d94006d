"""Tests for column functions against Python's built-in parsing and exact decimal arithmetic."""

import random
import sys
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.support import make_df
from wattledger.functions.casts import iso_date, strict_date, strict_double
from wattledger.functions.measures import safe_percent, one_decimal
from wattledger.functions.text import clean_text, composite_key, is_present, redact_keys


def apply(spark, column_fn, values, sql_type="STRING") -> list:
    df = make_df(
        spark, f"position INT, value {sql_type}", list(enumerate(values))
    ).repartition(2)
    return [
        result
        for _, result in sorted(df.select("position", column_fn("value")).collect())
    ]


def assert_cases(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, apply(spark, column_fn, cases))) == cases


def test_clean_text_trims_all_unicode_whitespace(spark):
    spaces = [
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    ]
    assert_cases(
        spark,
        clean_text,
        {f"{space}a{space}b{space}{space}": f"a{space}b" for space in spaces},
    )
    assert_cases(
        spark,
        clean_text,
        {None: None, "": "", " \t": "", "\x1fa": "\x1fa", "\u200ba": "\u200ba"},
    )


def test_is_present_matches_python_strip(spark):
    values = [chr(code) * 2 for code in range(0x3100)] + ["", " 0 ", "\x1f x"]
    assert_cases(
        spark,
        is_present,
        {None: False} | {value: bool(value.strip()) for value in values},
    )


def test_strict_double(spark):
    valid = [
        "0",
        "+5",
        "5.",
        ".5",
        "-1.2E3",
        "1e-999",
        "007",
        "0.1",
        "9" * 40,
        "1.7976931348623157e308",
    ]
    invalid = [
        None,
        "",
        ".",
        "+",
        "e3",
        "1e",
        " 1",
        "1\n",
        "1,2",
        "1.5d",
        "1f",
        "0x1p3",
        "NaN",
        "inf",
        "\u0663",
    ]
    overflowing = ["1e999", "-1e999", "9" * 400]
    assert_cases(
        spark,
        strict_double,
        {text: float(text) for text in valid} | dict.fromkeys(invalid + overflowing),
    )


def test_strict_date(spark):
    valid = {
        " 2025-2-7\xa0": date(2025, 2, 7),
        "2024-02-29\n": date(2024, 2, 29),
        "0001-01-01": date.min,
    }
    invalid = [
        None,
        "2025-02",
        "2023-02-29",
        "0000-01-01",
        "25-02-07",
        "12025-02-07",
        "2025-02-07 00:00",
        "2025-0-1",
    ]
    assert_cases(spark, strict_date, valid | dict.fromkeys(invalid))


def test_iso_date_accepts_only_canonical_format(spark):
    assert_cases(
        spark,
        iso_date,
        {"2024-03-07": date(2024, 3, 7), "2024-3-7": None, "2024-03-07\n": None},
    )


def test_composite_key_propagates_nulls(spark):
    assert_cases(
        spark, lambda part: composite_key(part, part), {"01": "01_01", None: None}
    )


def test_safe_percent_returns_zero_for_zero_capacity(spark):
    assert apply(
        spark, lambda value: safe_percent(value, value), [0.0, -0.0, -4.0], "DOUBLE"
    ) == [0, 0, 100]


def test_one_decimal_rounds_the_exact_binary_value(spark):
    rng = random.Random(3)
    values = [step / 100 for step in range(-1500, 1500)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 17) for _ in range(3000)]
    values += [
        -0.0,
        5e-324,
        -5e-324,
        0.04999999999999999,
        99.95,
        999.95,
        2.0**52 - 0.5,
        1e18,
        1e22,
    ]
    values += [
        2.0**63 - 1024,
        2.0**63,
        -1e23,
        2.0**100,
        2.0**100 - 2.0**47,
        1e300,
        sys.float_info.max,
    ]

    def format_expected(value: float) -> str:
        magnitude = Decimal(abs(value)).quantize(
            Decimal("0.1"), ROUND_HALF_UP, Context(prec=400)
        )
        return f"{'-' if value < 0 else ''}{magnitude}"

    assert apply(spark, one_decimal, values, "DOUBLE") == [
        format_expected(value) for value in values
    ]


def test_redacts_api_keys(spark):
    # These API keys are dummy values.
    cases = {
        None: None,
        "GET /?API_KEY=abc&offset=5": "GET /?API_KEY=***REDACTED***&offset=5",
        "old_api_key=abc\xa0gone api_key=": "old_api_key=***REDACTED***\xa0gone api_key=***REDACTED***",
        "{'api_key':\n 'a b', 'n': '1'}": "{'api_key':\n '***REDACTED***', 'n': '1'}",
        '{"Api_Key":""}': '{"Api_Key":"***REDACTED***"}',
    }
    non_matching = [
        "'api_key': 'unclosed",
        '"api_key": null',
        "api_key : abc",
        "api_\u212aey=abc",
    ]
    assert_cases(spark, redact_keys, cases | {text: text for text in non_matching})
