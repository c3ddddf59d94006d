"""DuckDB SQL equivalents of the page and log audit queries."""

from wattledger.plans.common_sql import (
    RAW_FIELDS,
    RESPONSES,
    SAVED_PROGRESS,
    WHITE_SPACE,
    is_present,
    trimmed,
)

_WAITED_SECONDS = "[0, 1.5, 4.5, 9][attempt + 1]::DOUBLE"
_EXPECTED_PAGES = """(
    SELECT feed_id, pull_no, page_size, total, unnest(range(0, total, page_size)) AS page_offset
    FROM feeds JOIN totals USING (feed_id))"""


def _redact_sql(expr: str) -> str:
    key_pattern = "[aA][pP][iI]_[kK][eE][yY]"
    expr = rf"regexp_replace({expr}, '({key_pattern}=)[^&{WHITE_SPACE}]*', '\1***REDACTED***', 'g')"
    for quote in ("''", '"'):
        pattern = (
            f"({quote}{key_pattern}{quote}:[{WHITE_SPACE}]*{quote})[^{quote}]*{quote}"
        )
        expr = rf"regexp_replace({expr}, '{pattern}', '\1***REDACTED***{quote}', 'g')"
    return expr


PAGED_SOURCE = f"""
WITH {RESPONSES}
SELECT feed_id, pull_no, page_offset, attempt, status, {_WAITED_SECONDS} AS waited_seconds,
    coalesce(verdict = 'ok', false) AS is_good, CASE WHEN verdict = 'ok' THEN body END AS body
FROM {_EXPECTED_PAGES} LEFT JOIN page_answers USING (feed_id, pull_no, page_offset)"""

PAGE_STATUS = f"""
WITH {RESPONSES}
SELECT feed_id, pull_no, kind, page_offset, attempt, verdict, len(data) AS row_count, total AS reported_total
FROM classified"""

PAGE_ERRORS = f"""
WITH {RESPONSES},
failures AS (
    SELECT *, coalesce(CASE WHEN status IS NULL THEN error_text
        WHEN json_type(document, '$.error') = 'VARCHAR' THEN json_extract_string(document, '$.error')
        WHEN json_type(document, '$.message') = 'VARCHAR' THEN json_extract_string(document, '$.message')
        WHEN {is_present("body")} THEN {trimmed("body")} END, 'without additional details') AS message
    FROM classified WHERE status IS NULL OR status >= 400)
SELECT feed_id, pull_no, kind, page_offset, attempt, status, {_redact_sql("message")} AS detail FROM failures"""

PAGE_ROWS = f"""
WITH {RESPONSES}
SELECT feed_id, pull_no, page_offset, row_index, page_offset + row_index AS row_seq, {RAW_FIELDS} FROM entries"""

PAGE_LEDGER = f"""
WITH {RESPONSES}, {SAVED_PROGRESS},
counted AS (
    SELECT feed_id, pull_no, page_offset, saved_period, least(grid.page_size, total - page_offset) AS expected,
        count(row_index) AS rows_received, count(*) FILTER (valid) AS rows_valid,
        count(*) FILTER (NOT valid) AS rows_invalid,
        count(*) FILTER (valid AND (saved_period IS NULL OR period >= saved_period)) AS rows_selected,
        max(period) FILTER (valid) AS newest_period
    FROM {_EXPECTED_PAGES} AS grid JOIN saved USING (feed_id) JOIN page_answers USING (feed_id, pull_no, page_offset)
    LEFT JOIN entries USING (feed_id, pull_no, page_offset)
    WHERE verdict = 'ok' GROUP BY 1, 2, 3, 4, 5)
SELECT * EXCLUDE (saved_period, expected),
    page_offset IS NOT DISTINCT FROM
        min(page_offset) FILTER (newest_period < saved_period) OVER (PARTITION BY feed_id, pull_no) AS is_stop,
    rows_received < expected AS is_short
FROM counted"""

FEED_RELIABILITY = f"""
WITH {RESPONSES}
SELECT feed_id, count(*) AS requests, count(*) FILTER (attempt > 0) AS retried,
    count(*) FILTER (attempt > 0 AND status < 400) AS recovered,
    count(*) FILTER (verdict IN ('network', 'server')) AS exhausted, count(*) FILTER (verdict = 'auth') AS denied,
    sum({_WAITED_SECONDS}) AS waited_seconds
FROM answers GROUP BY feed_id"""

REDACT_KEYS = f"""
SELECT line_id, masked AS message, masked IS DISTINCT FROM original AS was_changed
FROM (SELECT line_id, message AS original, {_redact_sql("message")} AS masked FROM app_logs)"""
