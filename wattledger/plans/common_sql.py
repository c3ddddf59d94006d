"""DuckDB expressions, subqueries and CTEs shared by the reference queries."""

WHITE_SPACE = r"\pZ\t-\r\x{85}"


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def is_present(expr: str) -> str:
    return rf"coalesce(regexp_matches({expr}, '[^{WHITE_SPACE}\x1c-\x1f]'), false)"


def as_date(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({trimmed(expr)}, '\d{{4}}-\d\d?-\d\d?')
        AND {trimmed(expr)} NOT LIKE '0000%' THEN try_cast({trimmed(expr)} AS DATE) END"""


def as_number(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def percent(numerator: str, denominator: str) -> str:
    return (
        f"CASE WHEN {denominator} = 0 THEN 0 ELSE {numerator} / {denominator} * 100 END"
    )


def qualify_latest(key: str, order: str) -> str:
    """Build a QUALIFY clause that keeps the latest row per ``key``, ranked by the ``order`` columns."""
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in order.split(", "))
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


RAW_FIELDS = (
    "period, facility, facilityname, generator, capacity, outage, percentoutage"
)
RAW_KEY = "feed_id, period, facility, generator"
MEASURES = "capacity_mw, outage_mw, percent_outage"
MODEL_COLUMNS = (
    f"period_date, generator_id, generator_code, facility_id, facility_name, {MEASURES}"
)
IS_VALID = "(" + " AND ".join(is_present(name) for name in RAW_FIELDS.split(", ")) + ")"
TOTALS = f"""sum(capacity_mw) AS total_capacity_mw, sum(outage_mw) AS total_outage_mw,
    {percent("sum(outage_mw)", "sum(capacity_mw)")} AS percent_outage"""
RAW_KEY_TIEBREAKERS = "period, facility DESC, generator DESC"


def typed(table: str) -> str:
    """Build a subquery that adds the typed model columns and the ``valid`` and ``usable`` flags to ``table``."""
    return f"""(
    SELECT *, {as_date("period")} AS period_date, {trimmed("facility")} AS facility_id,
        {trimmed("facilityname")} AS facility_name, {trimmed("generator")} AS generator_code,
        facility_id || '_' || generator_code AS generator_id, {as_number("capacity")} AS capacity_mw,
        {as_number("outage")} AS outage_mw, {as_number("percentoutage")} AS percent_outage, {IS_VALID} AS valid,
        valid AND period_date IS NOT NULL AND capacity_mw IS NOT NULL AND outage_mw IS NOT NULL
            AND percent_outage IS NOT NULL AS usable
    FROM {table})"""


def gated_model_ctes(table: str) -> str:
    """Return the ``typed``, ``verdicts`` and ``readings`` CTEs for a model built from ``table``."""
    return f"""
typed AS {typed(table)},
verdicts AS (
    SELECT feed_id,
        CASE WHEN NOT bool_and(usable) THEN 'bad_value'
            WHEN feed_id IN (SELECT feed_id FROM typed GROUP BY feed_id, facility_id
                HAVING count(DISTINCT facility_name) > 1) THEN 'facility_conflict'
            WHEN feed_id IN (SELECT feed_id FROM typed GROUP BY feed_id, generator_id
                HAVING count(DISTINCT (facility_id, generator_code)) > 1) THEN 'generator_conflict'
            ELSE 'ok' END AS verdict,
        count(*) AS raw_rows, count(DISTINCT facility_id) AS facility_count,
        count(DISTINCT generator_id) AS unit_count, count(DISTINCT (period_date, generator_id)) AS reading_count
    FROM typed GROUP BY feed_id),
readings AS (
    SELECT feed_id, {MODEL_COLUMNS} FROM typed JOIN verdicts USING (feed_id) WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY feed_id, period_date, generator_id ORDER BY {RAW_KEY_TIEBREAKERS}) = 1)"""


MODEL_SIZES = """CASE WHEN verdict = 'ok' THEN facility_count END AS facilities_rows,
    CASE WHEN verdict = 'ok' THEN unit_count END AS generators_rows,
    CASE WHEN verdict = 'ok' THEN reading_count END AS outages_rows"""

VALID_LANDED = f"(SELECT DISTINCT * FROM landed_rows WHERE {IS_VALID})"
USABLE_LANDED = f"(SELECT DISTINCT * FROM {typed('landed_rows')} WHERE usable)"

UNIT_VIEW = f"""(
    SELECT {MODEL_COLUMNS} FROM outages JOIN generators USING (generator_id) JOIN facilities USING (facility_id))"""
FACILITY_VIEW = f"(SELECT period_date, facility_id, facility_name, {TOTALS} FROM {UNIT_VIEW} GROUP BY 1, 2, 3)"

SAVED_PROGRESS = """
saved AS (
    SELECT feed_id, page_size, requested_mode, CASE WHEN json_valid(state_json) THEN state_json END AS state,
        coalesce(json_extract(state, '$.full_extract_completed')::VARCHAR = 'true', false) AS completed,
        CASE WHEN json_type(state, '$.next_offset') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(state, '$.next_offset') AS BIGINT) END AS next_offset,
        CASE WHEN json_type(state, '$.last_successful_period') = 'VARCHAR'
            THEN nullif(json_extract_string(state, '$.last_successful_period'), '') END AS saved_period
    FROM feeds)"""

_ENTRY_FIELDS = ", ".join(
    f"json_extract_string(entry, '$.{name}') AS {name.lower()}"
    for name in "period facility facilityName generator capacity outage percentOutage unit remark".split()
)

RESPONSES = rf"""
classified AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document,
        CASE WHEN status IS NULL THEN 'network' WHEN status IN (401, 403) THEN 'auth'
            WHEN status BETWEEN 500 AND 599 THEN 'server' WHEN status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'bad_json' WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(document, '$.response') IS DISTINCT FROM 'OBJECT' THEN 'no_response'
            WHEN kind = 'page' AND json_type(document, '$.response.data') <> 'ARRAY' THEN 'bad_data'
            WHEN kind = 'count' AND json_exists(document, '$.response.total') AND NOT regexp_full_match(
                coalesce(json_extract_string(document, '$.response.total'), ''), '\d{{1,18}}') THEN 'bad_total'
            ELSE 'ok' END AS verdict,
        CASE WHEN verdict = 'ok' AND kind = 'page' THEN json_extract(document, '$.response.data[*]') END AS data,
        CASE WHEN verdict = 'ok' AND kind = 'count'
            THEN coalesce(try_cast(json_extract_string(document, '$.response.total') AS BIGINT), 0) END AS total
    FROM feed_pages),
answers AS (
    SELECT * FROM classified WHERE attempt BETWEEN 0 AND 3
    WINDOW request AS (PARTITION BY feed_id, pull_no, kind, page_offset)
    QUALIFY attempt = coalesce(
        min(attempt) FILTER (verdict NOT IN ('network', 'server')) OVER request, max(attempt) OVER request)),
totals AS (SELECT feed_id, pull_no, total FROM answers WHERE page_offset = 0 AND total IS NOT NULL),
page_answers AS (SELECT * EXCLUDE (total) FROM answers WHERE kind = 'page'),
all_entries AS (
    SELECT * EXCLUDE (entry), {_ENTRY_FIELDS}, {IS_VALID} AS valid
    FROM (SELECT feed_id, pull_no, page_offset, attempt, unnest(data) AS entry,
        (generate_subscripts(data, 1) - 1)::INTEGER AS row_index FROM classified)),
entries AS (SELECT * FROM all_entries SEMI JOIN page_answers USING (feed_id, pull_no, page_offset, attempt))"""
