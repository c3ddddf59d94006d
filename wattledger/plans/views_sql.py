"""DuckDB SQL equivalents of the view queries."""

from wattledger.plans import common_sql
from wattledger.plans.common_sql import (
    MODEL_COLUMNS,
    UNIT_VIEW,
    percent,
    is_present,
    trimmed,
)

_FACILITY_DAYS = common_sql.FACILITY_VIEW
_UNIT_TIEBREAKERS = "facility_name, generator_id, period_date"
_FACILITY_TIEBREAKERS = "facility_name, period_date, facility_id"
_MATCHES_TERM = " OR ".join(
    f"contains(lower({name}), term)"
    for name in ("facility_name", "facility_id", "generator_id", "generator_code")
)


def _format_one_decimal_sql(value: str) -> str:
    # printf rounds the exact value, with ties (odd multiples of 0.25) to even, so shift ties away from zero first.
    abs_value = f"abs({value})"
    digits = f"printf('%.1f', CASE WHEN {abs_value} % 0.5 = 0.25 THEN {abs_value} + 0.03125 ELSE {abs_value} END)"
    return f"CASE WHEN {value} < 0 THEN '-' ELSE '' END || {digits}"


def _paginate_sql(view: str, order: str, page: int, size: int) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {order}) AS row_no, count(*) OVER () AS total_items,
    ceil(count(*) OVER () / {size})::BIGINT AS total_pages, *
FROM {view} QUALIFY row_no BETWEEN {(page - 1) * size + 1} AND {page * size}"""


GENERATOR_VIEW = f"SELECT * FROM {UNIT_VIEW}"

FACILITY_VIEW = f"SELECT * FROM {_FACILITY_DAYS}"

REQUEST_VALIDATION = rf"""
WITH filled AS (
    SELECT request_id, on_date AS date_text, coalesce(view_name, 'generator') AS view_name,
        CASE WHEN regexp_full_match(on_date, '\d{{4}}-\d\d-\d\d') AND on_date >= '0001'
            THEN try_cast(on_date AS DATE) END AS on_date,
        CASE WHEN {is_present("search_text")} THEN {trimmed("search_text")} END AS search_text,
        coalesce(page_no, 1) AS page_no, coalesce(page_size, 20) AS page_size,
        coalesce(nullif(sort_by, ''), 'period_date') AS sort_by, coalesce(sort_order, 'asc') AS sort_order
    FROM view_requests),
verdicts AS (
    SELECT request_id,
        CASE WHEN view_name NOT IN ('generator', 'facility') OR (date_text IS NOT NULL AND on_date IS NULL)
                OR page_no < 1 OR page_size NOT BETWEEN 1 AND 100 OR sort_order NOT IN ('asc', 'desc')
                THEN 'bad_parameter'
            WHEN sort_by IN ('period_date', 'facility_id', 'facility_name', 'percent_outage')
                OR view_name = 'generator' AND sort_by IN ('generator_id', 'generator_code', 'capacity_mw', 'outage_mw')
                OR view_name = 'facility' AND sort_by IN ('total_capacity_mw', 'total_outage_mw') THEN 'ok'
            ELSE 'bad_sort' END AS verdict
    FROM filled)
SELECT verdicts.*, filled.* EXCLUDE (request_id, date_text)
FROM verdicts LEFT JOIN filled ON filled.request_id = verdicts.request_id AND verdict = 'ok'"""

_REQUEST_RESULTS = f"""
requests AS (SELECT *, lower(search_text) AS term FROM ({REQUEST_VALIDATION}) WHERE verdict = 'ok'),
both_views AS (
    SELECT 'generator' AS view_name, * FROM {UNIT_VIEW}
    UNION ALL
    SELECT 'facility', period_date, NULL, NULL, * EXCLUDE (period_date) FROM {_FACILITY_DAYS}),
results AS (
    SELECT * FROM requests JOIN both_views USING (view_name)
    WHERE (on_date IS NULL OR on_date = period_date) AND (term IS NULL OR {_MATCHES_TERM})),
sizes AS (
    SELECT request_id, count(period_date) AS total_items,
        greatest(ceil(count(period_date) / requests.page_size), 1)::BIGINT AS total_pages
    FROM requests LEFT JOIN results USING (request_id) GROUP BY request_id, requests.page_size)"""

PAGE_TOTALS = f"WITH {_REQUEST_RESULTS} SELECT * FROM sizes"

QUERY_DATA = f"""
WITH {_REQUEST_RESULTS},
keyed AS (
    SELECT *,
        CASE sort_by WHEN 'period_date' THEN period_date::VARCHAR WHEN 'facility_id' THEN facility_id
            WHEN 'facility_name' THEN facility_name WHEN 'generator_id' THEN generator_id
            WHEN 'generator_code' THEN generator_code END AS by_text,
        CASE sort_by WHEN 'capacity_mw' THEN capacity_mw WHEN 'outage_mw' THEN outage_mw
            WHEN 'total_capacity_mw' THEN round(capacity_mw, 6) WHEN 'total_outage_mw' THEN round(outage_mw, 6)
            WHEN 'percent_outage' THEN if(view_name = 'facility', round(percent_outage, 6), percent_outage)
            END AS by_number
    FROM results),
pages AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY
        if(sort_order = 'asc', by_text, NULL), if(sort_order = 'asc', by_number, NULL), by_text DESC, by_number DESC,
        {_UNIT_TIEBREAKERS}, facility_id) AS place
    FROM keyed QUALIFY (place - 1) // page_size = page_no - 1)
SELECT request_id, coalesce(place, 0) AS row_no, total_items, total_pages, {MODEL_COLUMNS}
FROM sizes LEFT JOIN pages USING (request_id)"""

DATE_FILTER = f"SELECT * FROM {_FACILITY_DAYS} WHERE period_date = DATE '2024-10-15'"

TEXT_SEARCH = f"""
SELECT * FROM (SELECT unnest(['ridge', '7_1']) AS term, * FROM {UNIT_VIEW}) WHERE {_MATCHES_TERM}"""

VIEW_SORT = f"""
SELECT row_number() OVER (ORDER BY outage_mw DESC, {_UNIT_TIEBREAKERS}) AS row_no, (row_no + 99) // 100 AS page_no, *
FROM {UNIT_VIEW}"""

PAGE_SLICE = _paginate_sql(
    _FACILITY_DAYS,
    f"round(total_outage_mw, 6) DESC, {_FACILITY_TIEBREAKERS}",
    page=15,
    size=100,
)

DASHBOARD_PAGE = _paginate_sql(
    UNIT_VIEW, "period_date DESC, facility_name, generator_id", page=1, size=10
)

TOP_FACILITY_OUTAGES = f"""
SELECT * EXCLUDE (total_items, total_pages)
FROM ({_paginate_sql(_FACILITY_DAYS, f"round(percent_outage, 6) DESC, {_FACILITY_TIEBREAKERS}", page=1, size=10)})"""

REPORT_COLUMNS = f"""
SELECT period_date, generator_id, facility_name, generator_code, {_format_one_decimal_sql("capacity_mw")} AS capacity_text,
    {_format_one_decimal_sql("outage_mw")} AS outage_text, {_format_one_decimal_sql("percent_outage")} || '%' AS percent_text,
    percent_outage > 0 AS in_outage
FROM {UNIT_VIEW}"""

GUARDED_PERCENT = f"""
SELECT period_date, generator_id, percent_outage, {percent("outage_mw", "capacity_mw")} AS implied_percent
FROM outages"""
