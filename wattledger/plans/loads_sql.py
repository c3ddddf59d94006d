"""DuckDB SQL equivalents of the load queries."""

from wattledger.plans.common_sql import (
    RAW_FIELDS,
    MODEL_COLUMNS,
    MODEL_SIZES,
    RAW_KEY,
    RESPONSES,
    SAVED_PROGRESS,
    TOTALS,
    VALID_LANDED,
    gated_model_ctes,
    qualify_latest,
    is_present,
)
from wattledger.plans.pages_sql import PAGE_ERRORS
from wattledger.schemas import SOURCE_FIELDS

_EMPTY_RAW_ROWS = f"(SELECT feed_id, {RAW_FIELDS}, pull_no FROM entries WHERE false)"
_RAW_ROWS = (
    f"(SELECT feed_id, {RAW_FIELDS}, NULL::INTEGER AS pull_no FROM raw_readings)"
)
_FULL_LOAD_PLAN = "(SELECT feed_id, page_size, 'full' AS load_action, 0 AS start_offset, NULL::VARCHAR AS cutoff FROM feeds)"


def _watermarks_sql(raw_table: str = "raw_readings") -> str:
    return f"(SELECT feed_id, max(period) AS stored_period, count(*) AS raw_rows FROM {raw_table} GROUP BY 1)"


def _load_actions_sql(mode_expr: str, progress_table: str, raw_table: str) -> str:
    return f"""
    SELECT feed_id, page_size,
        CASE WHEN {mode_expr} NOT IN ('auto', 'full') THEN 'reject' WHEN {mode_expr} = 'full' OR raw_rows IS NULL THEN 'full'
            WHEN completed THEN 'incremental' WHEN next_offset > 0 THEN 'resume' ELSE 'full' END AS load_action,
        CASE load_action WHEN 'resume' THEN next_offset WHEN 'reject' THEN NULL ELSE 0 END AS start_offset,
        CASE WHEN load_action = 'incremental' THEN coalesce(saved_period, stored_period) END AS cutoff
    FROM {progress_table} LEFT JOIN {_watermarks_sql(raw_table)} USING (feed_id)"""


def _plan_ctes(mode_expr: str = "requested_mode") -> str:
    return f"{SAVED_PROGRESS}, planned AS ({_load_actions_sql(mode_expr, 'saved', 'raw_readings')})"


def _load_ctes(plan: str, raw_table: str, pull_no: int = 1) -> str:
    """Build the CTEs, including ``summary_N`` and ``raw_N``, for running ``plan`` on pull N against ``raw_table``."""
    return f"""
scans_{pull_no} AS (
    SELECT * FROM (SELECT *, {pull_no} AS pull_no FROM {plan} WHERE load_action <> 'reject')
    LEFT JOIN totals USING (feed_id, pull_no)),
pages_{pull_no} AS (
    SELECT feed_id, pull_no, page_offset, cutoff, coalesce(verdict, 'none') AS state,
        count(*) FILTER (valid AND (cutoff IS NULL OR period >= cutoff)) AS selected,
        count(*) FILTER (NOT valid) AS invalid, coalesce(max(period) FILTER (valid) < cutoff, false) AS is_old
    FROM (SELECT *, unnest(range(least(start_offset, total), total, page_size)) AS page_offset FROM scans_{pull_no})
    LEFT JOIN page_answers USING (feed_id, pull_no, page_offset)
    LEFT JOIN entries USING (feed_id, pull_no, page_offset)
    GROUP BY 1, 2, 3, 4, 5),
read_{pull_no} AS (
    SELECT * FROM pages_{pull_no}
    QUALIFY coalesce(
        page_offset <= min(page_offset) FILTER (state <> 'ok' OR is_old) OVER (PARTITION BY feed_id), true)),
summary_{pull_no} AS (
    SELECT feed_id, load_action, scans.cutoff, total AS total_rows_reported,
        CASE WHEN load_action = 'incremental' THEN 'incremental' ELSE 'full' END AS load_mode,
        coalesce(sum(selected), 0)::BIGINT AS total_rows_valid, coalesce(sum(invalid), 0)::BIGINT AS total_rows_invalid,
        count(*) FILTER (state = 'ok') AS pages_processed, max(page_offset) AS last_offset,
        CASE WHEN total IS NULL OR bool_or(state = 'auth') THEN 'aborted' WHEN bool_or(state <> 'ok') THEN 'interrupted'
            WHEN load_action = 'full' AND total > 0 AND total_rows_valid = 0 THEN 'no_rows'
            ELSE 'complete' END AS outcome
    FROM scans_{pull_no} AS scans LEFT JOIN read_{pull_no} USING (feed_id) GROUP BY 1, 2, 3, 4),
batch_{pull_no} AS (
    SELECT feed_id, {RAW_FIELDS}, pull_no, load_action, unit, remark
    FROM entries JOIN read_{pull_no} AS pages USING (feed_id, pull_no, page_offset)
    JOIN summary_{pull_no} USING (feed_id)
    WHERE outcome <> 'aborted' AND valid AND (pages.cutoff IS NULL OR period >= pages.cutoff)
    {qualify_latest(RAW_KEY, "page_offset, row_index")}),
raw_{pull_no} AS (
    SELECT * FROM {raw_table} ANTI JOIN batch_{pull_no} USING ({RAW_KEY})
    WHERE feed_id NOT IN (SELECT feed_id FROM batch_{pull_no} WHERE load_action = 'full')
    UNION ALL SELECT * EXCLUDE (load_action, unit, remark) FROM batch_{pull_no})"""


def _gated_load_ctes(pull_no: int) -> str:
    completed_feeds = (
        f"SELECT feed_id FROM summary_{pull_no} WHERE outcome = 'complete'"
    )
    return gated_model_ctes(
        f"(SELECT * FROM raw_{pull_no} WHERE feed_id IN ({completed_feeds}))"
    )


def _raw_after_load_sql(action: str) -> str:
    plan = f"(SELECT * FROM planned WHERE load_action = '{action}')"
    return f"WITH {RESPONSES}, {_plan_ctes('NULL')}, {_load_ctes(plan, _RAW_ROWS)} SELECT feed_id, {RAW_FIELDS} FROM raw_1"


_PLANNED_LOADS = f"{RESPONSES}, {_plan_ctes()}, {_load_ctes('planned', _RAW_ROWS)}"

LOAD_PLAN = f"WITH {_plan_ctes()} SELECT feed_id, load_action, start_offset, cutoff FROM planned"

HIGH_WATERMARK = f"""
WITH {SAVED_PROGRESS}
SELECT feed_id, stored_period, saved_period, stored_period IS NOT DISTINCT FROM saved_period AS in_step,
    coalesce(raw_rows, 0) AS raw_rows
FROM saved LEFT JOIN {_watermarks_sql()} USING (feed_id)"""

FULL_LOAD = f"WITH {RESPONSES}, {_load_ctes(_FULL_LOAD_PLAN, _RAW_ROWS)} SELECT feed_id, {RAW_FIELDS} FROM raw_1"

RESUME_LOAD = _raw_after_load_sql("resume")

INCREMENTAL_LOAD = _raw_after_load_sql("incremental")

RESTART_AFTER_FAILURE = f"""
WITH {RESPONSES}, {_load_ctes(_FULL_LOAD_PLAN, _EMPTY_RAW_ROWS)},
unfinished AS (
    SELECT feed_id, page_size, 'resume' AS load_action, NULL::VARCHAR AS cutoff,
        CASE WHEN feed_id IN (SELECT feed_id FROM raw_1) THEN last_offset ELSE 0 END AS start_offset
    FROM feeds JOIN summary_1 USING (feed_id)
    WHERE outcome <> 'complete' OR feed_id NOT IN (SELECT feed_id FROM raw_1)),
{_load_ctes("unfinished", "raw_1", pull_no=2)}
SELECT * FROM raw_2"""

EXTRACT_SUMMARY = f"""
WITH {_PLANNED_LOADS}
SELECT feed_id, load_mode, outcome, total_rows_reported, total_rows_valid, total_rows_invalid, pages_processed,
    (outcome = 'interrupted')::BIGINT AS pages_failed
FROM summary_1"""

EXTRA_FIELDS_LOAD = f"""
WITH {_PLANNED_LOADS},
landed AS (
    SELECT feed_id, {RAW_FIELDS}, NULL::VARCHAR AS unit, remark FROM {VALID_LANDED} {qualify_latest(RAW_KEY, "pull_no, row_seq")})
SELECT feed_id, {RAW_FIELDS}, unit, remark
FROM raw_1 LEFT JOIN (SELECT {RAW_KEY}, unit, remark FROM batch_1) USING ({RAW_KEY}) ANTI JOIN landed USING ({RAW_KEY})
UNION ALL SELECT * FROM landed"""

_MISSING_FIELD_EXPRS = ", ".join(
    f"CASE WHEN NOT {is_present(name)} THEN '{name}' END" for name in SOURCE_FIELDS
)
_REQUEST_KEY = "feed_id, pull_no, kind, page_offset"

LOAD_LOG = f"""
WITH {_PLANNED_LOADS},
needed AS (
    SELECT feed_id, pull_no, 'count' AS kind, 0::BIGINT AS page_offset FROM scans_1
    UNION ALL SELECT feed_id, pull_no, 'page', page_offset FROM read_1),
details AS ({PAGE_ERRORS})
SELECT feed_id, kind, page_offset, 'retry' AS event_type, attempt AS item_no, 'WARNING' AS severity, verdict, detail
FROM needed JOIN classified USING ({_REQUEST_KEY}) JOIN details USING ({_REQUEST_KEY}, attempt)
JOIN (SELECT {_REQUEST_KEY}, attempt AS answer FROM answers) USING ({_REQUEST_KEY}) WHERE attempt >= 0 AND attempt < answer
UNION ALL SELECT feed_id, kind, page_offset, 'invalid_row', row_index, 'WARNING', NULL, concat_ws(', ', {_MISSING_FIELD_EXPRS})
FROM needed JOIN entries USING (feed_id, pull_no, page_offset) WHERE kind = 'page' AND NOT valid
UNION ALL SELECT feed_id, kind, page_offset, 'failed', 0, 'ERROR', verdict, detail
FROM needed LEFT JOIN answers USING ({_REQUEST_KEY}) LEFT JOIN details USING ({_REQUEST_KEY}, attempt)
WHERE verdict IS DISTINCT FROM 'ok'
UNION ALL SELECT feed_id, 'count', 0, 'no_rows', 0, 'ERROR', NULL, NULL FROM summary_1 WHERE outcome = 'no_rows'
"""

_PROGRESS_AFTER_LOADS = """
SELECT feed_id, NOT (outcome = 'interrupted' AND load_mode = 'full') AS full_extract_completed,
    CASE WHEN NOT full_extract_completed THEN last_offset END AS next_offset,
    CASE WHEN outcome = 'complete' AND load_mode = 'incremental' AND total_rows_valid = 0 THEN cutoff
        ELSE newest END AS last_successful_period,
    CASE WHEN outcome = 'interrupted' THEN cutoff END AS unread_since
FROM summary_1 LEFT JOIN (SELECT feed_id, max(period) AS newest FROM raw_1 GROUP BY 1) USING (feed_id)
WHERE outcome IN ('complete', 'interrupted')"""

LOAD_PROGRESS = f"WITH {_PLANNED_LOADS} {_PROGRESS_AFTER_LOADS}"

REFRESH = f"""
WITH {_PLANNED_LOADS},
{_gated_load_ctes(1)}
SELECT feed_id,
    CASE WHEN outcome IS NULL THEN 'rejected' WHEN outcome <> 'complete' THEN 'load_failed'
        WHEN verdict = 'ok' THEN 'success' ELSE 'model_failed' END AS run_status,
    load_mode, total_rows_valid, total_rows_invalid, coalesce(stored_rows, 0) AS raw_rows, {MODEL_SIZES}
FROM feeds LEFT JOIN summary_1 USING (feed_id) LEFT JOIN verdicts USING (feed_id)
LEFT JOIN (SELECT feed_id, count(*) AS stored_rows FROM raw_1 GROUP BY 1) USING (feed_id)"""

FIRST_REFRESH = f"""
WITH {RESPONSES}, {_load_ctes(_FULL_LOAD_PLAN, _EMPTY_RAW_ROWS)},
{_gated_load_ctes(1)}
SELECT feed_id, period_date, facility_id, facility_name, {TOTALS} FROM readings GROUP BY 1, 2, 3, 4"""

SECOND_REFRESH = f"""
WITH {_PLANNED_LOADS},
progress AS (
    SELECT feed_id, full_extract_completed AS completed, next_offset,
        coalesce(unread_since, last_successful_period) AS saved_period
    FROM ({_PROGRESS_AFTER_LOADS})
    UNION ALL SELECT feed_id, completed, next_offset, saved_period
    FROM saved ANTI JOIN ({_PROGRESS_AFTER_LOADS}) USING (feed_id)),
replanned AS ({_load_actions_sql("NULL", "feeds JOIN progress USING (feed_id)", "raw_1")}),
{_load_ctes("replanned", "raw_1", pull_no=2)},
first_model AS (WITH {_gated_load_ctes(1)} SELECT * FROM readings),
second_model AS (WITH {_gated_load_ctes(2)} SELECT * FROM readings)
SELECT feed_id, {MODEL_COLUMNS} FROM first_model ANTI JOIN second_model USING (feed_id)
UNION ALL SELECT * FROM second_model"""

SNAPSHOT_DIFF = f"""
WITH {RESPONSES}, {_load_ctes(_FULL_LOAD_PLAN, _EMPTY_RAW_ROWS)}
SELECT {RAW_KEY},
    CASE WHEN kept.outage IS NULL THEN 'added' WHEN fresh.outage IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    kept.outage AS stored_outage, fresh.outage AS source_outage
FROM raw_readings AS kept FULL JOIN raw_1 AS fresh USING ({RAW_KEY})
WHERE feed_id IN (SELECT feed_id FROM summary_1 WHERE outcome = 'complete' AND total_rows_valid > 0)
    AND [kept.facilityname, kept.capacity, kept.outage, kept.percentoutage]
        IS DISTINCT FROM [fresh.facilityname, fresh.capacity, fresh.outage, fresh.percentoutage]"""
