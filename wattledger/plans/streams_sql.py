"""DuckDB SQL batch queries that reproduce the final output tables of the streaming jobs."""

from wattledger.plans.common_sql import (
    RAW_FIELDS,
    MEASURES,
    RAW_KEY,
    RESPONSES,
    TOTALS,
    USABLE_LANDED,
    VALID_LANDED,
    qualify_latest,
    typed,
)
from wattledger.plans.raw_sql import LANDED_WITH_PULL_CUTOFF


def _raw_after_upsert_sql(updates: str) -> str:
    return f"""
SELECT feed_id, {RAW_FIELDS}, pull_no FROM (SELECT * FROM raw_readings UNION ALL BY NAME SELECT * FROM {updates})
{qualify_latest(RAW_KEY, "pull_no, row_seq")}"""


STREAM_UPSERT = _raw_after_upsert_sql(VALID_LANDED)

STREAM_OVERLAP_UPSERT = _raw_after_upsert_sql(
    f"{LANDED_WITH_PULL_CUTOFF} WHERE cutoff IS NULL OR period >= cutoff"
)

STREAM_PAGE_INGEST = f"""
WITH {RESPONSES}
SELECT feed_id, {RAW_FIELDS}, pull_no FROM all_entries WHERE valid
{qualify_latest(RAW_KEY, "pull_no, page_offset, attempt, row_index")}"""

STREAM_FACILITY_VIEW = f"""
SELECT feed_id, period_date, facility_id, count(*) AS units, {TOTALS}
FROM (SELECT * FROM {USABLE_LANDED} {qualify_latest("feed_id, period_date, facility_id, generator_code", "pull_no, row_seq")})
GROUP BY 1, 2, 3"""

STREAM_UNIT_STATUS = f"""
SELECT feed_id, generator_id, period_date, facility_name, {MEASURES}, percent_outage > 0 AS in_outage
FROM {USABLE_LANDED} {qualify_latest("feed_id, generator_id", "period_date, pull_no, row_seq")}"""

STREAM_OUTAGE_ALERTS = f"""
SELECT feed_id, period_date, generator_id, min(pull_no) FILTER (percent_outage >= 100) AS first_pull,
    last(percent_outage ORDER BY pull_no, row_seq) AS latest_percent, latest_percent < 100 AS withdrawn
FROM {USABLE_LANDED} GROUP BY 1, 2, 3 HAVING first_pull IS NOT NULL"""

STREAM_QUALITY_WINDOWS = f"""
SELECT make_timestamp(floor(epoch(landed_at) / 3600)::BIGINT * 3600000000) AS window_start, count(*) AS rows_landed,
    sum(copies - 1)::BIGINT AS extra_deliveries, count(*) FILTER (NOT valid) AS rows_invalid,
    count(*) FILTER (valid AND NOT usable) AS rows_untypable
FROM {typed("(SELECT *, count(*) AS copies FROM landed_rows GROUP BY ALL)")} GROUP BY 1"""

STREAM_ERROR_BURSTS = """
WITH kept AS (
    SELECT *, make_timestamp(epoch_us(logged_at)) AS moment,
        epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER (PARTITION BY feed_id ORDER BY logged_at) AS pause
    FROM app_logs WHERE feed_id IS NOT NULL AND severity IN ('WARNING', 'ERROR', 'CRITICAL')),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY feed_id ORDER BY moment) AS burst FROM kept)
SELECT feed_id, min(moment) AS first_at, max(moment) AS last_at, count(*) AS line_count,
    count(*) FILTER (severity <> 'WARNING') AS error_count
FROM numbered GROUP BY feed_id, burst"""
