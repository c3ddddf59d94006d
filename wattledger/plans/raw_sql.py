"""DuckDB SQL equivalents of the queries on landed rows and the raw table."""

from wattledger.plans.common_sql import (
    RAW_FIELDS,
    RAW_KEY,
    IS_VALID,
    VALID_LANDED,
    qualify_latest,
    is_present,
)
from wattledger.schemas import SOURCE_FIELDS

_MISSING_FIELD_EXPRS = ", ".join(
    f"CASE WHEN NOT {is_present(name)} THEN '{name}' END" for name in SOURCE_FIELDS
)
_LATEST_LANDED = (
    f"(SELECT * FROM {VALID_LANDED} {qualify_latest(RAW_KEY, 'pull_no, row_seq')})"
)

LANDED_WITH_PULL_CUTOFF = f"""(
    WITH seen AS (
        SELECT DISTINCT feed_id, pull_no, period FROM {VALID_LANDED}
        UNION SELECT feed_id, NULL, period FROM raw_readings),
    cutoffs AS (
        SELECT pulls.feed_id, pulls.pull_no, max(seen.period) AS cutoff
        FROM (SELECT DISTINCT feed_id, pull_no FROM landed_rows) AS pulls
        JOIN seen ON seen.feed_id = pulls.feed_id AND coalesce(seen.pull_no < pulls.pull_no, true) GROUP BY 1, 2)
    SELECT * FROM {VALID_LANDED} LEFT JOIN cutoffs USING (feed_id, pull_no))"""

RAW_SCAN = f"SELECT feed_id, {RAW_FIELDS} FROM raw_readings"

VALID_SPLIT = f"""
SELECT DISTINCT feed_id, pull_no, row_seq, concat_ws(', ', {_MISSING_FIELD_EXPRS}) AS missing_fields
FROM landed_rows WHERE NOT {IS_VALID}"""

MISSING_FIELDS = f"""
SELECT feed_id, missing_fields, count(*) AS rejects, min(pull_no) AS first_pull, max(pull_no) AS last_pull
FROM ({VALID_SPLIT}) GROUP BY 1, 2"""

RAW_KEEP_LAST = f"SELECT feed_id, {RAW_FIELDS}, pull_no, row_seq FROM {_LATEST_LANDED}"

RAW_SNAPSHOT = f"SELECT feed_id, {RAW_FIELDS}, remark FROM {_LATEST_LANDED}"

RAW_UPSERT = f"""
WITH batch AS (SELECT feed_id, {RAW_FIELDS} FROM {_LATEST_LANDED})
SELECT *, 'kept' AS origin FROM raw_readings ANTI JOIN batch USING ({RAW_KEY})
UNION ALL SELECT *, 'replaced' FROM batch SEMI JOIN raw_readings USING ({RAW_KEY})
UNION ALL SELECT *, 'inserted' FROM batch ANTI JOIN raw_readings USING ({RAW_KEY})"""

RELAXED_UNION = f"""
SELECT 'stored' AS origin, feed_id, {RAW_FIELDS} FROM raw_readings
UNION ALL
SELECT 'batch', feed_id, period, facility::VARCHAR, facilityname, generator::VARCHAR, capacity::VARCHAR,
    outage::VARCHAR, percentoutage::VARCHAR
FROM typed_rows"""

OVERLAP_FILTER = f"""
SELECT feed_id, pull_no, row_seq, {RAW_FIELDS}, cutoff
FROM {VALID_LANDED} LEFT JOIN (SELECT feed_id, max(period) AS cutoff FROM raw_readings GROUP BY 1) USING (feed_id)
WHERE cutoff IS NULL OR period >= cutoff"""

IGNORED_REVISIONS = f"""
SELECT feed_id, pull_no, row_seq, period, facility, generator, cutoff
FROM {LANDED_WITH_PULL_CUTOFF} WHERE period < cutoff"""

STORAGE_ORDER = f"""
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY period DESC, facility, generator) AS row_no, {RAW_FIELDS}
FROM raw_readings"""
