"""DuckDB SQL equivalents of the model queries."""

from wattledger.plans.common_sql import (
    RAW_KEY_TIEBREAKERS,
    RAW_FIELDS,
    MEASURES,
    MODEL_COLUMNS,
    MODEL_SIZES,
    RAW_KEY,
    as_date,
    as_number,
    gated_model_ctes,
    trimmed,
    typed,
)

_TYPED_RAW = typed("raw_readings")


def _raw_value_counts_sql(fields: str) -> str:
    return f"""(
    SELECT feed_id, field, spelling, count(*) AS row_count
    FROM landed_rows UNPIVOT (spelling FOR field IN ({fields})) GROUP BY 1, 2, 3)"""


NORMALIZE = f"SELECT {RAW_KEY}, {MODEL_COLUMNS} FROM {_TYPED_RAW}"

CLEAN_TEXT = f"SELECT *, {trimmed('spelling')} AS trimmed FROM {_raw_value_counts_sql('facility, facilityname, generator')}"

STRICT_DOUBLE = f"SELECT *, {as_number('spelling')} AS number FROM {_raw_value_counts_sql('capacity, outage, percentoutage')}"

STRICT_DATE = f"SELECT * EXCLUDE (field), {as_date('spelling')} AS period_date FROM {_raw_value_counts_sql('period')}"

COMPOSITE_KEY = f"""
SELECT feed_id, facility, generator, count(*) AS row_count, generator_id FROM {typed("landed_rows")} GROUP BY ALL"""

NULL_PROFILE = f"""
SELECT feed_id, column_name, null_count, feed_rows
FROM (
    SELECT feed_id, count(*) AS feed_rows,
        {", ".join(f"count(*) - count({name}) AS {name}" for name in MODEL_COLUMNS.split(", "))}
    FROM {typed("landed_rows")} GROUP BY feed_id
) UNPIVOT (null_count FOR column_name IN ({MODEL_COLUMNS}))
WHERE null_count > 0"""

FACILITY_CONFLICTS = f"""
SELECT feed_id, facility_id, count(DISTINCT facility_name) AS name_count, min(facility_name) AS least_name,
    max(facility_name) AS greatest_name, count(*) AS raw_rows
FROM {_TYPED_RAW} GROUP BY 1, 2 HAVING name_count > 1"""

GENERATOR_CONFLICTS = f"""
SELECT feed_id, facility_id, generator_code, generator_id,
    count(*) OVER (PARTITION BY feed_id, generator_id) AS pair_count, count(*) AS raw_rows
FROM {_TYPED_RAW} GROUP BY 1, 2, 3, 4 QUALIFY pair_count > 1"""

FACILITIES_DIM = (
    f"SELECT DISTINCT feed_id, facility_id, facility_name FROM {_TYPED_RAW}"
)

GENERATORS_DIM = f"SELECT DISTINCT feed_id, facility_id, generator_code, generator_id FROM {_TYPED_RAW}"

OUTAGES_FACT = f"""
SELECT feed_id, period_date, generator_id, {MEASURES} FROM {_TYPED_RAW} WHERE usable
QUALIFY row_number() OVER (PARTITION BY feed_id, period_date, generator_id ORDER BY {RAW_KEY_TIEBREAKERS}) = 1"""

TRANSFORM_SUMMARY = f"WITH {gated_model_ctes('raw_readings')} SELECT feed_id, verdict, raw_rows, {MODEL_SIZES} FROM verdicts"

BUILD_MODEL = f"WITH {gated_model_ctes('raw_readings')} SELECT * FROM readings"

BUILD_MODEL_QUARANTINE = f"""
WITH sound AS (
    SELECT * FROM {_TYPED_RAW} WHERE usable
    QUALIFY count(DISTINCT (facility_id, generator_code)) OVER (PARTITION BY feed_id, generator_id) = 1)
SELECT feed_id, period_date, generator_id, generator_code, facility_id,
    first(facility_name) OVER (PARTITION BY feed_id, facility_id ORDER BY period_date DESC, facility_name DESC)
        AS facility_name,
    {MEASURES}
FROM sound QUALIFY row_number() OVER (PARTITION BY feed_id, period_date, generator_id ORDER BY {RAW_KEY_TIEBREAKERS}) = 1"""

QUARANTINED_ROWS = f"""
SELECT feed_id, {RAW_FIELDS}, CASE WHEN usable THEN 'generator_conflict' ELSE 'bad_value' END AS reason
FROM {_TYPED_RAW}
QUALIFY NOT usable OR count(DISTINCT facility_id) OVER (PARTITION BY feed_id, generator_id, usable) > 1"""

MODEL_SINK = f"""
WITH {gated_model_ctes("raw_readings")}
SELECT feed_id, unnest(['facilities', 'generators', 'outages']) AS table_name,
    unnest([facility_count, unit_count, reading_count]) AS row_count
FROM verdicts WHERE verdict = 'ok'"""

MODEL_SCAN = """
SELECT 'facilities' AS table_name, count(*) AS row_count FROM facilities
UNION ALL SELECT 'generators', count(*) FROM generators
UNION ALL SELECT 'outages', count(*) FROM outages"""

OUTAGES_MERGE = f"""
WITH batch AS (
    SELECT period_date, generator_id, {MEASURES} FROM {_TYPED_RAW} WHERE usable
    QUALIFY row_number() OVER (PARTITION BY period_date, generator_id ORDER BY feed_id DESC, {RAW_KEY_TIEBREAKERS}) = 1)
SELECT *, 'kept' AS origin FROM outages ANTI JOIN batch USING (period_date, generator_id)
UNION ALL SELECT *, 'replaced' FROM batch SEMI JOIN outages USING (period_date, generator_id)
UNION ALL SELECT *, 'inserted' FROM batch ANTI JOIN outages USING (period_date, generator_id)"""

MODEL_INTEGRITY = """
SELECT 'unknown_generator' AS finding, generator_id AS entity_id, count(*) AS readings
FROM outages ANTI JOIN generators USING (generator_id) GROUP BY 2
UNION ALL SELECT 'unknown_facility', facility_id, count(period_date)
FROM generators ANTI JOIN facilities USING (facility_id) LEFT JOIN outages USING (generator_id) GROUP BY 2
UNION ALL SELECT 'unused_generator', generator_id, 0 FROM generators ANTI JOIN outages USING (generator_id)
UNION ALL SELECT 'unused_facility', facility_id, 0 FROM facilities ANTI JOIN generators USING (facility_id)"""
