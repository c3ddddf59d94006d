"""DuckDB reference queries for the reports with exact results."""

from wattledger.plans.common_sql import (
    MEASURES,
    TOTALS,
    UNIT_VIEW,
    USABLE_LANDED,
    qualify_latest,
    percent,
    typed,
)

_UNIT_WINDOW = "(PARTITION BY generator_id ORDER BY period_date)"
_FACILITY_MONTHS = f"""(
    SELECT facility_id, date_trunc('month', period_date)::DATE AS month_start, facility_name,
        count(DISTINCT period_date) AS days_reported, 24 * sum(outage_mw) AS lost_mwh,
        {percent("sum(outage_mw)", "sum(capacity_mw)")} AS percent_outage
    FROM {UNIT_VIEW} GROUP BY 1, 2, 3)"""

FLEET_DAILY_TOTALS = f"""
SELECT period_date, count(*) AS units, count(*) FILTER (is_out) AS units_in_outage,
    count(DISTINCT facility_id) FILTER (is_out) AS facilities_in_outage, {TOTALS}
FROM (SELECT *, percent_outage > 0 AS is_out FROM {UNIT_VIEW}) GROUP BY 1"""

FACILITY_MONTHLY_REPORT = f"""
WITH months AS {_FACILITY_MONTHS}
SELECT months.*, earlier.percent_outage AS prior_year_percent
FROM months LEFT JOIN months AS earlier
    ON earlier.facility_id = months.facility_id AND earlier.month_start + INTERVAL 1 YEAR = months.month_start"""

MONTHLY_WORST_FACILITIES = f"""
SELECT month_start,
    (row_number() OVER (PARTITION BY month_start ORDER BY round(lost_mwh, 3) DESC, facility_id))::INTEGER AS rank_no,
    facility_id, facility_name, lost_mwh,
    {percent("lost_mwh", "sum(lost_mwh) OVER (PARTITION BY month_start)")} AS share_percent
FROM {_FACILITY_MONTHS} QUALIFY rank_no <= 10"""

CONCURRENT_OUTAGES = f"""
WITH down AS (
    SELECT *, count(*) OVER (PARTITION BY facility_id, period_date) AS units_down
    FROM {UNIT_VIEW} WHERE percent_outage >= 100 QUALIFY units_down >= 2),
spells AS (
    SELECT *, period_date - (dense_rank() OVER (PARTITION BY facility_id ORDER BY period_date))::INTEGER AS spell
    FROM down)
SELECT facility_id, min(period_date) AS start_date, max(period_date) AS end_date,
    max(units_down) AS peak_units_down, count(DISTINCT generator_id) AS units_involved
FROM spells GROUP BY facility_id, spell"""

ROLLING_OUTAGE_RATE = f"""
SELECT period_date, generator_id, count(*) OVER recent AS window_readings,
    {percent("sum(outage_mw) OVER recent", "sum(capacity_mw) OVER recent")} AS rolling_percent
FROM outages
WINDOW recent AS (PARTITION BY generator_id ORDER BY period_date RANGE INTERVAL 29 DAYS PRECEDING)"""

OUTAGE_EPISODES = f"""
WITH episodes AS (
    SELECT generator_id, min(period_date) AS start_date, max(period_date) AS end_date,
        count(*)::INTEGER AS duration_days, max(percent_outage) AS peak_percent, 24 * sum(outage_mw) AS lost_mwh
    FROM (SELECT *, period_date - (row_number() OVER {_UNIT_WINDOW})::INTEGER AS run FROM outages WHERE percent_outage > 0)
    GROUP BY generator_id, run)
SELECT episodes.*, period_date IS NOT NULL AS recovered
FROM episodes LEFT JOIN outages ON outages.generator_id = episodes.generator_id AND period_date = end_date + 1"""

REPORTING_GAPS = f"""
SELECT generator_id, lag(period_date) OVER unit + 1 AS gap_start, period_date - 1 AS gap_end,
    (period_date - lag(period_date) OVER unit - 1)::INTEGER AS missing_days,
    lag(percent_outage) OVER unit AS percent_before, percent_outage AS percent_after
FROM outages WINDOW unit AS {_UNIT_WINDOW} QUALIFY missing_days > 0"""

CAPACITY_HISTORY = f"""
WITH steps AS (SELECT *, lag(capacity_mw) OVER {_UNIT_WINDOW} AS earlier FROM outages),
numbered AS (SELECT *, count(*) FILTER (earlier IS DISTINCT FROM capacity_mw) OVER {_UNIT_WINDOW} AS rating FROM steps)
SELECT generator_id, min(period_date) AS valid_from,
    lead(min(period_date)) OVER (PARTITION BY generator_id ORDER BY rating) AS valid_to,
    min(capacity_mw) AS capacity_mw, first(earlier ORDER BY period_date) AS previous_capacity_mw, count(*) AS readings
FROM numbered GROUP BY generator_id, rating"""

MEASURE_AUDIT = f"""
SELECT * FROM (
    SELECT period_date, generator_id, unnest([
        if(least({MEASURES}) < 0, 'negative', NULL), if(outage_mw > capacity_mw, 'outage_over_capacity', NULL),
        if(percent_outage > 100, 'percent_over_100', NULL), if(capacity_mw = 0, 'zero_capacity', NULL),
        if(abs(percent_outage - {percent("outage_mw", "capacity_mw")}) > 0.5, 'percent_mismatch', NULL)]) AS finding,
        {MEASURES}
    FROM outages)
WHERE finding IS NOT NULL"""

REVISION_HISTORY = f"""
WITH steps AS (
    SELECT *, lag([{MEASURES}]) OVER reading IS DISTINCT FROM [{MEASURES}] AS opens FROM {USABLE_LANDED}
    WINDOW reading AS (PARTITION BY feed_id, period_date, generator_id ORDER BY pull_no, row_seq)),
numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER reading)::INTEGER AS version_no FROM steps
    WINDOW reading AS (PARTITION BY feed_id, period_date, generator_id ORDER BY pull_no, row_seq))
SELECT feed_id, period_date, generator_id, version_no, {MEASURES}, min(pull_no) AS from_pull,
    lead(min(pull_no)) OVER (PARTITION BY feed_id, period_date, generator_id ORDER BY version_no) AS to_pull,
    count(*) AS deliveries
FROM numbered GROUP BY feed_id, period_date, generator_id, version_no, {MEASURES}"""

REPORTING_LAG = f"""
WITH lags AS (
    SELECT feed_id, period_date,
        floor(epoch(min(landed_at)) / 86400)::INTEGER - (period_date - DATE '1970-01-01') AS lag
    FROM {USABLE_LANDED} GROUP BY feed_id, period_date, generator_id)
SELECT feed_id, count(*) AS readings, list(lag ORDER BY lag)[(count(*) + 1) // 2]::INTEGER AS median_lag_days,
    max(lag)::INTEGER AS max_lag_days, max(period_date) AS newest_date,
    (max(max(period_date)) OVER () - max(period_date))::INTEGER AS days_behind
FROM lags GROUP BY feed_id"""

FACILITY_NAME_HISTORY = f"""
WITH days AS (
    SELECT * FROM {typed("landed_rows")} WHERE valid AND period_date IS NOT NULL
    {qualify_latest("feed_id, facility_id, period_date", "pull_no, row_seq")}),
renames AS (
    SELECT * FROM days
    QUALIFY facility_name IS DISTINCT FROM
        lag(facility_name) OVER (PARTITION BY feed_id, facility_id ORDER BY period_date))
SELECT feed_id, facility_id, period_date AS valid_from,
    lead(period_date) OVER (PARTITION BY feed_id, facility_id ORDER BY period_date) AS valid_to, facility_name
FROM renames"""

FACILITY_IDENTITY_GROUPS = f"""
WITH RECURSIVE aliases AS (
    SELECT DISTINCT facility_id, lower(facility_name) AS name FROM {typed("landed_rows")} WHERE valid),
links AS (SELECT a.facility_id, b.facility_id AS other FROM aliases AS a JOIN aliases AS b USING (name)),
reached AS (
    SELECT facility_id, facility_id AS member FROM aliases
    UNION SELECT reached.facility_id, other FROM reached JOIN links ON links.facility_id = member)
SELECT facility_id, min(member) AS group_id, count(DISTINCT member) AS group_size FROM reached GROUP BY 1"""
