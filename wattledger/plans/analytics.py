"""Reports on the fleet, its units and its feeds."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.analytics import feeds, fleet, outlook, seasons, series, sketches
from wattledger.sources.dataset import read_landed, read_model, read_outages


def fleet_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fleet-wide capacity and outage totals, with counts of affected units and facilities."""
    return fleet.daily_totals(read_model(spark, data_dir).generator_view())


def facility_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lost energy and outage percentage per facility and month, with a year-over-year comparison."""
    return fleet.monthly_report(read_model(spark, data_dir).generator_view())


def monthly_worst_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten facilities by lost energy for each month."""
    return fleet.worst_facilities(read_model(spark, data_dir).generator_view())


def concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which two or more units of a facility were in full outage at the same time."""
    return fleet.concurrent_spells(read_model(spark, data_dir).generator_view())


def rolling_outage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's trailing 30-day outage percentage at every reading."""
    return series.rolling_rate(read_outages(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily readings into outage events with start, end, peak and lost energy."""
    return series.episodes(read_outages(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges in each unit's time series."""
    return series.gaps(read_outages(spark, data_dir))


def capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's capacity ratings with their effective date ranges."""
    return series.capacity_ratings(read_outages(spark, data_dir))


def measure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with out-of-range or inconsistent measures."""
    return series.measure_findings(read_outages(spark, data_dir))


def outage_state_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's probability of being available, reduced or down 30 days after its last reading."""
    return outlook.state_outlook(read_outages(spark, data_dir))


def season_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's outage rate, adjusted for fleet-wide date effects."""
    return seasons.adjusted_rates(read_outages(spark, data_dir))


def approx_units_in_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of units in outage, per month and year to date."""
    return sketches.units_in_outage(read_outages(spark, data_dir))


def approx_outage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of outage size per month."""
    return sketches.outage_quantiles(read_outages(spark, data_dir))


def approx_raw_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's approximate distinct count of landed raw keys and its exact count of valid rows."""
    return sketches.estimate_raw_growth(read_landed(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reported version of each reading, with the range of pulls in which it was current."""
    return feeds.build_reading_history(read_landed(spark, data_dir))


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's delivery lag and how far it is behind the most up-to-date feed."""
    return feeds.compute_delivery_lags(read_landed(spark, data_dir))


def facility_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's names with their effective date ranges."""
    return feeds.build_name_history(read_landed(spark, data_dir))


def facility_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group facility IDs that may refer to the same site, linked through name and ID changes."""
    return feeds.resolve_facility_identities(read_landed(spark, data_dir))
