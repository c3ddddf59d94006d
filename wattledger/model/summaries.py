"""Persisted summaries of the raw and readings tables, so that daily loads and builds avoid scanning history.

Each reading is stored with a digest of the raw rows for its feed and day. Because the digest is written with the
readings and depends only on content, comparing the two summaries always shows which days of the model are stale.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.casts import strict_date
from wattledger.functions.dates import month_start
from wattledger.model import gates
from wattledger.model.normalize import normalize
from wattledger.operators.staging import stage
from wattledger.schemas import RAW_COLUMNS, RAW_DIGEST, RAW_FIELDS
from wattledger.sources.store import TableSpec, SummaryTable
from wattledger.sources.warehouse import Warehouse, reading_date

FEED_DAY = ("feed_id", "period_date")

RAW_SUMMARY = TableSpec(
    "raw_summary",
    "feed_id BIGINT, month_start DATE, is_unit BOOLEAN, period STRING, period_date DATE, facility_id STRING, "
    f"facility_name STRING, generator_code STRING, raw_rows BIGINT, bad_rows BIGINT, {RAW_DIGEST} BIGINT",
    ("is_unit", "feed_id", "month_start", "period", *gates.IDENTITY_COLUMNS),
    day=lambda: F.col("month_start"),
)
PERIOD_SUMMARY = TableSpec(
    "period_summary",
    "feed_id BIGINT, period STRING",
    ("feed_id", "period"),
    day=lambda: strict_date("period"),
)
READING_SUMMARY = TableSpec(
    "reading_summary",
    f"feed_id BIGINT, period_date DATE, readings BIGINT, {RAW_DIGEST} BIGINT",
    FEED_DAY,
    reading_date,
)


def raw_summary(warehouse: Warehouse) -> DataFrame:
    """Return ``summarise_raw`` of the warehouse's raw table, reading only the months written since the last call."""
    return SummaryTable(warehouse.raw, RAW_SUMMARY, summarise_raw).current()


def read_stored_periods(warehouse: Warehouse) -> DataFrame:
    """Return each feed's periods in the raw table. This is all loads need, and avoids ``raw_summary``'s row parsing."""
    return SummaryTable(
        warehouse.raw,
        PERIOD_SUMMARY,
        lambda raw: raw.select(*PERIOD_SUMMARY.key).distinct(),
    ).current()


def reading_summary(warehouse: Warehouse) -> DataFrame:
    """Return the number of ``readings`` per feed and day, with their source digest if they all share one."""
    return SummaryTable(
        warehouse.outages, READING_SUMMARY, _summarise_readings
    ).current()


def summarise_raw(raw: DataFrame) -> DataFrame:
    """Aggregate raw rows at two grains in one pass: per feed and period, and per feed, month, unit and name."""
    normalized_df = normalize(raw.select(*RAW_COLUMNS)).withColumns(
        {
            "month_start": month_start("period_date"),
            "is_bad": gates.has_null(),
            "row_hash": F.xxhash64(*RAW_FIELDS),
        }
    )
    month_key = ("feed_id", "month_start")
    period_key = ("period", "period_date")
    return normalized_df.groupingSets(
        [(*month_key, *period_key), (*month_key, *gates.IDENTITY_COLUMNS)],
        *month_key,
        *period_key,
        *gates.IDENTITY_COLUMNS,
    ).agg(
        (F.grouping("period") == 1).alias("is_unit"),
        F.count("*").alias("raw_rows"),
        F.count_if("is_bad").alias("bad_rows"),
        # Raw rows are unique, so there are no duplicate hashes to cancel out in the XOR.
        F.bit_xor("row_hash").alias(RAW_DIGEST),
    )


def extract_periods(summary: DataFrame) -> DataFrame:
    return summary.filter("NOT is_unit")


def extract_unit_catalog(summary: DataFrame) -> DataFrame:
    return gates.merge_catalogs(summary.filter("is_unit"))


def changed_days(raw_periods: DataFrame, model_days: DataFrame) -> DataFrame:
    """Return the (feed, day) pairs whose readings are out of sync with the raw rows, with the raw digest, if any."""
    combined_df = raw_periods.select(*FEED_DAY, RAW_DIGEST).unionByName(
        model_days.select(*FEED_DAY, F.col(RAW_DIGEST).alias("built_from")),
        allowMissingColumns=True,
    )
    daily_digests = combined_df.groupBy(*FEED_DAY).agg(
        F.bit_xor(RAW_DIGEST).alias(RAW_DIGEST), F.max("built_from").alias("built_from")
    )
    is_current = F.coalesce(F.col(RAW_DIGEST) == F.col("built_from"), F.lit(False))
    return stage(daily_digests.filter(~is_current).drop("built_from"), "changed-days")


def _summarise_readings(readings: DataFrame) -> DataFrame:
    digest = F.coalesce(RAW_DIGEST, F.lit(0))
    shared_digest = F.when(F.min(digest) == F.max(digest), F.min(RAW_DIGEST))
    return readings.groupBy(*FEED_DAY).agg(
        F.count("*").alias("readings"), shared_digest.alias(RAW_DIGEST)
    )
