"""Live dashboard tables: facility totals, each unit's latest reading, and full-outage alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wattledger.functions.casts import strict_date
from wattledger.functions.columns import pushdown_barrier
from wattledger.functions.measures import in_outage, is_full_outage, outage_totals
from wattledger.model.normalize import filter_usable_rows
from wattledger.operators.merge import keep_last
from wattledger.operators.staging import stage
from wattledger.schemas import MEASURES, MEASURES_DDL, PULL_ORDER, READING_KEY
from wattledger.sources.store import KeyedTable, TableSpec
from wattledger.sources.warehouse import Warehouse, reading_date
from wattledger.streaming.landing import for_each_batch

UNIT_READINGS = TableSpec(
    "live_unit_readings",
    "feed_id BIGINT, period_date DATE, facility_id STRING, generator_code STRING, pull_no INT, row_seq BIGINT, "
    + MEASURES_DDL,
    ("feed_id", "period_date", "facility_id", "generator_code"),
    day=reading_date,
)
FACILITY_TOTALS = TableSpec(
    "live_facility_totals",
    "feed_id BIGINT, period_date DATE, facility_id STRING, units BIGINT, "
    "total_capacity_mw DOUBLE, total_outage_mw DOUBLE, percent_outage DOUBLE",
    ("feed_id", "period_date", "facility_id"),
    day=reading_date,
)
UNIT_STATUS = TableSpec(
    "unit_status",
    f"feed_id BIGINT, generator_id STRING, period_date DATE, facility_name STRING, {MEASURES_DDL}, "
    "in_outage BOOLEAN",
    ("feed_id", "generator_id"),
)
ALERT_STATE = TableSpec(
    "alert_state",
    "feed_id BIGINT, period_date DATE, generator_id STRING, pull_no INT, row_seq BIGINT, "
    "latest_percent DOUBLE, first_pull INT",
    ("feed_id", *READING_KEY),
    day=reading_date,
)
ALERTS = TableSpec(
    "outage_alerts",
    "feed_id BIGINT, period_date DATE, generator_id STRING, first_pull INT, latest_percent DOUBLE, "
    "withdrawn BOOLEAN",
    ("feed_id", *READING_KEY),
    day=reading_date,
)


def track_facility_totals(warehouse: Warehouse, landed: DataFrame) -> DataStreamWriter:
    """Maintain the daily totals per facility in ``FACILITY_TOTALS``.

    A revision must replace a unit's contribution rather than add to it, so the latest reading per unit and day is
    stored and the partitions affected by a batch are re-aggregated from those readings.
    """
    readings_table = warehouse.table(UNIT_READINGS)
    totals_table = warehouse.table(FACILITY_TOTALS)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        partitions = _get_affected_partitions(batch_df, readings_table)
        readings_table.keep_newest(filter_usable_rows(batch_df), PULL_ORDER, partitions)
        by_facility_day = readings_table.read(partitions).groupBy(*FACILITY_TOTALS.key)
        totals_table.overwrite_partitions(
            by_facility_day.agg(F.count("*").alias("units"), *outage_totals())
        )

    return for_each_batch(warehouse, "facility-totals", landed, process_batch)


def track_unit_status(warehouse: Warehouse, landed: DataFrame) -> DataStreamWriter:
    """Maintain ``UNIT_STATUS``: each unit's reading for its latest date.

    The state is only one row per unit, so this uses a streaming aggregation in Spark's state store. Update mode
    emits only the units present in each batch.
    """
    status_table = warehouse.table(UNIT_STATUS)
    df = filter_usable_rows(landed).select(
        *UNIT_STATUS.key, "period_date", *PULL_ORDER, "facility_name", *MEASURES
    )
    latest_df = keep_last(df, UNIT_STATUS.key, ["period_date", *PULL_ORDER]).withColumn(
        "in_outage", in_outage()
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        status_table.upsert(stage(batch_df, "changed-units"))

    return for_each_batch(
        warehouse, "unit-status", latest_df, process_batch
    ).outputMode("update")


def track_outage_alerts(warehouse: Warehouse, landed: DataFrame) -> DataStreamWriter:
    """Maintain ``ALERTS``: one alert per unit and day for which any pull reported a full outage.

    The state also covers days without alerts, because the pull that raises an alert may arrive after the one that
    withdraws it.
    """
    state_table = warehouse.table(ALERT_STATE)
    alerts_table = warehouse.table(ALERTS)

    def merge_state(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return keep_last(
            existing_df.unionByName(new_df),
            ALERT_STATE.key,
            PULL_ORDER,
            first_pull=F.min("first_pull"),
        )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        partitions = _get_affected_partitions(batch_df, state_table)
        readings_df = filter_usable_rows(batch_df).withColumn(
            "first_pull", F.when(is_full_outage(), F.col("pull_no"))
        )
        state_table.merge(
            readings_df.withColumnRenamed("percent_outage", "latest_percent"),
            merge_state,
            partitions,
        )
        alerts_df = state_table.read(partitions).filter(F.col("first_pull").isNotNull())
        alerts_table.overwrite_partitions(
            alerts_df.withColumn("withdrawn", ~is_full_outage("latest_percent"))
        )

    return for_each_batch(warehouse, "alerts", landed, process_batch)


def _get_affected_partitions(landed: DataFrame, table: KeyedTable) -> set[str]:
    """Return the partitions of ``table`` that the landed rows may affect, without parsing their measures."""
    feed_dates_df = landed.select(
        "feed_id", pushdown_barrier(period_date=strict_date("period"))
    )
    return table.partitions_of(feed_dates_df.filter("period_date IS NOT NULL"))
