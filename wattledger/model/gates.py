"""Data quality gates that a feed must pass before its model is written.

All gates run on the unit catalog, which has one row per distinct feed, unit and facility name. It is built in a single
pass over the raw rows with partial aggregation, and is smaller than the raw data by a factor of the history's length.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import any_of
from wattledger.functions.text import composite_key
from wattledger.schemas import (
    FACILITY_COLUMNS,
    GENERATOR_COLUMNS,
    GENERATOR_VIEW_COLUMNS,
    MEASURES,
)

PASSED = "ok"
IDENTITY_COLUMNS = (*FACILITY_COLUMNS, "generator_code")
_REQUIRED_COLUMNS = (*IDENTITY_COLUMNS, "period_date", *MEASURES)


def has_null(columns: Collection[str] = _REQUIRED_COLUMNS) -> Column:
    """Return a condition that is true when any required model column in ``columns`` is null."""
    return any_of(F.col(name).isNull() for name in _REQUIRED_COLUMNS if name in columns)


def build_unit_catalog(df: DataFrame) -> DataFrame:
    """Count ``raw_rows`` and ``bad_rows`` (normalized rows with a null required column) per feed, unit and name."""
    return merge_catalogs(
        df.withColumns(
            {"raw_rows": F.lit(1), "bad_rows": has_null(df.columns).cast("int")}
        )
    )


def merge_catalogs(partial_counts: DataFrame) -> DataFrame:
    catalog = partial_counts.groupBy("feed_id", *IDENTITY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("raw_rows", "bad_rows"))
    )
    return catalog.withColumn(
        "generator_id", composite_key("facility_id", "generator_code")
    )


def distinct_facilities(df: DataFrame) -> DataFrame:
    return df.select("feed_id", *FACILITY_COLUMNS).distinct()


def distinct_generators(df: DataFrame) -> DataFrame:
    return df.select(
        "feed_id", "facility_id", "generator_code", "generator_id"
    ).distinct()


def null_profile(normalized_df: DataFrame) -> DataFrame:
    """Return the null count and the feed's row count for each feed and model column that contains nulls."""
    counts = normalized_df.groupBy("feed_id").agg(
        F.count("*").alias("feed_rows"),
        *(
            F.count_if(F.col(name).isNull()).alias(name)
            for name in GENERATOR_VIEW_COLUMNS
        ),
    )
    profile = counts.unpivot(
        ["feed_id", "feed_rows"],
        list(GENERATOR_VIEW_COLUMNS),
        "column_name",
        "null_count",
    )
    return profile.filter(F.col("null_count") > 0).select(
        "feed_id", "column_name", "null_count", "feed_rows"
    )


def facility_conflicts(catalog: DataFrame) -> DataFrame:
    """Return the facility ids that have more than one name within a feed."""
    name_stats = catalog.groupBy("feed_id", "facility_id").agg(
        F.count_distinct("facility_name").alias("name_count"),
        F.min("facility_name").alias("least_name"),
        F.max("facility_name").alias("greatest_name"),
        F.sum("raw_rows").alias("raw_rows"),
    )
    return name_stats.filter(F.col("name_count") > 1)


def generator_conflicts(catalog: DataFrame) -> DataFrame:
    """Return the (facility, code) pairs whose derived ids collide, such as ``1_2, 3`` and ``1, 2_3``."""
    pairs = catalog.groupBy("feed_id", *GENERATOR_COLUMNS).agg(
        F.sum("raw_rows").alias("raw_rows")
    )
    # An id maps to at most one pair per underscore, so these window partitions are tiny.
    pairs = pairs.withColumn(
        "pair_count", F.count("*").over(Window.partitionBy("feed_id", "generator_id"))
    )
    return pairs.filter(F.col("pair_count") > 1).select(
        "feed_id",
        "facility_id",
        "generator_code",
        "generator_id",
        "pair_count",
        "raw_rows",
    )


def evaluate_gates(catalog: DataFrame) -> DataFrame:
    """Return each feed's verdict (first failed gate or ``ok``), raw row count and, if it passed, dimension row counts.

    Ids are unambiguous exactly when the feed has as many distinct ids as distinct (id, attributes) combinations.
    """
    counts = catalog.groupBy("feed_id").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("bad_rows").alias("bad_rows"),
        F.count_distinct("facility_id").alias("facilities_rows"),
        F.count_distinct("facility_id", "facility_name").alias("named_facilities"),
        F.count_distinct("generator_id").alias("generators_rows"),
        F.count("*").alias("named_units"),
    )
    # Once every facility has a single name, the catalog has one row per (facility, code) pair.
    verdict = (
        F.when(F.col("bad_rows") > 0, "bad_value")
        .when(F.col("named_facilities") > F.col("facilities_rows"), "facility_conflict")
        .when(F.col("named_units") > F.col("generators_rows"), "generator_conflict")
        .otherwise(PASSED)
    )
    dimension_counts = (
        F.when(verdict == PASSED, F.col(name)).alias(name)
        for name in ("facilities_rows", "generators_rows")
    )
    return counts.select(
        "feed_id", verdict.alias("verdict"), "raw_rows", *dimension_counts
    )
