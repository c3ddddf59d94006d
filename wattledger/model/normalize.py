"""Normalization of raw string fields into typed model columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.casts import strict_date, strict_double
from wattledger.functions.columns import all_of, built_once, pushdown_barrier
from wattledger.functions.text import clean_text, composite_key, is_present
from wattledger.schemas import MEASURES, RAW_FIELDS, require_columns


def normalize(df: DataFrame) -> DataFrame:
    """Add the eight trimmed and typed model columns. No rows are dropped; unparseable values become null."""
    return with_identity_columns(
        require_columns(df, RAW_FIELDS, "The raw table").select("*", _typed_columns())
    )


def with_identity_columns(df: DataFrame) -> DataFrame:
    """Add only the model's id and name columns, for callers that need neither dates nor measures."""
    trimmed_df = df.withColumns(_trimmed_columns())
    return trimmed_df.withColumn(
        "generator_id", composite_key("facility_id", "generator_code")
    )


@built_once
def is_usable() -> Column:
    """Return a condition that is true when a normalized row has its ids, name, date and all three measures."""
    is_parsed = all_of(F.col(name).isNotNull() for name in ("period_date", *MEASURES))
    return is_parsed & all_of(
        is_present(name) for name in ("facility", "facilityname", "generator")
    )


def filter_usable_rows(df: DataFrame) -> DataFrame:
    """Normalize ``df`` and keep only the usable rows."""
    return normalize(df).filter(is_usable())


def raw_key_tiebreakers() -> list[Column]:
    """Return the sort order that breaks ties between raw rows whose keys normalize to the same value.

    The last row in storage order is kept, so ``46`` takes precedence over `` 46`` regardless of arrival order.
    """
    return [F.asc("period"), F.desc("facility"), F.desc("generator")]


@built_once
def _typed_columns() -> Column:
    return pushdown_barrier(
        period_date=strict_date("period"),
        capacity_mw=strict_double("capacity"),
        outage_mw=strict_double("outage"),
        percent_outage=strict_double("percentoutage"),
    )


@built_once
def _trimmed_columns() -> dict[str, Column]:
    return {
        "facility_id": clean_text("facility"),
        "facility_name": clean_text("facilityname"),
        "generator_code": clean_text("generator"),
    }
