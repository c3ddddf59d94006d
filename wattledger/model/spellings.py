"""Profiles of distinct raw source values and their normalized forms.

When a gate fails or an id looks wrong, these reports show the underlying raw text. Rows are counted per distinct
value first, so each value is converted once however often it occurs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.casts import strict_date, strict_double
from wattledger.functions.text import clean_text, composite_key


def profile_text_values(df: DataFrame) -> DataFrame:
    """Return each distinct raw id or name with its ``trimmed`` form."""
    value_counts = _count_raw_values(df, ["facility", "facilityname", "generator"])
    return value_counts.withColumn("trimmed", clean_text("spelling"))


def profile_numeric_values(df: DataFrame) -> DataFrame:
    """Return each distinct raw measure value with its parsed ``number``, or null if it is unparseable."""
    value_counts = _count_raw_values(df, ["capacity", "outage", "percentoutage"])
    return value_counts.withColumn("number", strict_double("spelling"))


def profile_date_values(df: DataFrame) -> DataFrame:
    """Return each distinct raw period with its parsed ``period_date``, or null if it is unparseable."""
    return (
        _count_raw_values(df, ["period"])
        .drop("field")
        .withColumn("period_date", strict_date("spelling"))
    )


def profile_unit_keys(df: DataFrame) -> DataFrame:
    """Return each distinct raw (facility, unit code) pair with its derived ``generator_id``."""
    pair_counts = df.groupBy("feed_id", "facility", "generator").agg(
        F.count("*").alias("row_count")
    )
    return pair_counts.withColumn(
        "generator_id", composite_key(clean_text("facility"), clean_text("generator"))
    )


def _count_raw_values(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    unpivoted_df = df.unpivot("feed_id", list(fields), "field", "spelling").filter(
        F.col("spelling").isNotNull()
    )
    return unpivoted_df.groupBy("feed_id", "field", "spelling").agg(
        F.count("*").alias("row_count")
    )
