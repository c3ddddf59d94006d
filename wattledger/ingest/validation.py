"""Ingest validation: a row is valid when none of its seven required fields is blank. Types are checked later."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import all_of, built_once
from wattledger.functions.text import is_present
from wattledger.schemas import RAW_FIELDS, SOURCE_FIELDS


@built_once
def is_valid() -> Column:
    return all_of(is_present(name) for name in RAW_FIELDS)


@built_once
def missing_fields() -> Column:
    """Return a row's blank field names, comma-separated in source order and casing; empty for a valid row."""
    return F.concat_ws(
        ", ", *(F.when(~is_present(name.lower()), name) for name in SOURCE_FIELDS)
    )


def valid_rows(df: DataFrame) -> DataFrame:
    return df.filter(is_valid())


def split_valid(
    df: DataFrame, *key_columns: str, **count_by: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into unchanged valid rows and deduplicated rejects with ``key_columns`` and ``missing_fields``.

    If ``count_by`` is given, valid rows are counted in the same pass that finds the rejects. The second DataFrame
    then also has a row with the ``count`` of each ``count_by`` group, in which ``missing_fields`` is null.
    """
    if count_by:
        return valid_rows(df), _aggregate_rejects_and_counts(df, key_columns, count_by)
    rejects = df.filter(~is_valid()).select(
        *key_columns, missing_fields().alias("missing_fields")
    )
    return valid_rows(df), rejects.distinct()


def _aggregate_rejects_and_counts(
    df: DataFrame, key_columns: tuple[str, ...], count_by: dict[str, Column]
) -> DataFrame:
    reject_exprs = {name: F.col(name) for name in key_columns} | {
        "missing_fields": missing_fields()
    }
    names = list(reject_exprs | count_by)
    columns = [
        F.when(F.col("is_valid"), count_by.get(name))
        .otherwise(reject_exprs.get(name))
        .alias(name)
        for name in names
    ]
    return (
        df.withColumn("is_valid", is_valid()).select(*columns).groupBy(*names).count()
    )
