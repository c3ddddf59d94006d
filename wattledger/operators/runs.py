"""Run detection (gaps and islands) in ordered series: consecutive days and consecutive equal values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.operators import ranking
from wattledger.operators.joins import lookup_join
from wattledger.operators.staging import stage


def consecutive_days_run_id(key: Sequence[str], date_col: str) -> Column:
    """Return an ID that identifies each run of consecutive calendar days within a key.

    Rows must be unique per key and date, so the date range bounds the size of each window partition.
    """
    return F.unix_date(date_col) - F.row_number().over(
        Window.partitionBy(*key).orderBy(date_col)
    )


def find_value_runs(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per run of consecutive rows with equal ``value_cols`` within each key.

    The result has the key, value and ``order`` columns of the run's first row, plus a 1-based ``run_no``,
    ``run_rows``, and ``next_start``: a struct of the next run's order columns, null for the last run.
    Rows must be unique per key and order. Each series is sorted in a single task, so use
    ``find_value_runs_with_skew`` unless the series length is bounded, for example by the date range.
    """
    window = Window.partitionBy(*key).orderBy(*order)
    value_struct = F.struct(*value_cols)
    flagged_df = df.select(
        *key,
        *order,
        *value_cols,
        F.row_number().over(window).alias("_place"),
        F.count("*")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_rows"),
        value_struct.eqNullSafe(F.lag(value_struct).over(window)).alias("_repeats"),
    )
    return flagged_df.filter(~F.col("_repeats")).select(
        *key,
        *order,
        *value_cols,
        F.row_number().over(window).cast("long").alias("run_no"),
        (
            F.coalesce(F.lead("_place").over(window), F.col("_rows") + 1)
            - F.col("_place")
        ).alias("run_rows"),
        F.lead(F.struct(*order)).over(window).alias("next_start"),
    )


def crowded_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the skewed values of ``key``: those with too many rows to sort in a single task."""
    counts_df = df.groupBy(*key).count()
    return stage(
        counts_df.filter(F.col("count") > ranking.GROUP_ROW_LIMIT).select(*key),
        "crowded-keys",
    )


def find_value_runs_with_skew(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    skewed_keys_df: DataFrame,
) -> DataFrame:
    """Find runs like ``find_value_runs``, but deduplicate the rows and support series of any length.

    ``skewed_keys_df`` is the result of ``crowded_keys`` for ``key`` or a subset of its columns. Skewed keys take a
    slower path that distributes their rows across all tasks; the rest need a single shuffle.
    """

    def find_window_runs(series_df: DataFrame) -> DataFrame:
        return find_value_runs(
            series_df.repartition(*key).distinct(), key, order, value_cols
        )

    df = df.select(*key, *order, *value_cols)
    if skewed_keys_df.isEmpty():
        return find_window_runs(df)
    unskewed_df = lookup_join(
        df, skewed_keys_df, skewed_keys_df.columns, order, "left_anti"
    )
    skewed_df = lookup_join(
        df, skewed_keys_df, skewed_keys_df.columns, order, "left_semi"
    )
    return find_window_runs(unskewed_df).unionByName(
        _find_value_runs_distributed(skewed_df.distinct(), key, order, value_cols)
    )


def _find_value_runs_distributed(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Find runs by self-joining adjacent rows on distributed row numbers instead of using a window."""
    numbered_df = ranking.number_rows(df, order, key, "_place")
    counts_df = stage(
        numbered_df.groupBy(*key).agg(F.count("*").alias("_rows")), "lengths"
    )
    prev_df = numbered_df.select(
        *key,
        (F.col("_place") + 1).alias("_place"),
        F.struct(*value_cols).alias("_previous"),
    )
    run_starts_df = numbered_df.join(prev_df, [*key, "_place"], "left")
    run_starts_df = run_starts_df.filter(
        ~F.struct(*value_cols).eqNullSafe(F.col("_previous"))
    ).drop("_previous")

    run_starts_df = ranking.number_rows(run_starts_df, order, key, "run_no")
    next_runs_df = run_starts_df.select(
        *key,
        (F.col("run_no") - 1).alias("run_no"),
        F.col("_place").alias("_next_place"),
        F.struct(*order).alias("next_start"),
    )
    runs_df = lookup_join(
        run_starts_df.join(next_runs_df, [*key, "run_no"], "left"),
        counts_df,
        key,
        ["run_no"],
    )
    run_length = F.coalesce(F.col("_next_place"), F.col("_rows") + 1) - F.col("_place")
    return runs_df.select(
        *key, *order, *value_cols, "run_no", run_length.alias("run_rows"), "next_start"
    )
