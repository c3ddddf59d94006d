"""Row numbering, top-k and exact medians that avoid sorting a large table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import (
    ColumnOrName,
    nested_literal,
    unique_column_name,
)
from wattledger.operators.joins import lookup_join
from wattledger.operators.staging import stage

# Maximum number of rows in a group that is sorted by a single task.
GROUP_ROW_LIMIT = 1_000_000
# Largest k for which Spark also applies the per-group limit before the shuffle.
GROUP_TOP_K_LIMIT = 1_000

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID above them.
_POSITION_BITS = 33


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked from 1.

    Up to ``GROUP_TOP_K_LIMIT``, Spark plans this filter as a window group limit on both sides of the shuffle, so
    each task emits at most ``count`` rows per group regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``, which may mix ascending and descending columns."""
    rank_col = unique_column_name("_place", rows.columns)
    return top_n_per_group(rows, key, order, 1, rank_col).drop(rank_col)


def number_rows(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    group: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add 1-based row numbers in ``order``, within each group or across the whole table.

    Rows are range-partitioned, sorted and staged with their offset within the partition. Adding the row counts of
    the preceding partitions gives the row number, so a group can span any number of tasks. Only one count per
    partition is collected to the driver. Group columns must not be null.
    """
    sorted_df = rows.orderBy(*group, *order).withColumn(
        "sort_position", F.monotonically_increasing_id()
    )
    staged_df = stage(sorted_df, "sorted")

    partition_id = F.shiftright("sort_position", _POSITION_BITS).cast("int")
    row_counts = dict(staged_df.groupBy(partition_id).count().collect())
    start_rows = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
        )
    )
    row_offset = F.col("sort_position").bitwiseAND(2**_POSITION_BITS - 1)
    numbered_df = staged_df.withColumn(
        name, nested_literal(start_rows, "array<bigint>")[partition_id] + row_offset
    )
    if group:
        group_starts_df = numbered_df.groupBy(*group).agg(F.min(name).alias("_first"))
        numbered_df = lookup_join(
            numbered_df, stage(group_starts_df, "firsts"), group, spread_by=[name]
        )
        numbered_df = numbered_df.withColumn(name, F.col(name) - F.col("_first") + 1)
    return numbered_df.select(*rows.columns, name)


def with_lower_median(
    histogram_df: DataFrame, group: Sequence[str], value_col: str, count: str
) -> DataFrame:
    """Add each group's exact lower ``median`` to a DataFrame of values and their counts."""
    group_window = Window.partitionBy(*group)
    in_upper_half = F.sum(count).over(group_window.orderBy(value_col)) * 2 >= F.sum(
        count
    ).over(group_window)
    candidates_df = histogram_df.withColumn(
        "median", F.when(in_upper_half, F.col(value_col))
    )
    return candidates_df.withColumn("median", F.min("median").over(group_window))
