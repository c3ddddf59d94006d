"""Single-pass histograms of row counts per range, used to plan a shuffle without rescanning its input.

Spark finds range partition boundaries by computing the whole input a second time, with every column. A merge has
to scan its batch up front anyway, and the counts from that pass give the same partitioning.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import unique_column_name
from wattledger.operators import ranking
from wattledger.operators.task_sizes import with_scaled_shuffle_partitions

# Expected number of rows in the skew detection sample for a key with GROUP_ROW_LIMIT rows.
_CROWD_IN_SAMPLE = 100
SAMPLED_GROUP = "sampled_group"

# Rows per task: the maximum is about 50 MB of readings in a sort, the minimum about 1 MB in a shuffle.
MOST_TASK_ROWS = 250_000
LEAST_TASK_ROWS = 20_000


@dataclass(frozen=True)
class Census:
    """A histogram of the exact number of ``rows`` per range, with the estimated size of the largest ``group``."""

    group: Sequence[str]
    rows: Counter[tuple]
    largest_group: float

    def __add__(self, other: "Census") -> "Census":
        return Census(
            self.group,
            self.rows + other.rows,
            max(self.largest_group, other.largest_group),
        )

    def is_even(self) -> bool:
        """Return whether every group is small enough to avoid task skew."""
        return self.largest_group <= ranking.GROUP_ROW_LIMIT / 20


def sample_share() -> float:
    """Return the sampling fraction needed to detect a group that is too large for one task."""
    return min(1.0, _CROWD_IN_SAMPLE / ranking.GROUP_ROW_LIMIT)


def histogram_columns(
    group: Sequence[str], ranges: Mapping[str, Column]
) -> dict[str, Column]:
    """Return the histogram's grouping columns: the ranges and, for sampled rows, a hash of the group key."""
    return {
        **ranges,
        SAMPLED_GROUP: F.when(F.rand(seed=0) < sample_share(), F.xxhash64(*group)),
    }


def compute_histogram(
    df: DataFrame, group: Sequence[str], ranges: Mapping[str, Column]
) -> Census:
    """Count the rows of ``df`` by ``ranges``, which must be named, non-null expressions determined by ``group``."""
    columns = histogram_columns(group, ranges)
    return histogram_from_counts(
        df.withColumns(columns).groupBy(*columns).count(), group, list(ranges)
    )


def histogram_from_counts(
    counts: DataFrame, group: Sequence[str], ranges: Sequence[str]
) -> Census:
    """Build a histogram from pre-aggregated rows, with one ``count`` per value of ``histogram_columns``."""
    sampled_count = F.when(F.col(SAMPLED_GROUP).isNotNull(), F.col("count")).otherwise(
        0
    )
    range_stats = with_scaled_shuffle_partitions(
        counts.groupBy(*ranges).agg(F.sum("count"), F.max(sampled_count))
    ).collect()
    range_sizes = Counter({tuple(values): count for *values, count, _ in range_stats})
    return Census(
        group,
        range_sizes,
        max((max_count for *_, max_count in range_stats), default=0) / sample_share(),
    )


def repartition_by_histogram(
    df: DataFrame, ranges: Sequence[str], census: Census
) -> tuple[DataFrame, list[str]]:
    """Shuffle ``df`` into equal-sized partitions of consecutive ranges, keeping each group in one partition.

    Each range gets a cumulative row offset and the total is split evenly. A group's hash gives its offset within its
    range, so a large range spans many partitions. Returns the DataFrame and the names of two temporary columns that
    replace ``ranges``: a window over these and the group needs no further shuffle, and sorts the ranges in order.
    """
    start_col, size_col, partition_col = (
        unique_column_name(name, df.columns) for name in ("_start", "_size", "_task")
    )
    range_values, sizes = zip(*sorted(census.rows.items()))
    *starts, total_rows = accumulate(sizes, initial=0)
    offsets_df = df.sparkSession.createDataFrame(
        pa.table([*zip(*range_values), starts, sizes], [*ranges, start_col, size_col])
    )

    shuffle_partitions = int(
        with_scaled_shuffle_partitions(df).sparkSession.conf.get(
            "spark.sql.shuffle.partitions"
        )
    )
    num_partitions = max(shuffle_partitions, math.ceil(total_rows / MOST_TASK_ROWS))
    offset = F.col(start_col) + F.pmod(F.xxhash64(*census.group), F.col(size_col))
    df = df.join(F.broadcast(offsets_df), list(ranges), "left")
    df = df.withColumn(
        partition_col, (offset * num_partitions / total_rows).cast("int")
    ).drop(*ranges, size_col)
    # Spark coalesces small partitions after a hash shuffle, but never after a shuffle by partition id.
    repartitioned_df = (
        df.repartition(partition_col)
        if total_rows < num_partitions * LEAST_TASK_ROWS
        else df.repartitionById(num_partitions, partition_col)
    )
    return repartitioned_df, [start_col, partition_col]
