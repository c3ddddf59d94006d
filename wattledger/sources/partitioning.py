"""Partition layout for stored tables, and filters that enable partition pruning."""

import datetime
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.dates import year_month

MONTH = "period_month"
DAY = "period_day"
SHARD = "feed_shard"
UNDATED = 0


@dataclass(frozen=True)
class Partitioning:
    """Partitioning scheme. Writes overwrite whole partitions, so partition size sets the minimum cost of a load.

    With daily partitions, a daily load rewrites only the days it read; monthly ones give a small warehouse fewer files.
    ``feed_shards`` limits a feed's full load or rebuild to its own shard.
    """

    by_day: bool = True
    feed_shards: int = 1

    def __post_init__(self) -> None:
        if self.feed_shards < 1:
            raise ValueError("feed_shards must be at least 1")

    def date_columns(self, day: Column) -> dict[str, Column]:
        partition_cols = (
            {MONTH: year_month(day), DAY: F.dayofmonth(day)}
            if self.by_day
            else {MONTH: year_month(day)}
        )
        return {
            name: F.coalesce(column, F.lit(UNDATED))
            for name, column in partition_cols.items()
        }

    def shard_of(self, feed_id: Column) -> Column:
        return F.pmod(F.hash(feed_id.cast("long")), F.lit(self.feed_shards))


def filter_by_dates(df: DataFrame, days: Collection[datetime.date]) -> DataFrame:
    """Filter on ``period_date`` and any partition columns derived from it, as Spark cannot infer those filters."""
    date_keys = sorted({day.year * 10_000 + day.month * 100 + day.day for day in days})
    if MONTH in df.columns:
        df = df.filter(
            F.col(MONTH).isin(sorted({date_key // 100 for date_key in date_keys}))
        )
    if DAY in df.columns:
        df = df.filter(
            F.col(DAY).isin(sorted({date_key % 100 for date_key in date_keys}))
        )
        df = df.filter((F.col(MONTH) * 100 + F.col(DAY)).isin(date_keys))
    return df.filter(F.col("period_date").isin(sorted(days)))
