"""Choosing one version per key, and combining a stored table with a batch."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, any_of, unused_name
from wattledger.operators import ranking
from wattledger.operators.census import Census, deal_out, sample_share
from wattledger.operators.ranking import keep_first
from wattledger.operators.task_sizes import in_small_tasks, is_large
from wattledger.schemas import require_columns

# The columns in which a table notes what an upsert did to a row, and in which run.
CHANGE_COLUMNS = "last_change STRING, changed_by STRING"

Combine = Callable[[DataFrame, DataFrame], DataFrame]


def latest(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """The row with the greatest ``order`` values per ``key``, where null is least and rows that tie are copies."""
    return keep_first(rows, key, [F.desc(column) for column in order])


def latest_after_shuffle(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    ranges: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``latest`` for rows from files of any make. For ``ranges``, see ``upsert_rows``.

    ``latest`` sorts each split where it is read, and no split is smaller than a Parquet row group, which may hold tens
    of millions of rows. Here only shuffled partitions are sorted. A crowded key is first reduced by many tasks.
    """
    if _has_crowded_key(rows, key):
        rows = latest(rows.repartition(*key, *order), key, order)
    if not ranges:
        return latest(rows.repartition(*key), key, order)
    placed = rows.withColumns(dict(ranges)).repartitionByRange(*ranges, *key)
    return latest(placed, [*ranges, *key], order).drop(*ranges)


def keep_last(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """One whole row per ``key``: the one with the greatest ``order`` values, where null is least.

    This is an aggregate, so each task reduces its own rows before the shuffle and a hot key sends one row
    per task. Ties fall to the other columns, so the result never depends on partitioning or retries.
    ``aggregates`` add columns that are computed over all rows of the key.
    """
    others = [name for name in rows.columns if name not in (*key, *order, *aggregates)]
    winners = rows.groupBy(*key).agg(
        F.max(F.struct(*order, *others)).alias("_last"),
        *(column.alias(name) for name, column in aggregates.items()),
    )
    return winners.select(*key, "_last.*", *aggregates)


def upsert_rows(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
    run_id: str | None = None,
    ranges: Mapping[str, Column] | None = None,
    census: Census | None = None,
) -> DataFrame:
    """``stored`` with each key of ``batch`` replaced or added. Without an ``order``, the batch's keys are unique.

    Only the batch is reduced; stored rows are just checked against its keys. With a ``run_id``, the batch's rows are
    marked for ``change_in_run``.

    ``ranges`` are named values that follow from the key, for a caller who needs the result gathered by them. All rows
    must then move anyway, so both tables meet in that one shuffle and are not joined. Given a ``census`` of both
    together, by those ranges and a part of the key, each is read only once.
    """
    if ranges:
        return _merge_in_ranges(
            stored, batch, key, order, ranges, census, batch_wins=True, run_id=run_id
        )
    new = latest(batch, key, order) if order else batch
    if run_id:
        known = new.join(
            stored.select(*key, F.lit("replaced").alias("_change")), list(key), "left"
        )
        marks = {
            "last_change": F.coalesce("_change", F.lit("inserted")),
            "changed_by": F.lit(run_id),
        }
        new = known.withColumns(marks).drop("_change")
    return stored.join(
        batch.select(*key).distinct(), list(key), "left_anti"
    ).unionByName(new)


def newest_rows(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    ranges: Mapping[str, Column],
    census: Census | None = None,
) -> DataFrame:
    """Like ``upsert_rows`` with ``ranges``, but a stored row competes with the batch's by ``order``."""
    return _merge_in_ranges(stored, batch, key, order, ranges, census, batch_wins=False)


def change_in_run(run_id: str) -> Column:
    """Whether the upsert of that run ``inserted``, ``replaced`` or ``kept`` a row, whatever earlier runs did to it."""
    return F.when(F.col("changed_by") == run_id, F.col("last_change")).otherwise("kept")


def merge_rows(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], combine: Combine
) -> DataFrame:
    """``stored`` with the rows that have a key of ``batch`` replaced by ``combine(those rows, batch)``."""
    keys = batch.select(*key).distinct()
    contested = stored.join(keys, list(key), "left_semi").select(stored["*"])
    return stored.join(keys, list(key), "left_anti").unionByName(
        combine(contested, batch)
    )


def union_as_text(
    stored: DataFrame, batch: DataFrame, text_columns: Sequence[str]
) -> DataFrame:
    """All rows of both tables, with ``text_columns`` turned into text on each side first.

    Left to itself a union widens towards numbers, which would turn the code ``01`` into ``1``.
    """
    as_text = {name: F.col(name).cast("string") for name in text_columns}
    stored = require_columns(stored, text_columns, "The stored table").withColumns(
        as_text
    )
    return stored.unionByName(
        require_columns(batch, text_columns, "The batch").withColumns(as_text)
    )


def differences(
    old: DataFrame, new: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """The keys that were ``added``, ``removed`` or ``changed``, with structs ``old`` and ``new`` of values.

    Both tables must have one row per key.
    """
    before = old.select(*key, F.struct(*values).alias("old"))
    after = new.select(*key, F.struct(*values).alias("new"))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") != F.col("new"), "changed")
    )
    return (
        before.join(after, list(key), "full")
        .withColumn("change_type", change)
        .dropna(subset="change_type")
    )


def _merge_in_ranges(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    ranges: Mapping[str, Column],
    census: Census | None,
    batch_wins: bool,
    run_id: str | None = None,
) -> DataFrame:
    """Settle each key of ``batch`` in one shuffle by ``ranges`` and key, which splits a large range over many tasks."""
    if order and _has_crowded_key(batch, key, census):
        batch = latest(batch, key, order)
    is_new, apart, wins, has_new, all_new = working = [
        unused_name(name, stored.columns)
        for name in ("_is_new", "_apart", "_wins", "_has_new", "_all_new")
    ]
    rows = stored.withColumn(is_new, F.lit(False)).unionByName(
        batch.withColumn(is_new, F.lit(True))
    )
    # As in a join, a key with a null matches no row of the other table.
    rows = rows.withColumns(
        {**ranges, apart: F.col(is_new) & any_of(F.col(name).isNull() for name in key)}
    )
    if census and census.is_even():
        rows, places = deal_out(rows, list(ranges), census)
    else:
        rows = rows.repartitionByRange(*ranges, *key)
        places = list(ranges)
    precedence = [is_new, *order] if batch_wins else order
    versions = Window.partitionBy(*places, *key, apart).orderBy(
        *map(F.desc, precedence)
    )
    whole = versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns(
        {
            wins: F.row_number().over(versions) == 1 if order else F.col(is_new),
            has_new: F.max(is_new).over(whole),
            all_new: F.min(is_new).over(whole),
        }
    )
    if run_id:
        marks = {
            "last_change": F.when(F.col(all_new), "inserted").otherwise("replaced"),
            "changed_by": F.lit(run_id),
        }
        rows = rows.withColumns(
            {
                name: F.when(F.col(is_new), marks[name]).otherwise(F.col(name))
                for name in marks
            }
        )
    return rows.filter(F.col(wins) | ~F.col(has_new)).drop(*working, *places)


def _has_crowded_key(
    rows: DataFrame, key: Sequence[str], census: Census | None = None
) -> bool:
    """Whether a key seems to have more rows than one task should sort. This only chooses between two exact plans."""
    if not is_large(rows):
        return False
    if census:
        return census.largest_group > ranking.GROUP_ROW_LIMIT
    share = sample_share()
    sizes = (
        rows.select(*key)
        .sample(share, seed=0)
        .groupBy(F.xxhash64(*key).alias("key_hash"))
        .count()
    )
    return (
        not in_small_tasks(sizes)
        .filter(F.col("count") > share * ranking.GROUP_ROW_LIMIT)
        .isEmpty()
    )
