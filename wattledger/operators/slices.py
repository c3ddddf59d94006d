"""Offset pagination over a table, or over each of its groups, without a full sort.

Pages at large offsets are located using sort buckets. A bucket is a coarse, low-cardinality form of the sort key, such
that a row in a lower bucket always sorts earlier. Row counts per bucket determine which buckets overlap the page, and
only the rows in those buckets are sorted by the full key.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName
from wattledger.operators import ranking
from wattledger.operators.joins import lookup_join
from wattledger.operators.sizes import set_size_bound, get_table_size
from wattledger.operators.staging import stage

# In a top-k every task sends its first k rows to a single task, so k must stay small.
TOP_K_LIMIT = 5_000

_BANDS_PER_E_FOLD = 256
_CODE_POINTS = 0x110000


def sort_bucket(column: Column, kind: str) -> Column:
    """Return the ascending sort bucket of a ``date``, ``string`` or numeric column. Negate it for descending order.

    Each date gets its own bucket, as does the number 0.
    """
    if kind == "date":
        return F.unix_date(column)
    if kind == "string":
        return F.ascii(column).cast("long") * _CODE_POINTS + F.ascii(
            F.substring(column, 2, 1)
        )
    return F.signum(column).cast("long") * F.ceil(
        F.log1p(F.abs(column)) * _BANDS_PER_E_FOLD
    )


def paginate_rows(
    df: DataFrame, order: Sequence[ColumnOrName], bucket: Column, skip: int, take: int
) -> DataFrame:
    """Return ``take`` rows starting at offset ``skip`` in ``order``, with their ``row_no``."""
    first_row = skip + 1
    last_row = skip + take
    pruned_count = 0
    if last_row > TOP_K_LIMIT:
        buckets = sorted(df.groupBy(bucket).count().collect())
        offsets = accumulate((size for _, size in buckets), initial=0)
        overlapping = [
            (key, offset)
            for (key, size), offset in zip(buckets, offsets)
            if skip - size < offset < last_row
        ]
        if not overlapping:
            return df.limit(0).withColumn("row_no", F.lit(None).cast("long"))
        (min_bucket, pruned_count), (max_bucket, _) = overlapping[0], overlapping[-1]
        df = df.filter(bucket.between(min_bucket, max_bucket))

    if last_row - pruned_count <= TOP_K_LIMIT:
        # The unpartitioned window is safe because it runs after the limit.
        page_df = df.orderBy(*order).offset(skip - pruned_count).limit(take)
        return page_df.withColumn(
            "row_no", F.row_number().over(Window.orderBy(*order)).cast("long") + skip
        )
    numbered_df = ranking.number_rows(df, order).withColumn(
        "row_no", F.col("row_no") + pruned_count
    )
    return numbered_df.filter(F.col("row_no").between(first_row, last_row)).orderBy(
        "row_no"
    )


def paginate_groups(
    df: DataFrame,
    cells_df: DataFrame,
    on: Sequence[str],
    bounds_df: DataFrame,
    group: str,
    order: Sequence[ColumnOrName],
) -> tuple[DataFrame, DataFrame]:
    """Paginate overlapping groups independently; return the pages and each group's ``total_rows``.

    A cell is the set of rows that share the join key ``on``. ``cells_df`` maps each group to its cells, with each
    cell's row ``count`` and its sort bucket (``band``) in that group. ``bounds_df`` has each group's 1-based
    ``first_row`` and ``last_row``. A group's sort strategy depends only on its own page.
    """
    cells_df = stage(cells_df, "cells")
    max_rank = F.least("_candidates", F.col("last_row") - F.col("_skipped"))
    fits_one_task = F.col("_candidates") <= ranking.GROUP_ROW_LIMIT
    strategy = F.when(max_rank <= ranking.GROUP_TOP_K_LIMIT, "top-k").when(
        fits_one_task, "task"
    )
    spans_df = stage(
        _compute_bucket_spans(cells_df, bounds_df, group).withColumn(
            "_way", strategy.otherwise("cluster")
        ),
        "band-spans",
    )
    max_bytes = (
        get_table_size(cells_df).bytes
        + get_table_size(cells_df).rows * get_table_size(spans_df).widest_row
    )

    def rank_candidates(strategy: str, max_rank: int) -> DataFrame:
        page_cells_df = cells_df.join(
            spans_df.filter(F.col("_way") == strategy), group
        ).filter("band BETWEEN _low AND _high")
        candidates_df = lookup_join(
            df, set_size_bound(page_cells_df, max_bytes), on, df.columns
        )
        if strategy == "cluster":
            return ranking.number_rows(candidates_df, order, [group])
        return ranking.top_n_per_group(
            candidates_df, [group], order, max_rank, "row_no"
        )

    strategies = spans_df.filter("_candidates > 0").groupBy("_way").agg(
        F.max(max_rank)
    ).collect() or [("top-k", 1)]
    pages_df = reduce(
        DataFrame.union, (rank_candidates(*strategy) for strategy in strategies)
    )
    pages_df = pages_df.withColumn("row_no", F.col("row_no") + F.col("_skipped"))
    pages_df = pages_df.filter("row_no BETWEEN first_row AND last_row")
    return pages_df.select(group, "row_no", *df.columns), spans_df.select(
        group, "total_rows"
    )


def _compute_bucket_spans(
    cells_df: DataFrame, bounds_df: DataFrame, group: str
) -> DataFrame:
    """Return the range of buckets that overlaps each group's page, with the row counts in and before that range."""
    running_count = F.sum("count").over(Window.partitionBy(group).orderBy("band"))
    buckets_df = cells_df.groupBy(group, "band").agg(F.sum("count").alias("count"))
    buckets_df = buckets_df.withColumn("before", running_count - F.col("count")).join(
        bounds_df, group
    )
    overlaps_page = (F.col("before") + F.col("count") >= F.col("first_row")) & (
        F.col("before") < F.col("last_row")
    )
    return buckets_df.groupBy(group, "first_row", "last_row").agg(
        F.sum("count").alias("total_rows"),
        F.sum(F.when(overlaps_page, F.col("count"))).alias("_candidates"),
        F.min(F.when(overlaps_page, F.col("before"))).alias("_skipped"),
        F.min(F.when(overlaps_page, F.col("band"))).alias("_low"),
        F.max(F.when(overlaps_page, F.col("band"))).alias("_high"),
    )
