"""A pull is a point-in-time view of the source. A load either replays a recorded pull or reads the live source.

A scan's last page is not known in advance, so pages are read in exponentially growing batches (waves), and a feed is
excluded from later batches once its scan ends. A daily incremental load therefore reads a few pages rather than the
full history, while a scan of n pages needs only about log(n) batches.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.ingest.scan import get_scanned_entries, summarize_pages
from wattledger.operators.sizes import set_size_bound, get_table_size
from wattledger.operators.staging import stage
from wattledger.schemas import PULL_KEY
from wattledger.sources.http import PagedSource
from wattledger.sources.responses import explode_page_offsets


class Pull(Protocol):
    pull_no: int

    def count_attempts(self, loads: DataFrame) -> DataFrame:
        """Return the attempts for count requests, including those for ``loads``."""

    def page_attempts(self, scans: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``scans`` with each ``total`` truncated to its known end, and the page attempts up to that point."""


@dataclass(frozen=True)
class RecordedPull:
    """Replays the recorded attempts of one pull without delays. Only scans with a cutoff are batched."""

    attempts: DataFrame
    pull_no: int
    first_wave_pages: int = 16
    growth: int = 32

    def count_attempts(self, loads: DataFrame) -> DataFrame:
        return self._of_kind("count")

    def page_attempts(self, scans: DataFrame) -> tuple[DataFrame, DataFrame]:
        pages = self._of_kind("page")
        return (
            _truncate_scan_totals(
                scans,
                "cutoff IS NOT NULL",
                lambda _: pages,
                self.first_wave_pages,
                self.growth,
            ),
            pages,
        )

    def _of_kind(self, kind: str) -> DataFrame:
        return self.attempts.filter(
            (F.col("pull_no") == self.pull_no) & (F.col("kind") == kind)
        )


@dataclass(frozen=True)
class LivePull:
    """Calls the feed endpoints. All scans are batched so that a rejected API key is not tried on every page."""

    source: PagedSource
    pull_no: int
    first_wave_pages: int = 2
    growth: int = 4

    def count_attempts(self, loads: DataFrame) -> DataFrame:
        requests = loads.withColumns(
            {"kind": F.lit("count"), "page_offset": F.lit(0), "length": F.lit(1)}
        )
        return stage(self.source.fetch(requests), "count-attempts")

    def page_attempts(self, scans: DataFrame) -> tuple[DataFrame, DataFrame]:
        def build_requests(batch: DataFrame) -> DataFrame:
            return explode_page_offsets(batch).withColumns(
                {"kind": F.lit("page"), "length": F.col("page_size")}
            )

        def fetch_batch(batch: DataFrame) -> DataFrame:
            attempt_dfs.append(
                stage(self.source.fetch(build_requests(batch)), "page-attempts")
            )
            return attempt_dfs[-1]

        attempt_dfs = [self.source.fetch(build_requests(scans)).limit(0)]
        return _truncate_scan_totals(
            scans, "true", fetch_batch, self.first_wave_pages, self.growth
        ), reduce(DataFrame.union, attempt_dfs)


def _truncate_scan_totals(
    scans: DataFrame,
    predicate: str,
    get_attempts: Callable[[DataFrame], DataFrame],
    batch_pages: int,
    growth_factor: int,
) -> DataFrame:
    """Read the scans matching ``predicate`` in batches, truncating each ``total`` to just past its last page offset."""
    offset = F.col("reached")
    total = F.col("total")
    page_size = F.col("page_size").cast("long")
    max_bytes = get_table_size(scans).bytes + 8 * get_table_size(scans).rows
    scans = scans.withColumn(
        "reached", F.when(F.expr(predicate), F.col("start_offset"))
    )
    while not (active_scans := scans.filter(offset < total)).isEmpty():
        batch_end = offset + F.least(page_size * batch_pages, total - offset)
        batch = set_size_bound(
            active_scans.withColumns({"start_offset": offset, "total": batch_end}),
            max_bytes,
        )
        batch_stats = (
            summarize_pages(get_scanned_entries(batch, get_attempts(batch)))
            .groupBy(*PULL_KEY)
            .agg(
                F.count_if("goes_on").alias("passed"),
                F.min(F.when(~F.col("goes_on"), F.col("page_offset"))).alias("stop"),
            )
        )
        has_ended = offset + page_size * F.coalesce("passed", F.lit(0)) < batch_end
        new_total = F.when(
            has_ended & (offset < total), F.coalesce(F.col("stop") + 1, batch_end)
        ).otherwise(total)
        updated_scans = scans.join(batch_stats, list(PULL_KEY), "left").withColumns(
            {"total": new_total, "reached": batch_end}
        )
        scans = stage(updated_scans.drop("passed", "stop"), "scans")
        batch_pages *= growth_factor
    return set_size_bound(scans.drop("reached"), max_bytes)
