"""Extract the main text of web pages by comparing pages from the same host."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm import dom
from wattledger.llm.tasks import Batches, Columns, map_batches, rebatch_by_bytes
from wattledger.llm.wrappers import Wrapper
from wattledger.operators.joins import lookup_join
from wattledger.operators.staging import stage

COHORT_PAGES = 100
COHORT_CHARS = 8_000_000

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame, separator: str = " ", cohort_pages: int = COHORT_PAGES
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, with blocks joined in page order by ``separator``.

    Each host's pages are hashed into cohorts of about ``cohort_pages`` to avoid skew from very large hosts. Wrapper
    induction then runs on all pages of each cohort: nodes with constant text are the template, and the slot that
    varies most is the content. Elements marked up as boilerplate, such as ``nav`` or a ``comments`` class, are
    removed first because their text can vary too. This also handles hosts with only one page.

    Null or empty HTML gives empty text, and malformed markup is parsed on a best-effort basis. Pages whose URL is null
    or has no host are grouped as one host. Every input row produces one output row, including duplicates.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
    with_host = pages.select(
        F.col("page_id").cast("long"), "url", "html", host.alias("host")
    )
    large_hosts = (
        with_host.groupBy("host")
        .agg(F.ceil(F.count("*") / cohort_pages).alias("cohorts"))
        .filter("cohorts > 1")
    )
    with_cohort_count = lookup_join(
        with_host, stage(large_hosts, "hosts"), ["host"], ["page_id", "url"], "left"
    )
    cohort_key = F.xxhash64(
        "host", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("cohorts", F.lit(1)))
    )
    repartitioned = with_cohort_count.select(
        cohort_key.alias("cohort"), "page_id", "url", "html"
    ).repartition("cohort")

    def extract_partition(batches: Batches) -> Iterator[Columns]:
        for cohort in _iter_cohorts(batches, most_pages=2 * cohort_pages):
            trees = [dom.parse_html(page["html"] or "") for page in cohort]
            wrapper = Wrapper(trees)
            texts = [separator.join(wrapper.extract(tree)) for tree in trees]
            yield [page["page_id"] for page in cohort], [
                page["url"] for page in cohort
            ], texts

    sorted_pages = repartitioned.sortWithinPartitions(
        "cohort", "page_id", "url", "html"
    )
    return map_batches(
        sorted_pages, extract_partition, "page_id long, url string, text string"
    )


def _iter_cohorts(batches: Batches, most_pages: int) -> Iterator[list[dict]]:
    """Yield the rows of each cohort. Oversized cohorts, e.g. due to duplicate rows, are split into chunks."""
    buffer, buffered_chars = [], 0
    for batch in rebatch_by_bytes(batches, "html"):
        for page in batch.to_pylist():
            is_full = len(buffer) == most_pages or buffered_chars > COHORT_CHARS
            if buffer and (is_full or page["cohort"] != buffer[0]["cohort"]):
                yield buffer
                buffer, buffered_chars = [], 0
            buffer.append(page)
            buffered_chars += len(page["html"] or "")
    if buffer:
        yield buffer
