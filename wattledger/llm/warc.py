"""Read and write Zstandard-compressed web archives (WARC) on any file system that Spark supports."""

import io
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger import files
from wattledger.llm import warc_format
from wattledger.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    rebatch_by_bytes,
)
from wattledger.operators.joins import lookup_join
from wattledger.operators.staging import stage

SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_ID_FIELD = "WARC-Refers-To-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_BYTES = 32 * 1024

# Spark's text writer appends a newline to each row. This header wraps it in a skippable frame so readers ignore it.
_ROW_END_MARKER = warc_format.pack_skippable_header(warc_format.SKIPPABLE_MAGIC, 1)
_HEADER_BYTES = 512


def read_archives(
    spark: SparkSession, path: str, opener: Callable[[str], BinaryIO] | None = None
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into a DataFrame with one row per record.

    The columns are ``archive``, ``offset``, ``headers`` (keyed by lowercase name), ``payload``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1), ``error``, ``record_type``, ``record_id`` and ``url``. Corrupt data never fails
    the job: it produces a row with ``error`` set, and subsequent records are still read. An empty file or directory
    produces no rows.

    By default, Spark loads each compressed file into memory in full. For archives too large for that, pass an
    ``opener`` that opens a file URI as a stream on the executors.
    """

    def iter_records(batches: Batches) -> Iterator[tuple[str, int, warc_format.Record]]:
        for batch in batches:
            for index, archive in enumerate(batch["path"].to_pylist()):
                with (
                    opener(archive)
                    if opener
                    else io.BytesIO(batch["content"][index].as_py())
                ) as stream:
                    yield from (
                        (archive, offset, record)
                        for offset, record in warc_format.read_records(stream)
                    )

    archives_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    schema = """archive string, offset long, headers map<string, string>, payload binary, payload_bytes long,
                payload_digest string, error string"""
    archives_df = (
        archives_df.select("path") if opener else archives_df.select("path", "content")
    )
    records_df = map_batches(
        archives_df, lambda batches: _batch_records(iter_records(batches)), schema
    )
    header_by_column = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return records_df.withColumns(
        {
            column: F.col("headers")[header]
            for column, header in header_by_column.items()
        }
    )


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory, one archive per partition.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest page_id is written
    as a response record and the rest as revisit records that refer to it. Rows tied for the highest ID are all
    responses. Null html becomes an empty payload, a null page_id sorts lowest, and a null url becomes ``about:blank``.

    Output goes through Spark's file writer, so failed or retried tasks leave no partial or duplicate archives.
    """
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress_partition(batches: Batches) -> Iterator[Columns]:
        record_batches = (
            [_format_page_record(date, **page) for page in batch.to_pylist()]
            for batch in rebatch_by_bytes(batches, "payload")
        )
        return (
            [[chunk + _ROW_END_MARKER]]
            for chunk in _iter_archive_chunks(record_batches)
        )

    chunks_df = map_batches(
        _deduplicate_payloads(pages_df, min_revisit_bytes),
        compress_partition,
        "content binary",
    )
    chunks_df.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 0
    ).text(output_dir, "none", "\n")
    for name in files.glob_paths(pages_df.sparkSession, output_dir, "part-*.txt"):
        files.rename(
            pages_df.sparkSession,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}{SUFFIX}",
        )


def _deduplicate_payloads(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return every page with its ``payload`` and, for duplicates, the page_id and url of the ``original`` page."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages_df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("key"),
    )
    payload_groups = hashed_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "key"
    )
    originals_df = payload_groups.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    joined_df = lookup_join(
        hashed_df,
        stage(originals_df.filter("copies > 1"), "originals"),
        ["key"],
        ["page_id"],
        "left",
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return joined_df.select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("original")).alias("original"),
    )


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = warc_format.digest(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        PAGE_ID_FIELD: page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return warc_format.format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(digest, **original),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_ID_FIELD: original["page_id"],
    }
    return warc_format.format_record(headers | revisit_headers, http_headers)


def _make_record_id(digest: str, page_id: int | None, url: str | None) -> str:
    """Build a deterministic record ID, so a revisit record can refer to a response in another task's archive."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _iter_archive_chunks(record_batches: Iterator[list[bytes]]) -> Iterator[bytes]:
    """Yield an archive's bytes: an optional dictionary trained on the first batch, then one frame per record."""
    if (first_batch := next(record_batches, None)) is None:
        return
    if (dictionary := _train_dictionary(first_batch)) is not None:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        yield warc_format.pack_skippable_header(
            warc_format.DICTIONARY_MAGIC, len(compressed_dict)
        ) + compressed_dict
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for records in chain([first_batch], record_batches):
        yield b"".join(map(compressor.compress, records))


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        # Too few records to train on. The dictionary is optional, so continue without one.
        return None


def _batch_records(
    records: Iterable[tuple[str, int, warc_format.Record]],
) -> Iterator[Columns]:
    rows, batch_bytes = [], 0
    for archive, offset, record in records:
        rows.append((archive, offset, *record))
        batch_bytes += len(record.payload or b"") + _HEADER_BYTES
        if batch_bytes >= SLICE_BYTES:
            yield list(zip(*rows))
            rows, batch_bytes = [], 0
    if rows:
        yield list(zip(*rows))
