"""Round-trip tests for WARC archives. The pages and record corruption are synthetic."""

import base64
import hashlib
import io
import random
import struct
import tracemalloc
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pytest
import zstandard

from tests.llm.support import EDGE_CASE_TEXTS, random_text, table
from tests.support import collect_sorted_rows
from wattledger.llm import warc_format
from wattledger.llm.warc import read_archives, write_archives

NOON = datetime(2031, 5, 6, 12, tzinfo=timezone.utc)
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:made-up:1>",
    "WARC-Date": "2031-05-06T12:00:00Z",
}
RECORD = warc_format.format_record(HEADERS, b"some content")


def pages(spark, rows):
    return table(spark, "page_id long, url string, html string", rows)


def compress_record(record: bytes) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(record)


def read_record_errors(archive: bytes) -> list[str | None]:
    return [record.error for _, record in warc_format.read_records(io.BytesIO(archive))]


def test_round_trip_preserves_and_deduplicates_payloads(spark, tmp_path):
    rng = random.Random(0)
    texts = (
        [f"<p>{random_text(rng, 80)}</p>" for _ in range(600)]
        + ["copy"] * 300
        + EDGE_CASE_TEXTS
    )
    texts += ["\r\n\r\nWARC/1.1\r\n", random_text(rng, 600_000), "\0" * 300_000]
    rows = [
        (n, f"https://example.invalid/{n}", text)
        for n, text in enumerate(rng.sample(texts, len(texts)))
    ]
    write_archives(pages(spark, rows), f"{tmp_path}/out", NOON)
    records = read_archives(spark, f"{tmp_path}/out").collect()

    records_by_id = {record.record_id: record for record in records}
    last_page_id_by_payload = {
        (html or "").encode(): page_id for page_id, _, html in rows
    }
    assert len(records_by_id) == len(rows) and not any(
        record.error for record in records
    )
    for record in records:
        page_id, url, html = rows[int(record.headers["warc-page-id"])]
        payload = (html or "").encode()
        response_record = records_by_id[
            record.headers.get("warc-refers-to", record.record_id)
        ]
        assert (
            response_record.payload,
            int(response_record.headers["warc-page-id"]),
        ) == (payload, last_page_id_by_payload[payload])
        assert record.record_type == (
            "response" if page_id == last_page_id_by_payload[payload] else "revisit"
        )
        assert (record.url, record.payload_bytes) == (url, len(payload))
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()

    streamed_df = read_archives(
        spark, f"{tmp_path}/out", opener=lambda uri: open(urlsplit(uri).path, "rb")
    )
    assert collect_sorted_rows(streamed_df, "record_id") == sorted(
        (record_id,) for record_id in records_by_id
    )

    archive = sorted(tmp_path.glob("out/*.warc.zst"))[0].read_bytes()
    magic, size = struct.unpack_from("<II", archive)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(archive[8 : 8 + size]))
    )
    assert magic == 0x184D2A5D
    assert (
        decompressor.stream_reader(archive, read_across_frames=True)
        .read()
        .startswith(b"WARC/1.1\r\n")
    )


def test_handles_edge_case_ids_urls_and_small_payloads(spark, tmp_path):
    rows = [
        (5, None, "long enough"),
        (5, None, "long enough"),
        (None, "é\r\nWARC-Type: x", "long enough"),
    ]
    write_archives(
        pages(spark, [*rows, (1, "", "a"), (2, "", "a")]),
        f"{tmp_path}/out",
        NOON,
        min_revisit_bytes=2,
    )
    assert collect_sorted_rows(
        read_archives(spark, f"{tmp_path}/out"), "record_type", "url", "error"
    ) == [
        *[("response", "about:blank", None)] * 4,
        ("revisit", "%C3%A9%0D%0AWARC-Type:%20x", None),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(pages(spark, []), f"{tmp_path}/out", NOON)
    assert read_archives(spark, f"{tmp_path}/out").isEmpty()


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.1", b"WARC/9.9", "not a WARC record"),
        (b"WARC-Type: ", b"WARC-Type ", "malformed header line"),
        (b"2031-05-06T", b"yesterday", "missing or malformed warc-date"),
        (b"WARC-Record-ID", b"WARC-Other", "missing or malformed warc-record-id"),
        (b"Length: 12", b"Length: -12", "missing or malformed content-length"),
        (b"Length: 12", b"Length: 11", "block length differs from content-length"),
        (b"some content", b"some contest", "block differs from its digest"),
        (
            b"WARC-Date",
            b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nWARC-Date",
            "payload differs from its digest",
        ),
        (b"WARC-Type: ", b"warc-type:\r\n\t", None),
    ],
)
def test_reader_reports_malformed_record_and_continues(old, new, error):
    assert read_record_errors(
        compress_record(RECORD.replace(old, new)) + compress_record(RECORD)
    ) == [error, None]


def test_validates_http_content_length():
    block = b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\nshort"
    record = warc_format.parse_record(
        warc_format.format_record(HEADERS | {"Content-Type": "application/http"}, block)
    )
    assert (record.payload, record.error) == (
        b"short",
        "payload length differs from its HTTP content-length",
    )


def test_corrupt_frames_report_errors_without_raising():
    frame = compress_record(RECORD)
    rng = random.Random(1)
    assert read_record_errors(frame + frame[:-9]) == [
        None,
        "archive ends within a frame",
    ]
    assert read_record_errors(frame + b"junk" + frame) == [
        None,
        "not a Zstandard frame",
        None,
    ]
    assert [
        bool(error)
        for error in read_record_errors(frame[:-1] + bytes([frame[-1] ^ 1]) + frame)
    ] == [True, False]
    for position in range(len(frame)):
        assert read_record_errors(
            frame[:position] + rng.randbytes(3) + frame[position + 1 :]
        )[0]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 65_536])
def test_corrupt_frame_does_not_affect_adjacent_frames(monkeypatch, chunk_bytes):
    monkeypatch.setattr(warc_format, "_CHUNK_BYTES", chunk_bytes)
    before, target, after = (
        compress_record(warc_format.format_record(HEADERS, block))
        for block in (b"a", b"b", b"c")
    )
    for position in range(len(target)):
        for corrupted in (
            target[:position],
            target[:position]
            + bytes([target[position] ^ 0xFF])
            + target[position + 1 :],
        ):
            records = warc_format.read_records(io.BytesIO(before + corrupted + after))
            valid_records = [
                (offset, record.payload)
                for offset, record in records
                if not record.error
            ]
            assert valid_records == [(0, b"a"), (len(before + corrupted), b"c")]


def test_decompression_is_bounded_by_declared_length(monkeypatch):
    monkeypatch.setattr(warc_format, "UNDECLARED_BYTES", 1000)
    zeros = bytes(50_000_000)
    decompression_bomb = compress_record(zeros)
    long_record = compress_record(warc_format.format_record(HEADERS, bytes(200_000)))
    dictionary = (
        warc_format.pack_skippable_header(
            warc_format.DICTIONARY_MAGIC, len(decompression_bomb)
        )
        + decompression_bomb
    )
    archive = compress_record(RECORD + zeros) + decompression_bomb + long_record

    tracemalloc.start()
    errors = read_record_errors(archive), read_record_errors(dictionary)[0]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert errors[0] == [
        "block length differs from content-length",
        "not a WARC record",
        None,
    ]
    assert errors[1] == "dictionary is too large" and peak_bytes < 5_000_000


def test_uncompressed_dictionary_is_loaded_and_required():
    rng = random.Random(2)
    dictionary = zstandard.train_dictionary(
        2048, [RECORD + random_text(rng, 20).encode() for _ in range(200)]
    )
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dictionary_bytes = dictionary.as_bytes()
    header = warc_format.pack_skippable_header(
        warc_format.DICTIONARY_MAGIC, len(dictionary_bytes)
    )
    assert read_record_errors(header + dictionary_bytes + frame) == [None]
    assert "ictionary" in read_record_errors(frame)[0]
