"""Tests for bin packing against a list-based reference, and text-to-sequence round trips."""

import os
import random
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, table
from tests.support import collect_sorted_rows
from wattledger.llm import subwords
from wattledger.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(subwords, "CACHED_WORDS", 300)
    monkeypatch.setattr(subwords, "TABLE_SLOTS", 2000)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    parts = [
        *" \t\n\x0b\x0c\r\x1c\x85\xa0 ́\0'sΣİé1.😀",
        "the",
        "'ll",
        "<|endoftext|>",
        "École",
        "!?",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(2000)
    ]
    texts += [f"a{chr(code)} {chr(code)}B, Word{chr(code)}." for code in range(0x250)]
    encoder = subwords.SubwordEncoder(tokenizer)
    for _ in range(2):
        ids, offsets = encoder.encode_texts(pa.array(texts))
        actual = [row.tolist() for row in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


def test_encoder_allocations_do_not_grow_with_vocabulary():
    rng = random.Random(0)
    encoder = subwords.SubwordEncoder(
        Tokenizer.from_file(subwords.default_tokenizer_path())
    )
    encoder.encode_texts(pa.array([random_text(rng, 100)]))
    baseline_blocks = sys.getallocatedblocks()
    encoder.encode_texts(pa.array([random_text(rng, 50_000)]))
    assert sys.getallocatedblocks() - baseline_blocks < 5_000


def test_packing_lookahead_is_independent_of_batch_size(spark):
    def pack_with_batch_size(batch_size: int) -> list:
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        pieces_df = session.range(0, 300, 1, 1).selectExpr(
            "id", "id * 37 % 100 + 1 AS length"
        )
        return collect_sorted_rows(pack_pieces(pieces_df, capacity=100, lookahead=64))

    assert pack_with_batch_size(7) == pack_with_batch_size(10_000)


@pytest.mark.parametrize("limit", [1, 4, 50])
def test_bitset_placement_matches_list_based_best_fit(limit):
    rng, bins, free_capacities, used_by_bin = (
        random.Random(limit),
        OpenBins(100, limit),
        [],
        Counter(),
    )
    for length in (rng.randint(1, 100) for _ in range(3000)):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length),
            default=100,
        )
        if best_fit < 100:
            free_capacities.remove(best_fit)
        elif len(free_capacities) == limit and length < 100:
            free_capacities.remove(min(free_capacities))
        free_capacities += [best_fit - length] * (best_fit > length)
        bin_id, offset = bins.place(length)
        assert offset == 100 - best_fit == used_by_bin[bin_id]
        used_by_bin[bin_id] += length


def test_packing_preserves_all_tokens_with_low_overhead(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(subwords.default_tokenizer_path())
    texts = [
        random_text(rng, int(rng.lognormvariate(2.5, 1))) for _ in range(2000)
    ] + EDGE_CASE_TEXTS
    rows = list(
        enumerate(
            [*texts, "a " * 255, "a " * 256, "a " * 511, random_text(rng, 20_000)]
        )
    )
    rows += [rows[0], (None, "no id")]
    packed_df = pack_pieces(
        tokenize_and_chunk(documents(spark, rows), capacity=256),
        256,
        open_bins=200,
        shard_tokens=80_000,
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }

    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 256, start, *ids[start : start + 256])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 256)
    ]
    actual = [
        (*row[:3], *sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in packed_df.collect()
    ]
    total_tokens = sum(len(ids) for _, ids in encoded)
    assert Counter(actual) == Counter(expected)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 256
    )
    assert len(sequences) <= 1.02 * total_tokens / 256


def test_packing_handles_invalid_lengths_and_empty_input(spark):
    packed_df = pack_pieces(
        table(spark, "length long", [(None,), (0,), (4,), (4,), (11,)]), capacity=10
    )
    assert collect_sorted_rows(packed_df, "length", "offset") == [
        (None, None),
        (0, None),
        (4, 0),
        (4, 4),
        (11, None),
    ]
    assert assemble_sequences(
        pack_pieces(tokenize_and_chunk(documents(spark, [])))
    ).isEmpty()
