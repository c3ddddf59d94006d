"""Subword tokenization using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wattledger.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    expand_spans,
    to_binary,
)
from wattledger.llm.words import Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Slot counts and row widths of the whole-word and word-part caches. Together they use 43 MB with 16-bit ids.
CACHED_WORDS, _WORD_WIDTH = 450_000, 16
TABLE_SLOTS, _PART_WIDTH = 2**20, 8
_TEXTS_PER_CALL = 256

# Pre-tokenizer config of word-level vocabularies, which makes each run of letters a separate pre-token.
_WORD_SPLITTING = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD = f"^[{_LATIN_LETTERS}]+$"
_FINAL_LETTER = f"[{_LATIN_LETTERS}]$"
_CLOSING_MARKS = '.,;:!?)"#$%&*'

# Flattened token ids and per-text offsets into them.
EncodedBatch = tuple[np.ndarray, np.ndarray]


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> "SubwordEncoder":
    """Load an encoder, cached per process. The vocabulary file must exist at ``path`` on every node."""
    # Spark already runs one task per core, so tokenizer parallelism is unnecessary.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return SubwordEncoder(Tokenizer.from_file(path))


class SubwordEncoder:
    """Caching encoder that returns exactly the tokenizer's ids, without added special tokens, as flat ids and offsets.

    If the tokenizer drops whitespace, a text can be encoded word by word. Most words recur, so caching their ids
    avoids most of the work. Each word is looked up in the whole-word cache and, on a miss, in the word-part cache with
    its trailing punctuation split off. Uncached words containing only Latin-1 letters bypass the tokenizer's general
    preprocessing and are passed directly to its model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._tokenizer = tokenizer
        self._words = _TokenIdCache(CACHED_WORDS, _WORD_WIDTH, self.vocabulary_size)
        self._parts = _TokenIdCache(TABLE_SLOTS, _PART_WIDTH, self.vocabulary_size)
        text_ids, first_word_ids, second_word_ids = self._encode(
            [" one\ttwo \n", "one", "two"]
        )
        self._drops_white_space = text_ids == first_word_ids + second_word_ids
        self._letters = _get_normalized_letters(tokenizer)

    def encode_texts(self, texts: pa.Array) -> EncodedBatch:
        if self._drops_white_space:
            return self.encode_words(Words.of(texts))
        return _to_ragged_array(
            map(self._encode, _iter_text_batches(texts.fill_null("")))
        )

    def encode_words(self, words: Words) -> EncodedBatch:
        """Encode each text by concatenating the token ids of its words."""
        return self._words.encode(words, self._encode_vocabulary)

    def _encode_vocabulary(self, vocabulary: pa.Array) -> EncodedBatch:
        if self._letters:
            return self._parts.encode(
                _split_trailing_punctuation(vocabulary), self._encode_new
            )
        return _to_ragged_array(map(self._encode, _iter_text_batches(vocabulary)))

    def _encode_new(self, words: pa.Array) -> EncodedBatch:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        # Sort letter-only words first and group the ASCII ones, because str.translate is much faster on ASCII.
        order = np.lexsort(
            (pc.string_is_ascii(words).to_numpy(zero_copy_only=False), ~is_plain)
        )
        plain_batches, other_batches = (
            _iter_text_batches(words.take(idx))
            for idx in np.split(order, [is_plain.sum()])
        )
        ids, offsets = _to_ragged_array(
            chain(
                map(self._encode_plain, plain_batches), map(self._encode, other_batches)
            )
        )
        return from_binary(
            to_binary(ids, offsets).take(np.argsort(order, kind="stable")), np.uint32
        )

    def _encode_plain(self, words: list[str]) -> list[list[int]]:
        normalized_words = " ".join(words).translate(self._letters).split(" ")
        return [
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, normalized_words)
        ]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _TokenIdCache:
    """Direct-mapped cache of token ids, keyed by 64-bit word hash, with vectorized batch lookups.

    The size is fixed because the cache stays in worker memory between tasks. Each row holds a word's token count
    followed by its token ids.
    """

    def __init__(self, slots: int, width: int, vocabulary_size: int) -> None:
        self._width = width
        self._hashes = np.zeros(slots, np.uint64)
        self._rows = np.zeros((slots, width), np.min_scalar_type(vocabulary_size))

    def encode(
        self, words: Words, encode_misses: Callable[[pa.Array], EncodedBatch]
    ) -> EncodedBatch:
        slots = (words.hashes % np.uint64(len(self._hashes))).astype(np.intp)
        rows = self._rows.take(slots, axis=0)
        miss_idx = np.flatnonzero(self._hashes.take(slots) != words.hashes)
        new_ids, offsets = encode_misses(words.vocabulary.take(miss_idx))
        self._enter(words.hashes[miss_idx], slots[miss_idx], new_ids, offsets)

        starts = np.arange(1, rows.size, self._width)
        lengths = rows[:, 0].astype(np.intp)
        starts[miss_idx], lengths[miss_idx] = rows.size + offsets[:-1], np.diff(offsets)
        encoded_vocab = to_binary(
            np.append(rows, new_ids).take(expand_spans(starts, lengths)),
            lengths_to_offsets(lengths),
        )
        ids, word_offsets = from_binary(encoded_vocab.take(words.codes), np.uint32)
        return ids, word_offsets[words.offsets]

    def _enter(
        self,
        hashes: np.ndarray,
        slots: np.ndarray,
        ids: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Insert the new words whose ids fit in a row. If several map to the same slot, keep the first."""
        lengths = np.diff(offsets)
        cacheable_idx = np.flatnonzero(lengths < self._width)
        slots, first_idx = np.unique(slots[cacheable_idx], return_index=True)
        insert_idx = cacheable_idx[first_idx]
        rows = np.lib.stride_tricks.sliding_window_view(
            np.pad(ids, (1, self._width)), self._width
        )[offsets[insert_idx]]
        rows[:, 0] = lengths[insert_idx]
        self._hashes[slots], self._rows[slots] = hashes[insert_idx], rows


def _split_trailing_punctuation(vocabulary: pa.Array) -> Words:
    """Split trailing punctuation from each word where the tokenizer would, to reduce cache misses."""
    stems = pc.ascii_rtrim(vocabulary, _CLOSING_MARKS)
    stem_lengths = pc.binary_length(stems).to_numpy()
    word_lengths = pc.binary_length(vocabulary).to_numpy()
    vocab_bytes, offsets = from_binary(vocabulary, np.uint8)
    punct_starts = offsets[:-1] + stem_lengths
    is_split = stem_lengths < word_lengths
    ends_with_letter = pc.match_substring_regex(stems.filter(is_split), _FINAL_LETTER)
    is_split[np.flatnonzero(is_split)] = ends_with_letter.to_numpy(zero_copy_only=False)
    punct_lengths = (word_lengths - stem_lengths)[is_split]
    punctuation = to_binary(
        vocab_bytes[expand_spans(punct_starts[is_split], punct_lengths)],
        lengths_to_offsets(punct_lengths),
    )
    parts = pa.concat_arrays(
        [pc.if_else(is_split, stems, vocabulary), punctuation.cast(stems.type)]
    ).dictionary_encode()
    stem_codes, punct_codes = np.split(parts.indices.to_numpy(), [len(stems)])
    codes = np.insert(stem_codes, np.flatnonzero(is_split) + 1, punct_codes)
    return Words(parts.dictionary, codes, lengths_to_offsets(1 + is_split))


def _get_normalized_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin-1 letter to its normalized, pre-tokenized form.

    Returns an empty dict unless the tokenizer is known to keep runs of these letters intact.
    """
    steps = (
        json.loads(tokenizer.pre_tokenizer.__getstate__()).get("pretokenizers")
        if tokenizer.pre_tokenizer
        else None
    )
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        steps != _WORD_SPLITTING
        or not tokenizer.normalizer
        or not all(token.endswith(">") for token in added_tokens)
    ):
        return {}
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    normalize = tokenizer.normalizer.normalize_str
    return {
        ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LATIN_LETTERS
    }


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        yield texts.slice(start, _TEXTS_PER_CALL).to_numpy(
            zero_copy_only=False
        ).tolist()


def _to_ragged_array(encoded_batches: Iterable[list[list[int]]]) -> EncodedBatch:
    ids, lengths = [np.empty(0, np.uint32)], []
    for batch in encoded_batches:
        ids.append(np.fromiter(chain.from_iterable(batch), np.uint32))
        lengths.extend(map(len, batch))
    return np.concatenate(ids), lengths_to_offsets(lengths)
