"""Tokenize text into words by splitting on the six ASCII whitespace characters."""

from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName
from wattledger.llm.arrays import from_binary, lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Match the seed of Spark's xxhash64 so that a word has the same hash in Python and in Spark SQL.
_SPARK_SEED = 42


def word_count(text: ColumnOrName) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, so expensive per-word work runs once per vocabulary entry.

    The words of text ``i`` are the ``vocabulary`` entries at indices ``codes[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Tokenize each text. Null texts produce no words, and ``lower`` lowercases ASCII letters only."""
        texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
        # Replace empty strings with null, since Arrow would split them into a single empty word.
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(texts, ""), None, texts)
        )
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each vocabulary entry."""
        # Splitting a single buffer creates the bytes objects several times faster than Arrow's conversion.
        space_prefixed = pc.binary_replace_slice(self.vocabulary, 0, 0, " ")
        encoded = from_binary(space_prefixed, np.uint8)[0].tobytes().split()
        return np.fromiter(
            map(xxhash.xxh64_intdigest, encoded, repeat(_SPARK_SEED)),
            np.uint64,
            len(encoded),
        )
