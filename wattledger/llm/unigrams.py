"""Word unigram model with add-one (Laplace) smoothing, used as the baseline for language model scores."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import sum_rows
from wattledger.llm.tasks import Batches, Columns, map_batches, rebatch_by_bytes
from wattledger.llm.words import Words
from wattledger.operators.sizes import get_table_size
from wattledger.operators.staging import stage

FREQUENT_WORDS = 2**18
# Schema of the columns returned by ``FrequentWords.look_up`` and consumed by ``UnigramModel.finish``.
PARTIAL_SCHEMA = (
    "n_words long, frequent long, frequent_logs double, rare_words array<long>"
)


@dataclass(frozen=True)
class FrequentWords:
    """Lookup table of the most frequent words: sorted hashes and the corresponding ``log10(count + 1)`` values."""

    hashes: np.ndarray
    logs: np.ndarray

    def look_up(self, words: Words) -> Columns:
        """Return each text's word count, frequent-word count, sum of frequent-word log counts and rare-word hashes."""
        hashes = words.hashes.view(np.int64)
        log_counts = np.zeros(len(hashes))
        if len(self.hashes):
            order = np.argsort(hashes)
            indices = np.searchsorted(self.hashes, hashes[order]).clip(
                max=len(self.hashes) - 1
            )
            log_counts[order] = np.where(
                self.hashes[indices] == hashes[order], self.logs[indices], 0
            )
        log_counts = log_counts.take(words.codes)
        lengths = np.diff(words.offsets)
        rare_indices = np.flatnonzero(log_counts == 0)
        rare_offsets = np.searchsorted(rare_indices, words.offsets)
        rare_hashes = pa.LargeListArray.from_arrays(
            rare_offsets, hashes[words.codes[rare_indices]]
        )
        return (
            lengths,
            lengths - np.diff(rare_offsets),
            sum_rows(log_counts, words.offsets),
            rare_hashes,
        )


@dataclass(frozen=True)
class UnigramModel:
    """Exact word counts over ``texts`` training texts, keyed by word hash. Each end of text also counts as a token.

    Scoring has two steps. Frequent words are looked up inside tasks, since they are few enough to broadcast and would
    be hot keys in a join. The remaining vocabulary is unbounded and is resolved with a join.
    """

    counts: DataFrame
    texts: int
    tokens: int

    @classmethod
    def count(cls, documents_df: DataFrame) -> "UnigramModel":
        def count_words(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                tokenized = (
                    Words.of(chunk["text"], lower=True)
                    for chunk in rebatch_by_bytes([batch], "text")
                )
                tables = [
                    pa.table(
                        {"word": words.vocabulary, "count": np.bincount(words.codes)}
                    )
                    for words in tokenized
                ]
                totals = (
                    pa.concat_tables(tables)
                    .group_by("word", use_threads=False)
                    .aggregate([("count", "sum")])
                )
                yield from (chunk.columns for chunk in totals.to_batches())

        partial_df = map_batches(
            documents_df.select("text"), count_words, "word string, count long"
        )
        counts_df = stage(
            partial_df.groupBy(F.xxhash64("word").alias("word")).agg(
                F.sum("count").alias("count")
            ),
            "words",
        )
        n_texts = documents_df.count()
        return cls(
            counts_df,
            n_texts,
            (counts_df.agg(F.sum("count")).first()[0] or 0) + n_texts,
        )

    def frequent_words(self) -> FrequentWords:
        """Return the most frequent words, using the lowest count threshold that selects at most ``FREQUENT_WORDS``."""
        # Safe to collect: distinct counts sum to at most the token count, so there are fewer than sqrt(2 * tokens).
        histogram = (
            self.counts.groupBy("count").agg(F.count("*").alias("words")).toArrow()
        )
        histogram = histogram.sort_by([("count", "descending")])
        excluded_counts = histogram["count"].to_numpy()[
            np.cumsum(histogram["words"].to_numpy()) > FREQUENT_WORDS
        ]
        top_words = (
            self.counts.filter(F.col("count") > int(excluded_counts.max(initial=0)))
            .toArrow()
            .sort_by("word")
        )
        return FrequentWords(
            top_words["word"].to_numpy(), np.log10(top_words["count"].to_numpy() + 1)
        )

    def finish(self, partial_df: DataFrame, key: str) -> DataFrame:
        """Complete the partial scores from ``FrequentWords.look_up`` by joining in the rare-word counts.

        Returns ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each ``key``, which must be unique.
        """
        rare_df = partial_df.select(key, F.explode("rare_words").alias("word")).join(
            self.counts, "word"
        )
        rare_totals_df = rare_df.groupBy(key).agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("logs"),
        )
        joined_df = (
            partial_df.select(key, "n_words", "frequent_logs", "frequent")
            .join(rare_totals_df, key, "left")
            .fillna(0)
        )

        vocab_size = get_table_size(self.counts).rows + bool(self.texts)
        n_tokens = F.col("n_words") + 1
        log_count_sum = (
            F.col("frequent_logs") + F.col("logs") + math.log10(self.texts + 1)
        )
        return joined_df.select(
            key,
            n_tokens.alias("n_tokens"),
            (F.col("frequent") + F.col("known") + int(bool(self.texts))).alias(
                "n_known"
            ),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            (log_count_sum - n_tokens * math.log10(self.tokens + vocab_size + 1)).alias(
                "base_score"
            ),
        )
