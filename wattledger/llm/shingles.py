"""Word shingling and exact Jaccard comparison within a block of documents."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import hash_pairs, lengths_to_offsets, expand_spans
from wattledger.llm.links import merge_labels
from wattledger.llm.words import Words


def compute_shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, with per-text offsets.

    ASCII letters are lowercased first. A text with fewer than ``shingle_size`` words yields one shingle containing all
    of them, and a text with no words yields none.
    """
    words = Words.of(texts, lower=True)
    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, shingle_size))
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[expand_spans(padded_offsets[:-1], lengths)] = words.hashes[words.codes]
    ngram_hashes = word_hashes
    for shift in range(1, shingle_size):
        ngram_hashes = hash_pairs(ngram_hashes[:-1], word_hashes[shift:])

    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = ngram_hashes[expand_spans(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def link_similar_sets(
    shingles: np.ndarray, offsets: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the component ``labels`` of every pair of sets with Jaccard similarity of at least ``threshold``.

    A pair is skipped only if it is already connected, or if too few of either set's shingles occur in any other set.
    Sets are processed by descending mean document frequency of their shingles, so a cluster of near duplicates is
    connected within a few iterations.
    """
    sizes = np.diff(offsets)
    _, codes, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    order = np.argsort(-np.add.reduceat(doc_freqs[codes], offsets[:-1]) / sizes)
    is_shared = doc_freqs[codes] > 1
    codes = codes[is_shared]
    offsets = lengths_to_offsets(is_shared)[offsets]
    shared_counts = np.diff(offsets)

    def meets_threshold(
        overlaps: np.ndarray, set_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        return threshold.denominator * overlaps >= threshold.numerator * (
            sizes[set_idx] + sizes[candidates] - overlaps
        )

    last_seen_in = np.full(len(doc_freqs), -1)
    for next_pos, set_idx in enumerate(order[:-1], 1):
        candidates = order[next_pos:][labels[order[next_pos:]] != labels[set_idx]]
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_counts[set_idx], shared_counts[candidates]),
                set_idx,
                candidates,
            )
        ]
        if len(candidates):
            last_seen_in[codes[offsets[set_idx] : offsets[set_idx + 1]]] = set_idx
            hits = (
                last_seen_in[
                    codes[expand_spans(offsets[candidates], shared_counts[candidates])]
                ]
                == set_idx
            )
            matches = candidates[
                meets_threshold(
                    np.add.reduceat(
                        hits,
                        lengths_to_offsets(shared_counts[candidates])[:-1],
                        dtype=int,
                    ),
                    set_idx,
                    candidates,
                )
            ]
            labels = merge_labels(labels, np.full(len(matches), set_idx), matches)
    return labels
