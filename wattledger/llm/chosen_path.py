"""Chosen-path trees over MinHash signatures.

The method is from Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018). Each node
samples 1 / threshold signature positions on average and routes each document to one child per position, keyed by its
MinHash token there. Two documents at the threshold thus share one child on average, and less similar ones fewer.
"""

import math
from dataclasses import dataclass

import numpy as np

from wattledger.llm.arrays import (
    hash_pairs,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from wattledger.llm.links import merge_labels

TOKEN_DTYPE = np.uint16


@dataclass(frozen=True)
class ChosenPath:
    """Approximate set similarity join over a forest of chosen-path trees.

    Uses enough trees for a pair at ``threshold`` to share a node at ``recall_depth`` with probability ``recall``.
    """

    threshold: float
    recall: float = 0.999
    recall_depth: int = 8
    tokens: int = 128
    leaf_size: int = 24
    seed: int = 0

    @property
    def trees(self) -> int:
        min_branches, p_extra = divmod(1 / self.threshold, 1)
        p_collision = 1.0
        for _ in range(self.recall_depth):
            p_miss = 1 - self.threshold * p_collision
            p_collision = 1 - p_miss**min_branches * (1 - p_extra + p_extra * p_miss)
        return (
            1
            if p_collision == 1
            else math.ceil(math.log1p(-self.recall) / math.log1p(-p_collision))
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each shingle set's MinHash signature over ``tokens`` permutations. Empty sets get all zeros."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        non_empty = np.diff(offsets) > 0
        multipliers = (
            hash_pairs(np.arange(1, self.tokens + 1), self.seed).astype(np.uint32) | 1
        )
        min_hashes = np.zeros((self.tokens, len(non_empty)), np.uint32)
        starts = offsets[:-1][non_empty]
        permuted = np.empty_like(values)
        for row, multiplier in zip(min_hashes, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return min_hashes.T.astype(TOKEN_DTYPE, order="C")

    def resemble(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Flag signature pairs whose match count is at most four standard deviations below the threshold's mean."""
        expected = self.tokens * self.threshold
        return (left == right).sum(axis=1) >= expected - 4 * math.sqrt(
            expected * (1 - self.threshold)
        )

    def roots(self, n_documents: int) -> tuple[np.ndarray, np.ndarray]:
        """Assign every document to the root of every tree. Returns memberships as parallel node and document arrays."""
        roots = hash_pairs(np.arange(1, self.trees + 1), ~self.seed)
        return np.tile(roots, n_documents), np.repeat(
            np.arange(n_documents), len(roots)
        )

    def descend(
        self,
        signatures: np.ndarray,
        nodes: np.ndarray,
        documents: np.ndarray,
        is_linked: np.ndarray,
        levels: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route memberships down by ``levels``. Returns the nodes reached and each one's source membership index.

        Members flagged by ``is_linked`` are already connected to each other. They follow only a node's first position;
        otherwise a large group of near-duplicates would fan out at every level.
        """
        source_indices = np.arange(len(nodes))
        for _ in range(levels):
            n_positions = (
                1 / self.threshold + hash_pairs(nodes, 0) / 2.0**64
            ).astype(np.int64)
            offsets = lengths_to_offsets(
                np.where(is_linked[source_indices], 1, n_positions)
            )
            parents = offsets_to_row_indices(offsets)
            branch_keys = hash_pairs(
                nodes[parents], np.arange(len(parents)) - offsets[parents] + 1
            )
            source_indices = source_indices[parents]
            nodes = hash_pairs(
                branch_keys,
                signatures[
                    documents[source_indices], branch_keys % np.uint64(self.tokens)
                ],
            )
        return nodes, source_indices

    def join(
        self, signatures: np.ndarray, nodes: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """Traverse complete nodes down to their leaves and label documents by connected component of similar pairs.

        Every member is compared with its node's random pivot. Small nodes compare all pairs, and larger nodes are
        split unless all their members are already connected.
        """
        labels = np.arange(len(signatures))
        while len(nodes):
            order = np.lexsort((hash_pairs(nodes, documents), nodes))
            nodes, documents = nodes[order], documents[order]
            offsets = run_offsets(nodes)
            node_indices = offsets_to_row_indices(offsets)
            pivots = documents[offsets[node_indices]]
            labels = self._link(signatures, labels, documents, pivots)
            is_linked = labels[documents] == labels[pivots]

            is_active = ~np.logical_and.reduceat(is_linked, offsets[:-1])[node_indices]
            is_leaf = np.diff(offsets)[node_indices] <= self.leaf_size
            indices = np.flatnonzero(is_active & is_leaf)
            for gap in range(1, self.leaf_size):
                indices = indices[indices + gap < offsets[node_indices[indices] + 1]]
                labels = self._link(
                    signatures, labels, documents[indices], documents[indices + gap]
                )

            nodes, documents, is_linked = (
                column[is_active & ~is_leaf] for column in (nodes, documents, is_linked)
            )
            nodes, source_indices = self.descend(
                signatures, nodes, documents, is_linked, 1
            )
            documents = documents[source_indices]
        return labels

    def _link(
        self,
        signatures: np.ndarray,
        labels: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        is_disconnected = labels[left] != labels[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        is_similar = self.resemble(signatures[left], signatures[right])
        return merge_labels(labels, left[is_similar], right[is_similar])
