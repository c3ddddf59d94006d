"""Exact top-k inner-product search that prunes candidates using precomputed distances to pivots.

By the triangle inequality, the distance between two vectors is at least the difference of their distances to any pivot.
Since 2 <q, x> = |q|^2 + |x|^2 - d(q, x)^2, the tightest of these lower bounds gives an upper bound on the score.
The algorithm is LAESA, from Micó, Oncina and Vidal (Pattern Recognition Letters, 1994).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import binary_to_matrix, to_padded_matrix, to_binary
from wattledger.llm.tasks import Batches, Columns, map_batches, map_groups
from wattledger.operators.ranking import top_n_per_group
from wattledger.operators.sizes import get_table_size
from wattledger.operators.staging import stage

PIVOTS = 32
# Sample size for pivot selection. The choice of pivots only affects pruning efficiency, never the result.
PIVOT_SAMPLE = 2048
BLOCK_ROWS, BLOCK_QUERIES = 4096, 4096
_NO_SCORE = np.iinfo(np.int64).min


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding floor(``scale`` * x) for each component x of ``embedding``.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is so large that
    a score could overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fits_int64 = (
        F.aggregate(
            scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
        )
        < 2.0**63
    )
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & fits_int64)
    return valid_df.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


@dataclass(frozen=True)
class PivotIndex:
    """Index of integer vectors and their precomputed ``distances`` to the ``pivots``."""

    table: DataFrame
    pivots: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, num_pivots: int = PIVOTS) -> "PivotIndex":
        """Build an index from the output of ``quantise``. Shorter vectors are treated as zero-padded."""
        width = vectors.agg(F.max(F.array_size("vector"))).first()[0] or 0
        sample = (
            vectors.orderBy(F.xxhash64("vec_id"))
            .limit(PIVOT_SAMPLE)
            .select("vector")
            .toArrow()
        )
        pivots = _select_farthest_pivots(
            to_padded_matrix(sample["vector"], width), num_pivots
        )
        return cls(_with_distances(vectors, pivots), pivots)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top matches per query.

        Ties are broken by ascending vec_id, and rows with the query's own id are excluded. Neither queries nor
        candidates are deduplicated. Each pair of a query block and an index block forms one tile. A task retains each
        query's top scores across tiles, so later tiles prune more candidates and emit fewer rows.
        """
        queries = _with_distances(queries, self.pivots)
        grid_rows = get_table_size(queries).rows // BLOCK_QUERIES + 1
        grid_cols = get_table_size(self.table).rows // BLOCK_ROWS + 1
        query_df = queries.withColumns(
            {
                "is_query": F.lit(True),
                "row": _block(grid_rows),
                "column": _explode_block_ids(grid_cols),
            }
        )
        index_df = self.table.withColumns(
            {
                "is_query": F.lit(False),
                "row": _explode_block_ids(grid_rows),
                "column": _block(grid_cols),
            }
        )
        tiles_df = query_df.unionByName(index_df).withColumn(
            "tile", F.col("row") * grid_cols + F.col("column")
        )
        tile_search = _TileSearch(self.pivots.shape[1], k)
        candidates_df = map_groups(
            tiles_df,
            "tile",
            tile_search,
            "query_no long, query_id long, vec_id long, score long",
        )
        ranked_df = top_n_per_group(
            candidates_df, ["query_no"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")


class Block(NamedTuple):
    """A block of vectors with their squared norms. ``distances`` has shape (num_pivots, num_vectors)."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> "Block":
        """Build a block, downcasting vectors to the smallest dtype that fits so it stays in the CPU cache."""
        downcast_vectors = vectors.astype(
            np.min_scalar_type(-np.abs(vectors).max(initial=0) - 1)
        )
        return cls(
            ids,
            downcast_vectors,
            (vectors**2).sum(axis=1).astype(np.float64),
            np.ascontiguousarray(distances.T),
        )

    def top(
        self, queries: "Block", query_idx: int, k: int, floor: int = _NO_SCORE
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return a query's top ``k`` ids and scores at or above ``floor``, and the number of vectors scored."""
        query_vector = queries.vectors[query_idx].astype(np.int64)
        query_distances = queries.distances[:, query_idx, None]
        distance_diffs = self.distances - query_distances
        min_distances = np.abs(distance_diffs, out=distance_diffs).max(axis=0)
        sq_norm_sums = self.squares + queries.squares[query_idx]
        # The tolerance far exceeds any rounding error in the distances, so the bound never falls below the true score.
        upper_bounds = (sq_norm_sums - min_distances**2) / 2 + 1e-9 * (
            sq_norm_sums + query_distances.max() ** 2
        )
        candidates = np.flatnonzero(
            (upper_bounds >= floor) & (self.ids != queries.ids[query_idx])
        )
        candidates = candidates[np.argsort(-upper_bounds[candidates])]

        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        num_scored = 0
        while num_scored < len(candidates) and (
            len(ids) < k or upper_bounds[candidates[num_scored]] >= scores[-1]
        ):
            batch_idx = candidates[
                num_scored : num_scored + max(4 * k, num_scored // 2)
            ]
            # For integers, einsum is faster than a matrix product.
            batch_scores = np.einsum(
                "ij,j", self.vectors.take(batch_idx, axis=0), query_vector
            )
            (qualifying_idx,) = (
                batch_scores >= (floor if len(ids) < k else scores[-1])
            ).nonzero()
            if len(qualifying_idx):
                ids = np.concatenate((ids, self.ids[batch_idx[qualifying_idx]]))
                scores = np.concatenate((scores, batch_scores[qualifying_idx]))
                top_idx = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_idx], scores[top_idx]
            num_scored += len(batch_idx)
        return ids, scores, num_scored


class _TileSearch:
    """Search a task's tiles. Tiles of one query block are consecutive, so only the current block's state is kept."""

    def __init__(self, width: int, k: int) -> None:
        self._width, self._k = width, k
        self._query_numbers = np.empty(0, np.int64)
        self._best_scores = np.empty((0, k), np.int64)

    def __call__(self, batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        for start, end in pairwise(offsets.tolist()):
            tile = batch.slice(start, end - start)
            is_query = tile["is_query"].to_numpy(zero_copy_only=False)
            if is_query.any() and not is_query.all():
                yield self._search(
                    tile.filter(is_query), self._block_of(tile.filter(~is_query))
                )

    def _search(self, query_batch: pa.RecordBatch, index_block: Block) -> Columns:
        queries = self._block_of(query_batch)
        query_numbers = query_batch["row_no"].to_numpy()
        if not np.array_equal(query_numbers, self._query_numbers):
            self._query_numbers, self._best_scores = query_numbers, np.full(
                (len(query_numbers), self._k), _NO_SCORE
            )
        results = []
        for query_idx, best_scores in enumerate(self._best_scores):
            ids, scores, _ = index_block.top(
                queries, query_idx, self._k, floor=best_scores[0]
            )
            best_scores[:] = np.sort(np.append(best_scores, scores))[-self._k :]
            results.append((ids, scores))
        ids, scores = zip(*results)
        counts = list(map(len, ids))
        return (
            query_numbers.repeat(counts),
            queries.ids.repeat(counts),
            np.concatenate(ids),
            np.concatenate(scores),
        )

    def _block_of(self, batch: pa.RecordBatch) -> Block:
        vectors = to_padded_matrix(batch["vector"], self._width)
        return Block.of(
            batch["vec_id"].to_numpy(),
            vectors,
            binary_to_matrix(batch["distances"], float),
        )


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    )


def _select_farthest_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = np.zeros((1, sample.shape[1]))
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(count - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, compute_pivot_distances(sample, pivots[-1:])[:, 0]
        )
        pivots = np.vstack([pivots, sample[min_distances.argmax()]])
    return pivots


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def append_distances(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.columns, to_binary(
                compute_pivot_distances(
                    to_padded_matrix(batch["vector"], pivots.shape[1]), pivots
                )
            )

    # Truncating queries to the index dimension is safe: extra components would only be multiplied by zero.
    vectors = vectors.select(
        "vec_id", F.slice("vector", 1, pivots.shape[1]).alias("vector")
    )
    distances_df = map_batches(
        vectors, append_distances, "vec_id long, vector array<long>, distances binary"
    )
    return stage(
        distances_df.withColumn("row_no", F.monotonically_increasing_id()),
        "pivot-table",
    )


def _block(count: int) -> Column:
    return F.pmod(F.xxhash64("row_no"), F.lit(count))


def _explode_block_ids(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
