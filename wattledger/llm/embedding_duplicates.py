"""Cluster near-duplicate embeddings using E8 lattice LSH and exact cosine similarity.

Identical vectors are deduplicated before hashing and comparison. Vectors within half the threshold angle of the same
leader form a clique: the triangle inequality guarantees they are all linked, so they are counted without comparison.
Other vectors that collide in a cell (an LSH bucket) are compared in tiles of bounded size, which emit neighbour counts
and spanning edges rather than every matching pair.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import to_padded_matrix
from wattledger.llm.lattice import LatticeHash
from wattledger.llm.links import find_component_roots, merge_labels
from wattledger.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    get_shuffle_partitions,
)
from wattledger.operators.joins import lookup_join
from wattledger.operators.staging import stage

MIN_COSINE = 0.93
# Clique detection runs on cells with more than CROWDED_CELL vectors. Cells are split into blocks of BLOCK_VECTORS.
CROWDED_CELL, BLOCK_VECTORS = 64, 512


def find_similar_embeddings(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, recall: float = 0.999
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (minimum id in its connected component) and ``kept``.

    Rows with the same ``label`` are linked if the cosine similarity of their ``embedding`` is at least ``min_cosine``.
    There are no false positives, and a pair at the threshold is found with probability ``recall``.

    A row has no links if its id or label is null, or if its vector is null, all zeros or contains a null or non-finite
    value. A null id gives a null component. Vectors of different dimensions are never linked. Rows that share a vec_id
    count as separate vectors but belong to the same component.
    """
    is_valid = F.expr(
        """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
                          AND forall(embedding, x -> abs(x) < double('inf'))"""
    )
    fingerprint = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    fingerprinted = embeddings.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.xxhash64("label", F.array_size("embedding")).alias("group"),
        F.when(is_valid, fingerprint).alias("fingerprint"),
    )
    valid_rows = fingerprinted.dropna(subset="fingerprint")
    count, width = valid_rows.agg(
        F.count("*"), F.coalesce(F.max(F.array_size("embedding")), F.lit(0))
    ).first()
    lattice = LatticeHash(width, count, min_cosine, recall)
    vectors = _hash_distinct_vectors(valid_rows, lattice, width)
    probes = stage(_find_colliding_probes(vectors, 1 + lattice.probes), "visits")
    vectors = _with_cliques(vectors, probes, min_cosine)
    matches = stage(
        _compare(_assign_tiles(vectors, probes), width, lattice.tables, min_cosine),
        "found",
    )

    match_counts = matches.groupBy("vector_no").agg(F.sum("partners").alias("partners"))
    cliques = vectors.groupBy("clique").agg(
        F.min("vec_id").alias("other"), F.sum("copies").alias("members")
    )
    with_sizes = lookup_join(
        vectors,
        stage(cliques.filter("members > 1"), "cliques"),
        ["clique"],
        ["vector_no"],
        "left",
    )
    n_links = F.expr("coalesce(members - 1, 0) + coalesce(partners, 0) AS n_links")
    degrees = (
        with_sizes.join(match_counts, "vector_no", "left")
        .select("fingerprint", "other", n_links)
        .filter("n_links > 0")
    )
    nodes = lookup_join(
        fingerprinted, stage(degrees, "totals"), ["fingerprint"], ["vec_id"], "left"
    )
    nodes = stage(
        nodes.select(F.col("vec_id").alias("node"), "other", "n_links"), "counted"
    )

    edges = (
        matches.select("node", "other")
        .union(nodes.drop("n_links"))
        .filter("node != other")
        .distinct()
    )
    return nodes.join(
        find_component_roots(stage(edges, "links")), "node", "left"
    ).select(
        F.col("node").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def _hash_distinct_vectors(
    df: DataFrame, lattice: LatticeHash, width: int
) -> DataFrame:
    """Deduplicate vectors, returning each with its minimum id, ``copies`` count, LSH ``cells`` and a ``vector_no``."""
    distinct = df.groupBy("fingerprint", "group", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )

    def add_cells(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            matrix, norms = _decode_vectors(batch, width)
            keys = lattice.keys(matrix / norms[:, None], batch["group"].to_numpy())
            yield *batch.columns, pa.FixedSizeListArray.from_arrays(
                keys.ravel(), keys[0].size
            )

    repartitioned = distinct.repartition(get_shuffle_partitions(df), "fingerprint")
    hashed = map_batches(
        repartitioned, add_cells, f"{distinct.schema.toDDL()}, cells array<long>"
    )
    return stage(
        hashed.withColumn("vector_no", F.monotonically_increasing_id()), "vectors"
    )


def _find_colliding_probes(vectors: DataFrame, keys_per_table: int) -> DataFrame:
    """Return probes of cells with collisions, adding the cell's ``size`` and ``leader``. Most cells are singletons."""
    probes = vectors.select(
        "vector_no", F.posexplode("cells").alias("place", "cell")
    ).select(
        "vector_no",
        "cell",
        F.floor(F.col("place") / keys_per_table).alias("table"),
        (F.col("place") % keys_per_table == 0).alias("lives_here"),
    )
    cells = probes.groupBy("cell").agg(
        F.count("*").alias("size"),
        F.min(F.when(F.col("lives_here"), F.col("vector_no"))).alias("leader"),
    )
    return lookup_join(
        probes,
        stage(cells.filter("size > 1 AND leader IS NOT NULL"), "cells"),
        ["cell"],
        ["vector_no"],
    )


def _with_cliques(
    vectors: DataFrame, probes: DataFrame, min_cosine: float
) -> DataFrame:
    """Add ``clique``: the minimum leader of a vector's dense cells if close enough, otherwise its own ``vector_no``."""
    leaders = (
        probes.filter(F.col("size") > CROWDED_CELL)
        .groupBy("vector_no")
        .agg(F.min("leader").alias("clique"))
    )
    leaders = stage(leaders, "leaders")
    embeddings = vectors.select("vector_no", "embedding")
    centres = embeddings.toDF("clique", "centre").join(
        leaders.select("clique").distinct(), "clique"
    )
    candidates = lookup_join(
        leaders.join(embeddings, "vector_no"),
        stage(centres, "centres"),
        ["clique"],
        ["vector_no"],
    )

    norms = F.sqrt(_dot_product("embedding", "embedding")) * F.sqrt(
        _dot_product("centre", "centre")
    )
    # The epsilon ensures that rounding error never admits two members whose similarity is below the threshold.
    is_near = F.try_divide(_dot_product("embedding", "centre"), norms).between(
        math.sqrt((1 + min_cosine) / 2) + 1e-9, 2
    )
    members = stage(candidates.filter(is_near).select("vector_no", "clique"), "members")
    return vectors.join(members, "vector_no", "left").withColumn(
        "clique", F.coalesce("clique", "vector_no")
    )


def _dot_product(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _assign_tiles(vectors: DataFrame, probes: DataFrame) -> DataFrame:
    """Return one row per vector and tile. Two rows in a tile are compared if their ``side`` values sum to 0.

    A small cell is a single tile. In a large cell, the largest clique is split into inner blocks and the remaining
    vectors into outer blocks. Every pair of blocks forms a tile, except inner-inner pairs.
    """
    counts = (
        probes.join(vectors.select("vector_no", "clique"), "vector_no")
        .groupBy("cell", "size", "clique")
        .count()
    )
    cells = counts.groupBy("cell", "size").agg(
        F.max_by("clique", "count").alias("main"), F.max("count").alias("inner")
    )
    inner_size = F.when(F.col("size") > BLOCK_VECTORS, F.col("inner")).otherwise(0)
    cells = cells.filter("inner < size").select(
        "cell",
        F.when(inner_size > 0, F.col("main")).alias("main"),
        F.ceil(inner_size / BLOCK_VECTORS).alias("inner_blocks"),
        F.ceil((F.col("size") - inner_size) / BLOCK_VECTORS).alias("outer_blocks"),
    )
    members = lookup_join(
        probes, stage(cells, "layouts"), ["cell"], ["vector_no"]
    ).join(vectors, "vector_no")

    is_inner = F.col("clique") == F.col("main")
    vector_hash = F.xxhash64("vector_no")
    n_outer = F.col("outer_blocks")
    block = F.when(is_inner, n_outer + F.pmod(vector_hash, "inner_blocks")).otherwise(
        F.pmod(vector_hash, n_outer)
    )
    n_tiles = n_outer + F.when(is_inner, 0).otherwise(F.col("inner_blocks"))
    other_block = F.col("partner")
    return members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0).cast("long"), n_tiles - 1))
    ).select(
        F.xxhash64(
            "cell", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        F.signum(block - other_block).cast("byte").alias("side"),
        F.col("fingerprint.high").alias("rank"),
        *(
            "table",
            "lives_here",
            "vector_no",
            "vec_id",
            "copies",
            "clique",
            "embedding",
            "cells",
        ),
    )


def _compare(tiles: DataFrame, width: int, tables: int, min_cosine: float) -> DataFrame:
    """Compare vectors within each tile, returning a match count (``partners``) and spanning edge per matched vector.

    In each pair, the lower ``rank`` is the probe side. A pair is only counted in the first table where it collides.
    """

    def compare_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        matrix, norms = _decode_vectors(batch, width)
        keys = batch["cells"].flatten().to_numpy().reshape(len(batch), tables, -1)
        columns = ("side", "rank", "table", "lives_here", "vec_id", "copies", "clique")
        side, rank, table, is_primary_cell, ids, copies, clique = (
            np.asarray(batch[name]) for name in columns
        )
        match_counts = np.zeros(len(batch), np.int64)
        labels = np.arange(len(batch))
        for tile in (slice(start, end) for start, end in pairwise(offsets.tolist())):
            is_match = (
                matrix[tile] @ matrix[tile].T / (norms[tile, None] * norms[tile])
                >= min_cosine
            )
            is_match &= (
                (rank[tile, None] < rank[tile])
                & is_primary_cell[tile]
                & (side[tile, None] == -side[tile])
            )
            is_match &= clique[tile, None] != clique[tile]
            left, right = _filter_first_collisions(
                *np.nonzero(is_match), keys[tile, : table[tile.start]]
            )
            if len(left):
                np.add.at(match_counts[tile], left, copies[tile][right])
                np.add.at(match_counts[tile], right, copies[tile][left])
                labels[tile] = tile.start + merge_labels(
                    np.arange(len(is_match)), left, right
                )
        matched = np.flatnonzero(match_counts)
        yield batch["vector_no"].take(matched), match_counts[matched], ids[
            matched
        ], ids[labels[matched]]

    return map_groups(
        tiles,
        "tile",
        compare_batch,
        "vector_no long, partners long, node long, other long",
    )


def _filter_first_collisions(
    left: np.ndarray, right: np.ndarray, earlier_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for keys in earlier_keys.swapaxes(0, 1):
        if not len(left):
            break
        is_new = (keys[left] != keys[right, :1]).all(axis=1)
        left, right = left[is_new], right[is_new]
    return left, right


def _decode_vectors(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their L2 norms. Scaling by a power of two is exact and prevents overflow."""
    matrix = to_padded_matrix(batch["embedding"], width).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)
