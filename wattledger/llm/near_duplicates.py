"""Near-duplicate detection using a chosen-path similarity join on MinHash signatures.

1. Compute a signature and a digest of each document's shingle set in one pass, and deduplicate identical sets.
2. Use chosen-path trees to find pairs with similar signatures. Only a spanning forest of these pairs is emitted;
   its connected components are the candidate clusters.
3. Re-read the clustered documents and verify the links within each cluster against the full shingle sets.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import quoted
from wattledger.llm.arrays import binary_to_matrix, from_binary, to_binary
from wattledger.llm.chosen_path import TOKEN_DTYPE, ChosenPath
from wattledger.llm.links import LINK_SCHEMA, find_component_roots, build_star_links
from wattledger.llm.shingles import link_similar_sets, compute_shingle_hashes
from wattledger.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    rebatch_by_bytes,
)
from wattledger.operators.joins import lookup_join
from wattledger.operators.ranking import keep_first
from wattledger.operators.sizes import select_with_size_bound, get_table_size
from wattledger.operators.staging import stage, stage_with_cleanup

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Number of tree levels traversed between shuffles.
LEVELS_PER_SHUFFLE = 3
# Maximum node size processed in a single task. Larger nodes are first split in a distributed step.
NODE_ROWS = 4096
# Approximate number of shingles per verification block, and the per-document overhead, in shingles.
BLOCK_SHINGLES = 2**19
_SHINGLES_PER_DOCUMENT = 128
# Anchor sets, about 1 / _ANCHOR_FRACTION of a block, are replicated to all blocks of a cluster to connect them.
_ANCHOR_FRACTION = 16
_MEMBER_SCHEMA = "node long, doc_id long, pivot long"


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = 0.999,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in the component) and ``kept`` for each row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. There are no
    false positives, and a pair at the threshold is found with a probability of roughly ``recall`` or higher.

    Texts that are null or contain no words have no shingles and no links. Rows with the same doc_id are treated as one
    document with the union of their links. Rows with a null doc_id are never linked, have a null component and are kept.
    """
    trees = ChosenPath(threshold, recall)
    sketches = stage(_compute_signatures(documents, shingle_words, trees), "sketches")
    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.first("signature").alias("signature"),
        F.count("*").alias("copies"),
    )
    distinct_sets = stage(distinct_sets, "distinct-sets")
    canonical = distinct_sets.filter("copies > 1").select(
        "digest", F.col("doc_id").alias("other")
    )
    exact_links = lookup_join(linkable, canonical, ["digest"], ["doc_id"]).select(
        F.col("doc_id").alias("node"), "other"
    )

    clusters = find_component_roots(
        stage(
            _find_candidate_links(distinct_sets.select("doc_id", "signature"), trees),
            "candidates",
        )
    )
    sets = _build_shingle_sets(documents, clusters, shingle_words)
    links = _verify_cluster_links(sets, Fraction(threshold).limit_denominator()).union(
        exact_links
    )
    roots = find_component_roots(stage(links, "links")).withColumnRenamed(
        "node", "doc_id"
    )
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    is_kept = F.isnull("root").alias("kept")
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id, is_kept
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. Selects the smallest id, then the longest text."""

    def find_duplicate_ids() -> DataFrame:
        groups = find_near_duplicates(documents, shingle_words, threshold).dropna(
            subset="doc_id"
        )
        return (
            groups.groupBy("doc_id", "kept")
            .agg(F.count("*").alias("rows"))
            .filter("NOT kept OR rows > 1")
        )

    duplicate_ids = stage_with_cleanup(
        documents.sparkSession, find_duplicate_ids, "dropped-or-repeated"
    )
    join_documents = partial(lookup_join, documents, on=["doc_id"], spread_by=["text"])
    deduped = join_documents(
        select_with_size_bound(duplicate_ids, "doc_id"), how="left_anti"
    )
    if not (
        repeated_ids := select_with_size_bound(duplicate_ids, "doc_id", where="kept")
    ).isEmpty():
        longest_first = [F.length("text").desc(), "text"]
        deduped = deduped.union(
            keep_first(
                join_documents(repeated_ids, how="left_semi"), ["doc_id"], longest_first
            )
        )
    return deduped.select(*map(quoted, documents.columns))


def _compute_signatures(
    documents: DataFrame, shingle_words: int, trees: ChosenPath
) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, "text"):
            shingles, offsets = compute_shingle_hashes(batch["text"], shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            yield batch["doc_id"], np.diff(offsets), digests, to_binary(
                trees.signatures(shingles, offsets)
            )

    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    return map_batches(documents.select("doc_id", "text"), sketch_batches, schema)


def _find_candidate_links(signatures: DataFrame, trees: ChosenPath) -> DataFrame:
    """Return links spanning the document pairs that share a tree node and have similar signatures.

    The membership table has one row per node and document, with the ``pivot`` that the document matched in the
    preceding split, if any. A node is pruned once it has a single member or all its members matched that pivot.
    """

    def assign_initial_nodes(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            nodes, rows = trees.roots(len(batch))
            tokens = binary_to_matrix(batch["signature"], TOKEN_DTYPE)
            nodes, origins = trees.descend(
                tokens, nodes, rows, np.zeros(len(rows), bool), LEVELS_PER_SHUFFLE
            )
            yield nodes.view(np.int64), batch["doc_id"].take(rows[origins]), pa.nulls(
                len(nodes)
            )

    def join_locally(batch: pa.RecordBatch, _offsets: np.ndarray) -> Iterator[Columns]:
        ids = batch["doc_id"].to_numpy()
        encoded = batch["signature"].dictionary_encode()
        rows = encoded.indices.to_numpy()
        labels = trees.join(
            binary_to_matrix(encoded.dictionary, TOKEN_DTYPE),
            batch["node"].to_numpy().view(np.uint64),
            rows,
        )
        min_ids = np.full(len(labels), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, labels[rows], ids)
        yield ids, min_ids[labels[rows]]

    members = stage(
        map_batches(signatures, assign_initial_nodes, _MEMBER_SCHEMA), "members"
    )
    small_nodes = []
    links = []
    while True:
        nodes = members.groupBy("node").agg(
            F.count("*").alias("size"),
            F.count("pivot").alias("settled"),
            F.min_by("doc_id", F.xxhash64("node", "doc_id")).alias("pivot"),
        )
        nodes = stage(
            nodes.filter("size > 1 AND settled < size").drop("settled"), "nodes"
        )
        active_members = lookup_join(members.drop("pivot"), nodes, ["node"], ["doc_id"])
        small_nodes.append(
            active_members.filter(F.col("size") <= NODE_ROWS).select("node", "doc_id")
        )
        if (oversized := nodes.filter(F.col("size") > NODE_ROWS)).isEmpty():
            break
        members = stage(
            _split_oversized_nodes(members.drop("pivot"), oversized, signatures, trees),
            "members",
        )
        links.append(
            members.select(F.col("doc_id").alias("node"), F.col("pivot").alias("other"))
        )

    links.append(
        map_groups(
            reduce(DataFrame.union, small_nodes).join(signatures, "doc_id"),
            "node",
            join_locally,
            LINK_SCHEMA,
        )
    )
    return reduce(DataFrame.union, links).filter("node != other").distinct()


def _split_oversized_nodes(
    members: DataFrame, oversized: DataFrame, signatures: DataFrame, trees: ChosenPath
) -> DataFrame:
    """Compare members of oversized nodes with their pivots and assign descendant nodes, without grouping by node."""

    def assign_descendants(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            tokens = binary_to_matrix(batch["signature"], TOKEN_DTYPE)
            nodes = batch["node"].to_numpy().view(np.uint64)
            matches_pivot = trees.resemble(
                tokens, binary_to_matrix(batch["pivot_signature"], TOKEN_DTYPE)
            )
            nodes, rows = trees.descend(
                tokens, nodes, np.arange(len(batch)), matches_pivot, LEVELS_PER_SHUFFLE
            )
            pivots = batch["pivot"].take(pa.array(rows, mask=~matches_pivot[rows]))
            yield nodes.view(np.int64), batch["doc_id"].take(rows), pivots

    # A duplicated doc_id can have several signatures; any one of them works for the pivot.
    pivots = oversized.join(signatures.toDF("pivot", "signature"), "pivot").groupBy(
        "node", "pivot"
    )
    pivots = stage(pivots.agg(F.min("signature").alias("pivot_signature")), "pivots")
    members_with_pivots = lookup_join(members, pivots, ["node"], ["doc_id"]).join(
        signatures, "doc_id"
    )
    return map_batches(members_with_pivots, assign_descendants, _MEMBER_SCHEMA)


def _build_shingle_sets(
    documents: DataFrame, roots: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` for each distinct text of each document in a ``cluster`` and assign a unique ``set_no``."""

    def shingle_batches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, "text"):
            shingles, offsets = compute_shingle_hashes(batch["text"], shingle_words)
            yield batch["doc_id"], batch["cluster"], np.diff(offsets), to_binary(
                shingles, offsets
            )

    members = roots.select(
        F.explode(F.array("node", "root")).alias("doc_id"),
        F.col("root").alias("cluster"),
    )
    texts = lookup_join(
        documents.select("doc_id", "text"),
        stage(members.distinct(), "clusters"),
        ["doc_id"],
        ["text"],
    )
    sets = map_batches(
        texts.distinct(),
        shingle_batches,
        "doc_id long, cluster long, size long, shingles binary",
    )
    return stage(
        sets.filter("size > 0").withColumn("set_no", F.monotonically_increasing_id()),
        "sets",
    )


def _verify_cluster_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return links spanning the exact connected components in each cluster. Large clusters are verified in blocks."""
    oversized = stage(
        sets.groupBy("cluster")
        .agg(_blocks(), F.min("size").alias("smallest"))
        .filter("blocks > 1"),
        "large",
    )
    with_block_counts = lookup_join(
        sets, oversized, ["cluster"], ["set_no"], "left"
    ).fillna({"blocks": 1})
    is_anchor = (F.col("doc_id") == F.col("cluster")) | (
        _assign_block(F.col("blocks") * _ANCHOR_FRACTION) == 0
    )
    block_ids = F.when(is_anchor, _index_range("blocks")).otherwise(
        F.array(_assign_block(F.col("blocks")))
    )
    tiles = with_block_counts.withColumn("block", F.explode(block_ids)).withColumn(
        "component", F.col("doc_id")
    )
    links = _find_links_within_tiles(tiles, F.xxhash64("cluster", "block"), threshold)
    if not get_table_size(oversized).rows:
        return links
    links = stage(links, "block-links")
    return links.union(
        _find_cross_block_links(
            with_block_counts.filter("blocks > 1").drop("blocks"), links, threshold
        )
    )


def _find_cross_block_links(
    sets: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find links the anchors missed by comparing each set outside its cluster's largest component with every block.

    Sets are pruned if they have too many unshared shingles to reach the threshold, even against the smallest set.
    """

    def explode_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, "shingles"):
            shingles, offsets = from_binary(batch["shingles"], np.int64)
            yield shingles, np.repeat(batch["set_no"].to_numpy(), np.diff(offsets))

    postings = map_batches(
        sets.select("set_no", "shingles"), explode_shingles, "shingle long, set_no long"
    )
    unshared = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("set_no").alias("set_no")
    )
    unshared = (
        unshared.filter("holders = 1")
        .groupBy("set_no")
        .agg(F.count("*").alias("private"))
    )
    roots = find_component_roots(links).toDF("doc_id", "component")
    members = (
        sets.drop("shingles")
        .join(unshared, "set_no", "left")
        .fillna({"private": 0})
        .join(roots, "doc_id", "left")
    )
    max_overlap = F.col("size") - F.col("private")
    min_union = F.col("private") + F.greatest(max_overlap, "smallest")
    members = members.filter(
        max_overlap * threshold.denominator >= min_union * threshold.numerator
    )
    members = stage(
        members.withColumn("component", F.coalesce("component", "doc_id")), "open-sets"
    )

    components = members.groupBy("cluster", "component").agg(
        F.sum(_weight()).alias("weight")
    )
    grids = components.groupBy("cluster").agg(
        F.max_by("component", "weight").alias("main"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias("rows"),
        F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("columns"),
    )
    grid_members = lookup_join(
        members, stage(grids.filter("rows > 0"), "grids"), ["cluster"], ["set_no"]
    )
    row_index = _assign_block(F.col("rows"))
    column_index = _assign_block(F.col("columns"))
    column_cells = F.transform(
        _index_range("rows"), lambda row: row * F.col("columns") + column_index
    )
    row_cells = F.transform(
        _index_range("columns"), lambda column: row_index * F.col("columns") + column
    )
    cells = F.when(F.col("component") == F.col("main"), column_cells).otherwise(
        F.array_union(column_cells, row_cells)
    )
    tiles = grid_members.join(sets.select("set_no", "shingles"), "set_no").withColumn(
        "cell", F.explode(cells)
    )
    return _find_links_within_tiles(tiles, F.xxhash64("cluster", "cell"), threshold)


def _find_links_within_tiles(
    sets: DataFrame, tile_key: Column, threshold: Fraction
) -> DataFrame:
    """Link the sets in each tile by exact Jaccard similarity, starting from their known ``component`` assignments."""

    def link_tiles(
        batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[Columns]:
        shingles, offsets = from_binary(batch["shingles"], np.uint64)
        components = batch["component"].to_numpy()
        labels = np.empty(len(batch), np.int64)
        for start, end in pairwise(tile_offsets.tolist()):
            _, first_indices, inverse = np.unique(
                components[start:end], return_index=True, return_inverse=True
            )
            tile_sets = (
                shingles[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            labels[start:end] = start + link_similar_sets(
                *tile_sets, first_indices[inverse], threshold
            )
        yield build_star_links(components, labels)

    return map_groups(
        sets.select(tile_key.alias("tile"), "component", "shingles"),
        "tile",
        link_tiles,
        LINK_SCHEMA,
    )


def _weight() -> Column:
    return F.col("size") + _SHINGLES_PER_DOCUMENT


def _blocks() -> Column:
    return F.ceil(F.sum(_weight()) / BLOCK_SHINGLES).alias("blocks")


def _assign_block(count: Column) -> Column:
    return F.pmod(F.xxhash64("set_no"), count)


def _index_range(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
