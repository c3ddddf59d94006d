"""Local and distributed connected components over similarity links."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.llm.tasks import Batches, Columns, map_batches
from wattledger.operators.components import connected_components
from wattledger.operators.sizes import get_table_size

LINK_SCHEMA = "node long, other long"
LINKS_PER_TASK = 1_000_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components linked by the index pairs in ``left`` and ``right`` (union-find).

    In both the input and the result, each label is the smallest index in its component.
    """
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
    return labels


def build_star_links(ids: np.ndarray, labels: np.ndarray) -> Columns:
    """Link each id to its root, ``ids[label]``, connecting each component with the fewest possible links."""
    non_root = ids != ids[labels]
    return ids[non_root], ids[labels[non_root]]


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component. Stage ``links`` before calling.

    Links are repartitioned evenly, regardless of degree skew, and each partition is contracted to star graphs. The
    distributed joins then need only a few iterations to converge.
    """

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        if partition_batches := list(batches):
            table = pa.Table.from_batches(partition_batches)
            ids, endpoints = np.unique(
                [table["node"].to_numpy(), table["other"].to_numpy()],
                return_inverse=True,
            )
            yield build_star_links(
                ids, merge_labels(np.arange(len(ids)), *endpoints.reshape(2, -1))
            )

    repartitioned = links.select("node", "other").repartition(
        get_table_size(links).rows // LINKS_PER_TASK + 1
    )
    return connected_components(
        map_batches(repartitioned, contract_partition, LINK_SCHEMA), "node", "other"
    )
