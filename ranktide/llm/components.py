"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull

from ranktide.llm.batches import Batches, rebatch_by_key
from ranktide.llm.tables import lookup_join
from ranktide.sources.storage import frees_scratch, stage

EDGE_SCHEMA = "node bigint, parent bigint"


@frees_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Reduce edges (node, parent) to one row per node, with ``parent`` set to the smallest node of its component.

    That root node has no row of its own. Each iteration contracts the edges within each partition, then applies
    pointer jumping to halve path lengths. Iterations are materialized to limit recomputation after executor loss.
    """
    while True:
        links = stage(
            links.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        unconverged_df = stage(_find_unconverged_nodes(links))
        if unconverged_df.isEmpty():
            return links
        joined_df = lookup_join(links, unconverged_df, ["parent"], "children", "left")
        links = joined_df.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def build_spanning_edges(
    node_ids: np.ndarray, index_pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node of its component.

    ``index_pairs`` gives the input edges as indices into ``node_ids``. The result has fewer rows than ``node_ids``
    regardless of the number of pairs.
    """
    nodes, node_indices = np.unique(node_ids, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in index_pairs:
        left = roots[node_indices[left]]
        right = roots[node_indices[right]]
        while (left != right).any():
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots[roots], roots):
                roots = roots[roots]
            left, right = roots[left], roots[right]
    has_parent = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _contract_edges(batches: Batches) -> Batches:
    for edges in rebatch_by_key(batches, "node"):
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["parent"].to_numpy()]
        )
        yield build_spanning_edges(
            endpoints, [np.arange(len(endpoints)).reshape(2, -1)]
        )


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or both a parent and children. If none remain, every component is a star."""
    endpoints_df = links.unionByName(
        links.selectExpr("parent AS node", "bigint(NULL) AS parent")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.min("parent").alias("grandparent"),
        count("parent").alias("parents"),
        count_if(isnull("parent")).alias("children"),
    )
    unconverged_df = degrees_df.filter("parents > 1 OR parents = 1 AND children > 0")
    return unconverged_df.selectExpr("node AS parent", "grandparent", "children")
