"""Approximate maximum inner product search over sharded robust-pruned graphs.

Vectors are hash-partitioned into shards by id, so clusters and duplicates cannot cause skew. One task builds each
shard's graph, in which identical vectors share a node. Queries are sent to every shard in blocks, and the top results
from all shards are merged. The graph only generates candidates: scores are exact, in double precision.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ranktide.llm.pruned_graph import (
    beam_search,
    build_graph,
    project_to_sphere,
    project_queries,
)
from ranktide.operators.grouping import get_top_n_per_group
from ranktide.sources.storage import (
    frees_scratch,
    read_text_file,
    stage,
    staging_scope,
    write_note,
)

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_CALIBRATION_QUERIES = 32
# Limits the number of vector components that a task gathers at once to score candidates.
_MAX_BATCH_COMPONENTS = 1 << 20


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction settings. Each task holds one shard in memory; larger shards make searches cheaper."""

    shard_rows: int = 10_000
    degree: int = 32
    # Beam width used to find candidate neighbours during construction.
    build_width: int = 64
    # Above 1, pruning keeps some redundant edges, which shorten searches.
    relaxation: float = 1.2
    seed: int = 0


@dataclass(frozen=True)
class SearchSettings:
    """Settings that trade search cost against recall."""

    width: int = 64
    # Each task checks a sample of its queries by brute force, and doubles the beam width until they reach this recall.
    target_recall: float = 0.95
    # Target number of queries per task.
    block_rows: int = 20_000
    seed: int = 0


@dataclass(frozen=True)
class NeighbourIndex:
    """A sharded graph index with one row per node: dimensions, shard, node, vec_ids, vector, neighbours.

    Both indexed rows and queries (vec_id, embedding) are skipped if the id is null, or if the vector is null, zero,
    or has a null or non-finite component. Rows are deduplicated by id, keeping the smallest vector. Vectors are only
    compared with those of the same dimension. An empty index returns no matches. Other columns are ignored.
    """

    shards: int
    nodes: DataFrame

    @classmethod
    @frees_scratch
    def build(
        cls, embeddings: DataFrame, settings: GraphSettings = GraphSettings()
    ) -> "NeighbourIndex":
        """Build an index over all valid embeddings."""
        vectors = stage(_clean_embeddings(embeddings))
        num_shards = max(1, math.ceil(vectors.count() / settings.shard_rows))
        sharded = vectors.withColumn(
            "shard", pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")
        )
        schema = (
            "dimensions int, shard int, node int, vec_ids array<bigint>, "
            f"vector {dict(vectors.dtypes)['vector']}, neighbours array<int>"
        )
        grouped = sharded.repartitionById(num_shards, "shard").groupBy(
            "shard", "dimensions"
        )
        return cls(
            num_shards,
            stage(
                grouped.applyInArrow(
                    lambda table: _build_shard(table, settings), schema
                )
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourIndex":
        """Load an index written by ``save``. Fails if the directory was only partially written."""
        return cls(
            json.loads(read_text_file(spark, f"{path}/_settings"))["shards"],
            spark.read.parquet(path),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.nodes.write.parquet(path)
        write_note(
            self.nodes.sparkSession,
            f"{path}/_settings",
            json.dumps({"shards": self.shards}),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        settings: SearchSettings = SearchSettings(),
        exact: bool = False,
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query: query_id, rank, vec_id, score.

        A query never matches its own id, and ties are broken by the smaller id. ``exact`` uses brute force instead.
        """
        valid_queries = stage(_clean_embeddings(queries))
        num_blocks = max(1, math.ceil(valid_queries.count() / settings.block_rows))
        # Task ``shard * num_blocks + block_id`` runs one block of queries against one shard.
        num_tasks = self.shards * num_blocks
        block_id = pmod(xxhash64("vec_id"), lit(num_blocks))
        first_task = col("shard").cast("bigint") * num_blocks
        task_queries = valid_queries.withColumn(
            "task", explode(sequence(block_id, lit(num_tasks - 1), lit(num_blocks)))
        )
        task_nodes = self.nodes.withColumn(
            "task", explode(sequence(first_task, first_task + num_blocks - 1))
        )
        # The work is compute-heavy for its data size, so partition it evenly and keep Spark from coalescing it.
        num_partitions = min(
            num_tasks,
            max(
                self.shards,
                16 * valid_queries.sparkSession.sparkContext.defaultParallelism,
            ),
        )
        node_groups, query_groups = (
            df.withColumn("partition", (col("task") % num_partitions).cast("int"))
            .repartitionById(num_partitions, "partition")
            .groupBy("partition", "task", "dimensions")
            for df in (task_nodes, task_queries)
        )
        matches = node_groups.cogroup(query_groups).applyInArrow(
            lambda nodes, query_block: _search_shard(
                nodes, query_block, k, settings, exact
            ),
            "query_id bigint, vec_id bigint, score double",
        )
        top_matches = get_top_n_per_group(
            matches, ["query_id"], [desc("score"), "vec_id"], k
        )
        return top_matches.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )

    @staging_scope()
    def recall(
        self, queries: DataFrame, k: int, settings: SearchSettings = SearchSettings()
    ) -> float:
        """Return the fraction of the true ``k`` nearest neighbours that ``search`` finds, or 1 if there are none."""
        retrieved = self.search(queries, k, settings).select(
            "query_id", "vec_id", lit(True).alias("found")
        )
        ground_truth = self.search(queries, k, settings, exact=True).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        num_hits, num_expected = ground_truth.agg(count("found"), count("*")).first()
        return num_hits / num_expected if num_expected else 1.0


class _Shard:
    """One shard's graph, unpacked into NumPy arrays for searching."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("node")
        self.vectors = _to_matrix(nodes)
        self.points = project_to_sphere(self.vectors)
        vec_ids = nodes["vec_ids"].combine_chunks()
        neighbours = nodes["neighbours"].combine_chunks()
        self.ids = vec_ids.flatten().to_numpy()
        self.copies = vec_ids.value_lengths().to_numpy()
        self.first_copy = np.cumsum(self.copies) - self.copies
        degrees = neighbours.value_lengths().to_numpy()
        self.edges = np.repeat(
            np.arange(len(nodes), dtype=np.int32)[:, None],
            max(degrees.max(), 1),
            axis=1,
        )
        self.edges[np.arange(self.edges.shape[1]) < degrees[:, None]] = (
            neighbours.flatten().to_numpy()
        )

    def explore(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Find candidate nodes by beam search. Every node is reachable, so the result has no padding."""
        return beam_search(
            self.points,
            self.edges,
            project_queries(queries),
            min(width, len(self.points)),
        )

    def scan(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Find the exact nearest nodes by brute force."""
        return np.argsort(-(queries @ self.vectors.T), axis=1)[:, :width]

    def sufficient_width(
        self, queries: np.ndarray, k: int, settings: SearchSettings
    ) -> int:
        """Double the beam width until the queries reach the target recall or it covers the shard, and return it."""
        width = max(settings.width, 2 * k)
        ground_truth = self.scan(queries, k)
        while width < len(self.points):
            candidates = self.explore(queries, width)
            if (
                np.mean([np.isin(*pair) for pair in zip(ground_truth, candidates)])
                >= settings.target_recall
            ):
                break
            width *= 2
        return width

    def best_rows(
        self, query_ids: np.ndarray, queries: np.ndarray, candidates: np.ndarray, k: int
    ) -> pa.Table:
        """Score each query's candidate nodes and return its top ``k`` matches, excluding its own id."""
        # Sum left to right so that a pair gets the same score in every shard and batch, which keeps ties exact.
        scores = np.cumsum(self.vectors[candidates] * queries[:, None], axis=2)[
            :, :, -1
        ]
        top_indices = np.lexsort((self.ids[self.first_copy[candidates]], -scores))[
            :, : k + 1
        ]
        nodes = np.take_along_axis(candidates, top_indices, axis=1)
        scores = np.take_along_axis(scores, top_indices, axis=1)
        query_idx, node_idx, copy_idx = np.nonzero(
            np.arange(min(k + 1, self.copies.max())) < self.copies[nodes][:, :, None]
        )
        vec_ids = self.ids[self.first_copy[nodes[query_idx, node_idx]] + copy_idx]
        scores = scores[query_idx, node_idx]
        order = np.lexsort((vec_ids, -scores, query_idx))
        order = order[vec_ids[order] != query_ids[query_idx[order]]]
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        return pa.table(
            [query_ids[query_idx[order]], vec_ids[order], scores[order]],
            schema=_MATCH_SCHEMA,
        )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return (
        embeddings.filter(
            isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
        )
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
        .withColumn("dimensions", size("vector"))
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _build_shard(table: pa.Table, settings: GraphSettings) -> pa.Table:
    table = table.sort_by("vec_id")
    vectors, first_indices, row_to_vector = np.unique(
        _to_matrix(table), axis=0, return_index=True, return_inverse=True
    )
    points = project_to_sphere(vectors)
    # High-norm vectors dominate inner products, so insert them first to make them entry points. Break ties randomly.
    tie_breaker = np.random.default_rng(settings.seed).permutation(len(points))
    insertion_order = np.lexsort((tie_breaker, points[:, -1].round(1)))
    edges = build_graph(
        points[insertion_order],
        settings.degree,
        settings.build_width,
        settings.relaxation,
    )

    nodes = np.arange(len(insertion_order), dtype=np.int32)
    row_to_node = np.argsort(insertion_order)[row_to_vector.ravel()]
    is_edge = edges != nodes[:, None]
    first_rows = table.take(first_indices[insertion_order])
    return pa.table(
        {
            "dimensions": first_rows["dimensions"],
            "shard": first_rows["shard"],
            "node": nodes,
            "vec_ids": _to_list_array(
                table["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")],
                np.bincount(row_to_node),
            ),
            "vector": first_rows["vector"],
            "neighbours": _to_list_array(edges[is_edge], is_edge.sum(axis=1)),
        }
    )


def _sample_calibration_queries(queries: np.ndarray, seed: int) -> np.ndarray:
    """Sample distinct queries by vector hash, so that neither ids nor duplicates affect the sample."""
    hashes = np.array(
        [xxh64_intdigest(query.tobytes(), seed) for query in queries], np.uint64
    )
    return queries[np.unique(hashes, return_index=True)[1][:_CALIBRATION_QUERIES]]


def _search_shard(
    nodes: pa.Table,
    query_block: pa.Table,
    k: int,
    settings: SearchSettings,
    exact: bool,
) -> pa.Table:
    if not len(nodes) or not len(query_block):
        return _MATCH_SCHEMA.empty_table()
    shard = _Shard(nodes)
    query_block = query_block.sort_by("vec_id")
    query_ids = query_block["vec_id"].to_numpy()
    queries = _to_matrix(query_block)
    width = (
        2 * k
        if exact
        else shard.sufficient_width(
            _sample_calibration_queries(queries, settings.seed), k, settings
        )
    )
    find_candidates = shard.scan if exact else shard.explore
    batch_size = int(
        np.clip(_MAX_BATCH_COMPONENTS // (width * queries.shape[1]), 1, 256)
    )
    batches = (
        slice(start, start + batch_size)
        for start in range(0, len(query_ids), batch_size)
    )
    return pa.concat_tables(
        shard.best_rows(
            query_ids[batch], queries[batch], find_candidates(queries[batch], width), k
        )
        for batch in batches
    )
