"""Build and search the robust-pruned graph for one shard of vectors (Subramanya et al., 2019) using batched NumPy.

Points lie on the unit sphere, where ``1 - a . b`` is half the squared distance. A graph is a matrix with one row of
out-neighbours per node, with unused slots padded with the node's own id.
"""

import numpy as np

# Searches start from the first nodes, which were inserted while the graph was small and so have its longest edges.
_ENTRY_POINTS = 16
_EXPANSION_BATCH_SIZE = 4
_BATCH_SIZE = 128
# A beam entry packs a distance, a node id and an "expanded" flag (lowest bit) into one integer that sorts by distance.
_EMPTY_ENTRY = np.uint64(0xFFFFFFFF_00000001)


def project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    """Project vectors onto the unit sphere with an extra dimension, so that nearest means largest inner product."""
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.square(scaled).sum(axis=1, keepdims=True)
    return (
        np.hstack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        / np.sqrt(squared_norms.max())
    ).astype(np.float32)


def project_queries(queries: np.ndarray) -> np.ndarray:
    """Normalise queries and append a zero component to match the space used by ``project_to_sphere``."""
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), [(0, 0), (0, 1)]
    ).astype(np.float32)


def build_graph(
    points: np.ndarray, degree: int, width: int, relaxation: float
) -> np.ndarray:
    """Build the graph by inserting points in order, in batches of increasing size.

    Beam search finds each point's candidate neighbours, pruning keeps up to ``degree`` of them, and reverse edges are
    added. A row can grow to 1.5 times ``degree`` before it is pruned again. A final edge links each node to the next,
    so that every node is reachable.
    """
    nodes = np.arange(len(points), dtype=np.int32)
    edges = np.repeat(nodes[:, None], degree * 3 // 2, axis=1)
    num_inserted = 1
    while num_inserted < len(points):
        batch = nodes[
            num_inserted : num_inserted + min(num_inserted // 4 + 1, _BATCH_SIZE)
        ]
        candidates = beam_search(points[:num_inserted], edges, points[batch], width)
        edges[batch] = prune_neighbours(
            points, batch, candidates, degree, relaxation, edges.shape[1]
        )
        _add_reverse_edges(points, edges, batch, degree, relaxation)
        num_inserted += len(batch)
    return np.column_stack([edges, np.roll(nodes, -1)])


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the ``width`` nearest nodes found per query, nearest first, padded with -1 if fewer were reached."""
    visited = np.zeros((len(queries), len(points)), bool)
    beams = np.full((len(queries), width), _EMPTY_ENTRY)
    active = np.arange(len(queries))
    candidates = np.tile(np.arange(min(_ENTRY_POINTS, len(points))), (len(queries), 1))
    while len(active):
        already_visited = visited[active[:, None], candidates]
        already_visited[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
        visited[active[:, None], candidates] = True
        distances = (
            _distances(points, queries[active], candidates)
            .view(np.uint32)
            .astype(np.uint64)
        )
        new_entries = np.where(
            already_visited,
            _EMPTY_ENTRY,
            distances << 32 | candidates.astype(np.uint64) << 1,
        )
        beam = np.sort(np.hstack([beams[active], new_entries]), axis=1)[:, :width]

        is_expanded = (beam & 1).astype(bool)
        frontier_slots = np.argsort(is_expanded, axis=1, kind="stable")[
            :, :_EXPANSION_BATCH_SIZE
        ]
        frontier = np.take_along_axis(beam, frontier_slots, axis=1)
        np.put_along_axis(beam, frontier_slots, frontier | 1, axis=1)
        beams[active] = beam
        has_unexpanded = ~is_expanded.all(axis=1)
        candidates = np.sort(
            edges[_decode_node_ids(frontier)].reshape(len(active), -1), axis=1
        )[has_unexpanded]
        active = active[has_unexpanded]
    return np.where(beams == _EMPTY_ENTRY, -1, _decode_node_ids(beams))


def prune_neighbours(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
    num_slots: int,
) -> np.ndarray:
    """Select at most ``degree`` diverse candidates per node, and return adjacency rows padded to ``num_slots``.

    Candidates are considered nearest first. One is pruned if an already selected neighbour is ``relaxation`` times
    closer to it than the node is. A strict pass without relaxation runs first, so that a dense cluster cannot use up
    all of a node's edges.
    """
    candidates = np.sort(candidates, axis=1)
    is_invalid = (candidates < 0) | (candidates == nodes[:, None])
    is_invalid[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    distances = np.where(
        is_invalid, np.inf, _distances(points, points[nodes], candidates)
    )
    order = np.argsort(distances, axis=1, kind="stable")
    candidates = np.take_along_axis(candidates, order, axis=1)
    distances = np.take_along_axis(distances, order, axis=1)
    candidate_points = points[candidates]
    pairwise_distances = np.abs(
        1 - candidate_points @ candidate_points.transpose(0, 2, 1)
    )

    is_selected = np.zeros(candidates.shape, bool)
    num_selected = np.zeros(len(nodes), int)
    for factor in (1, relaxation**2):
        min_distances = np.full(candidates.shape, np.inf, np.float32)
        for i in range(candidates.shape[1]):
            should_add = (
                ~is_selected[:, i]
                & (num_selected < degree)
                & (factor * min_distances[:, i] > distances[:, i])
            )
            is_selected[:, i] |= should_add
            num_selected += should_add
            np.minimum(
                min_distances,
                pairwise_distances[:, i],
                out=min_distances,
                where=is_selected[:, i, None],
            )
    edges = np.repeat(nodes[:, None], num_slots, axis=1)
    edges[np.arange(num_slots) < num_selected[:, None]] = candidates[is_selected]
    return edges


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    batch: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    """Add the reverse of every edge of a batch, and prune the rows that overflow."""
    num_slots = edges.shape[1]
    source_indices, edge_slots = np.nonzero(edges[batch] != batch[:, None])
    edge_targets = edges[batch][source_indices, edge_slots]
    targets, num_new = np.unique(edge_targets, return_counts=True)
    num_existing = (edges[targets] != targets[:, None]).sum(axis=1)
    extended_rows = np.hstack(
        [edges[targets], np.repeat(targets[:, None], num_new.max(), axis=1)]
    )
    slot_offsets = np.arange(extended_rows.shape[1]) - num_existing[:, None]
    extended_rows[(slot_offsets >= 0) & (slot_offsets < num_new[:, None])] = batch[
        source_indices[np.argsort(edge_targets, kind="stable")]
    ]
    edges[targets] = extended_rows[:, :num_slots]
    overflow_indices = np.flatnonzero(num_existing + num_new > num_slots)
    for start in range(0, len(overflow_indices), _BATCH_SIZE):
        to_prune = overflow_indices[start : start + _BATCH_SIZE]
        edges[targets[to_prune]] = prune_neighbours(
            points,
            targets[to_prune],
            extended_rows[to_prune],
            degree,
            relaxation,
            num_slots,
        )


def _distances(
    points: np.ndarray, origins: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return np.abs(1 - (points.take(nodes, axis=0) @ origins[:, :, None])[:, :, 0])


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return ((entries & 0xFFFFFFFF) >> 1).astype(np.int32)
