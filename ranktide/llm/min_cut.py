"""Optimal binary labelling of a small graph via max-flow/min-cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def minimum_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Compute a minimum s-t cut and return whether each node is on the source side.

    A positive terminal capacity connects the source to the node, and a negative one connects the node to the sink.
    An edge ``(a, b, capacity)`` costs its capacity if the cut separates its endpoints. Ties are broken in favour of
    the cut with the fewest source-side nodes.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                # These nodes can never reach the sink in the residual graph, so later searches can skip them.
                for node in parents:
                    on_source_side[node] = True
            else:
                _augment(start, end, parents, excess, residual)
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run BFS to the nearest node with residual capacity to the sink. Return the parent map and that node, if any."""
    parents, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return parents, node
        for neighbour, capacity in residual[node].items():
            if (
                capacity > 0
                and neighbour not in parents
                and not on_source_side[neighbour]
            ):
                parents[neighbour] = node
                queue.append(neighbour)
    return parents, None


def _augment(
    start: int,
    end: int,
    parents: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
