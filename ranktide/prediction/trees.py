"""Distributed, level-wise random forest training for a few numeric features and any number of one-hot features.

MLlib stores and scans every one-hot feature of every row, so its cost scales with rows times markets. Here each row
stores one code per column: the bin index for a numeric column, or the active one-hot index for a categorical column.
At each level, tasks build label histograms, Spark sums them per tree, and the best Gini splits are selected.
Each task groups the rows of large nodes by node, so it only reads the columns sampled for that node.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from operator import add
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import collect_set, median

from ranktide.prediction.preprocessing import COMPACT_INPUTS

BINS = 32

# Large nodes (at least this many rows in a partition) are processed individually, with far fewer lookups per row.
_CROWD_ROWS = 1_500

# Cache node assignments only periodically: caching costs more than rerouting the rows through a few levels.
_LEVELS_PER_CACHE = 5


class Binning(NamedTuple):
    """Bin edges of each numeric column and cardinality of each categorical column."""

    cuts: list[list[float]]
    slot_counts: list[int]

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit bin edges as the medians of evenly spaced per-partition quantiles. Assumes hash-partitioned input."""
        steps = np.arange(BINS - 1)

        def compute_partition_quantiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if matrices := [
                _to_feature_matrix(batch[COMPACT_INPUTS]) for batch in batches
            ]:
                edges = np.quantile(
                    np.hstack(matrices)[: -len(slot_counts)],
                    steps / len(steps),
                    axis=1,
                    method="lower",
                )
                step, column = np.indices(edges.shape)
                yield pa.record_batch(
                    {
                        "column": column.ravel(),
                        "step": step.ravel(),
                        "cut": edges.ravel(),
                    }
                )

        slot_counts = df.schema[COMPACT_INPUTS].metadata["slot_counts"]
        quantiles_df = df.mapInArrow(
            compute_partition_quantiles, "column long, step long, cut double"
        )
        medians_df = quantiles_df.groupBy("column", "step").agg(
            median("cut").alias("cut")
        )
        edges_by_column = medians_df.groupBy("column").agg(collect_set("cut")).collect()
        return cls([sorted(edges) for _, edges in sorted(edges_by_column)], slot_counts)

    @property
    def input_columns(self) -> np.ndarray:
        """The source column index of each feature: numeric features first, then one-hot features."""
        sizes = [1] * len(self.cuts) + self.slot_counts
        return np.repeat(np.arange(len(sizes)), sizes)

    def codes(self, inputs: pa.ListArray) -> np.ndarray:
        """Encode inputs as unsigned codes of shape (columns, rows). Unseen values get 0, never a one-hot index."""
        columns = _to_feature_matrix(inputs)
        offset = len(self.cuts)
        codes = [
            np.searchsorted(edges, values) for edges, values in zip(self.cuts, columns)
        ]
        for slots, cardinality in zip(columns[offset:], self.slot_counts):
            codes.append(np.where(slots < cardinality, slots + offset, 0))
            offset += cardinality
        return np.array(codes).astype(np.min_scalar_type(offset))


class NodeAssignment(NamedTuple):
    """Row-to-node mapping. ``crowds`` maps large nodes to their rows; ``rows`` and ``nodes`` pair up the rest."""

    crowds: dict[int, np.ndarray]
    rows: np.ndarray
    nodes: np.ndarray

    @classmethod
    def at_root(cls, rows: np.ndarray) -> Self:
        """Assign all ``rows`` to the root node."""
        return cls({0: rows}, rows[:0], rows[:0])

    def narrowed(self) -> Self:
        """Return a copy downcast to the smallest integer dtypes, for caching."""

        def downcast(indices: np.ndarray) -> np.ndarray:
            return indices.astype(np.min_scalar_type(indices.max(initial=0)))

        large_nodes = {node: downcast(rows) for node, rows in self.crowds.items()}
        return type(self)(large_nodes, downcast(self.rows), downcast(self.nodes))


class Tree(NamedTuple):
    """A decision tree stored as node arrays in level order, with bootstrap-weighted row and positive-label counts.

    A row goes to the right child (``child + 1``) if its code in ``column`` is in ``[low, low + width)``, and to
    the left child (``child``) otherwise. A leaf has zero width and is its own child.
    """

    column: np.ndarray
    low: np.ndarray
    width: np.ndarray
    child: np.ndarray
    rows: np.ndarray
    positives: np.ndarray

    @classmethod
    def leaves(
        cls, row_counts: np.ndarray, positives: np.ndarray, first_node: int = 0
    ) -> Self:
        """Create leaf nodes with consecutive IDs starting at ``first_node``."""
        node_ids = np.arange(first_node, first_node + len(row_counts), dtype=np.int32)
        return cls(
            *(
                np.zeros(len(row_counts), dtype)
                for dtype in (np.int16, np.int32, np.int8)
            ),
            node_ids,
            row_counts,
            positives,
        )

    def descend(
        self, codes: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Route the given ``rows`` of ``codes`` one level down from ``nodes`` and return their new node IDs."""
        relative_code = _take_unchecked(
            codes, _take_unchecked(self.column, nodes) * np.intp(codes.shape[1]) + rows
        ) - _take_unchecked(self.low, nodes)
        return _take_unchecked(self.child, nodes) + (
            (relative_code >= 0) & (relative_code < _take_unchecked(self.width, nodes))
        )

    def route(self, codes: np.ndarray, assignment: NodeAssignment) -> NodeAssignment:
        """Route rows of ``codes`` to their leaves, processing large nodes individually and the rest as one batch."""
        stack = [
            (node, rows.astype(np.intp)) for node, rows in assignment.crowds.items()
        ]
        large_nodes = {}
        small_nodes = {}
        while stack:
            node, node_rows = stack.pop()
            if len(node_rows) < _CROWD_ROWS:
                small_nodes[node] = node_rows
            elif width := self.width.item(node):
                code = _take_unchecked(codes[self.column.item(node)], node_rows)
                low = self.low.item(node)
                child = self.child.item(node)
                # Codes are unsigned, so one below ``low`` wraps around to a value larger than any width.
                goes_right = code - low < width
                stack += [
                    (child, _filter_by_mask(~goes_right, node_rows)),
                    (child + 1, _filter_by_mask(goes_right, node_rows)),
                ]
            else:
                large_nodes[node] = node_rows
        rows = np.concatenate([assignment.rows, *small_nodes.values()], dtype=np.intp)
        nodes = np.append(
            assignment.nodes,
            np.fromiter(small_nodes, np.intp).repeat(
                [len(node_rows) for node_rows in small_nodes.values()]
            ),
        )
        (active,) = (_take_unchecked(self.width, nodes) > 0).nonzero()
        while len(active):
            nodes[active] = next_nodes = self.descend(
                codes, _take_unchecked(rows, active), _take_unchecked(nodes, active)
            )
            active = _filter_by_mask(
                _take_unchecked(self.width, next_nodes) > 0, active
            )
        return NodeAssignment(large_nodes, rows, nodes)

    def importances(self, num_features: int) -> np.ndarray:
        """Return each feature's share of the tree's total decrease in Gini impurity."""
        is_split = self.width > 0
        child = self.child[is_split]
        split_features = np.where(self.width == 1, self.low, self.column)[is_split]
        gains = _gini_decrease(
            self.rows[is_split],
            self.positives[is_split],
            self.rows[child],
            self.positives[child],
        )
        return np.bincount(split_features, gains, num_features) / (gains.sum() or 1)


class _GrowingTree(NamedTuple):
    """A tree in training, its splittable leaves (``tips``), and each one's sampled features (``drawn``, ascending)."""

    tree: Tree
    tips: np.ndarray
    drawn: np.ndarray


class _TrainingBlock(NamedTuple):
    """Training rows with per-tree bootstrap weights (``draws``) and row and positive-label totals (``roots``)."""

    codes: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    roots: np.ndarray


class _BootstrapSample(NamedTuple):
    """One tree's bootstrap weights for a partition, and the last cached node assignment of the sampled rows."""

    draws: np.ndarray
    placement: NodeAssignment | None = None

    def at_leaves(self, tree: Tree, labelled_codes: np.ndarray) -> NodeAssignment:
        assignment = self.placement or NodeAssignment.at_root(
            np.flatnonzero(self.draws > 0)
        )
        return tree._replace(low=2 * tree.low, width=2 * tree.width).route(
            labelled_codes, assignment
        )


def build_binned_blocks(df: DataFrame, binning: Binning, num_partitions: int) -> RDD:
    """Encode each training partition as a (codes, labels) block and spread the blocks over ``num_partitions``."""

    def serialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            block = pa.concat_batches(batches)
            codes = binning.codes(block[COMPACT_INPUTS])
            labels = block["label"].to_numpy().astype(np.uint8)
            yield pa.record_batch(
                {
                    "kind": [codes.dtype.str],
                    "codes": [codes.tobytes()],
                    "labels": [labels.tobytes()],
                }
            )

    def deserialise_partition(
        partition_id: int, blocks: Iterable[Row]
    ) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        for dtype, codes, labels in blocks:
            yield partition_id, (
                np.frombuffer(codes, dtype).reshape(-1, len(labels)),
                np.frombuffer(labels, np.uint8),
            )

    serialised_df = df.mapInArrow(
        serialise_partition, "kind string, codes binary, labels binary"
    )
    return (
        serialised_df.rdd.mapPartitionsWithIndex(deserialise_partition)
        .partitionBy(num_partitions)
        .values()
    )


class RandomForestTrainer(NamedTuple):
    """Trains each tree on a Poisson bootstrap of all rows, sampling sqrt(feature count) features per node."""

    binning: Binning
    max_depth: int
    min_leaf_rows: int
    seed: int

    def grow(self, binned_rdd: RDD, count: int) -> list[Tree]:
        """Train ``count`` trees on the output of ``build_binned_blocks``, with one histogram shuffle per level."""
        bags = _persist_samples(binned_rdd.mapPartitions(partial(self._bag, count)))
        cached_rdds, broadcasts = [bags], []
        try:
            root_counts = bags.mapPartitions(
                lambda items: [totals for _, totals in list(items)[:1]]
            ).sum()
            tree_states = {
                number: self._draw(number, Tree.leaves(*root[:, None]))
                for number, root in enumerate(root_counts)
            }
            for depth in range(self.max_depth):
                if not any(len(state.tips) for state in tree_states.values()):
                    break
                broadcasts.append(level := binned_rdd.context.broadcast(tree_states))
                if depth and not depth % _LEVELS_PER_CACHE:
                    cached_rdds.append(
                        bags := _persist_samples(
                            bags.mapPartitions(partial(_update_node_assignments, level))
                        )
                    )
                histograms = bags.mapPartitions(partial(self._tally, level))
                totals = histograms.reduceByKey(
                    add, min(count, math.ceil(binned_rdd.getNumPartitions() / 4))
                )
                tree_states = (
                    tree_states | totals.map(partial(self._split, level)).collectAsMap()
                )
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
            return [state.tree for state in tree_states.values()]
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
            for level in broadcasts:
                level.destroy()

    def _bag(
        self, count: int, binned_blocks: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[tuple]:
        """Yield a partition's labelled codes and root counts, followed by one ``_BootstrapSample`` per tree.

        The label is packed into the lowest bit of each code, so the code directly indexes its column's histogram.
        """
        if blocks := [self._bootstrap(count, block) for block in binned_blocks]:
            codes, labels, weights, root_counts = zip(*blocks)
            dtype = np.min_scalar_type(2 * max(len(self.binning.input_columns), BINS))
            yield 2 * np.hstack(codes, dtype=dtype) + np.hstack(labels), sum(
                root_counts
            )
            yield from (
                _BootstrapSample(np.hstack(tree_weights))
                for tree_weights in zip(*weights)
            )

    def _bootstrap(
        self, count: int, block: tuple[np.ndarray, np.ndarray]
    ) -> _TrainingBlock:
        codes, labels = block
        rng = np.random.default_rng([self.seed, zlib.crc32(codes)])
        weights = np.array(
            [rng.poisson(1, len(labels)).astype(np.uint8) for _ in range(count)]
        )
        return _TrainingBlock(
            codes,
            labels,
            weights,
            np.c_[weights.sum(1), (weights * labels).sum(1)].astype(np.int64),
        )

    def _draw(self, number: int, tree: Tree, first_new_node: int = 0) -> _GrowingTree:
        """Sample features without replacement (Floyd's algorithm) for each new impure leaf large enough to split."""
        splittable = (
            (tree.positives > 0)
            & (tree.positives < tree.rows)
            & (tree.rows >= 2 * self.min_leaf_rows)
        )
        frontier = np.flatnonzero(splittable[first_new_node:]) + first_new_node
        num_features = len(self.binning.input_columns)
        rng = np.random.default_rng([self.seed, number, first_new_node])
        sampled_features = np.zeros(
            (math.ceil(math.sqrt(num_features)), len(frontier)),
            np.min_scalar_type(num_features),
        )
        for i, upper_bound in enumerate(
            range(num_features - len(sampled_features), num_features)
        ):
            candidates = rng.integers(upper_bound + 1, size=len(frontier))
            sampled_features[i] = np.where(
                (sampled_features[:i] == candidates).any(0), upper_bound, candidates
            )
        return _GrowingTree(tree, frontier, np.sort(sampled_features.T))

    def _tally(
        self, level: Broadcast, bags: Iterator[tuple]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tree's histogram of sampled features: label counts per numeric bin and per one-hot feature."""
        (codes, _), num_numeric = next(bags, (None, None)), len(self.binning.cuts)
        for number, bag in enumerate(bags):
            tree, frontier, sampled_features = level.value[number]
            if not len(frontier):
                continue
            weights, (large_nodes, rows, nodes) = bag.draws, bag.at_leaves(tree, codes)
            offsets, num_bins = _compute_histogram_offsets(
                sampled_features < num_numeric
            )
            histogram = np.zeros((num_bins, 2), np.min_scalar_type(tree.rows[0]))
            frontier_indices = np.full(len(tree.child), -1)
            frontier_indices[frontier] = np.arange(len(frontier))
            for frontier_index, node_rows in zip(
                frontier_indices[list(large_nodes)], large_nodes.values()
            ):
                if frontier_index >= 0:
                    counts = self._count_crowd(
                        codes, weights, node_rows, sampled_features[frontier_index]
                    )
                    histogram[offsets[frontier_index, 0] :][: len(counts)] = counts
            frontier_indices = _take_unchecked(frontier_indices, nodes)
            for matched_rows, histogram_indices in self._find_cells(
                codes,
                _filter_by_mask(frontier_indices >= 0, rows),
                _filter_by_mask(frontier_indices >= 0, frontier_indices),
                sampled_features,
            ):
                np.add.at(
                    histogram.ravel(),
                    histogram_indices,
                    _take_unchecked(weights, matched_rows).astype(histogram.dtype),
                )
            yield number, histogram.ravel()

    def _count_crowd(
        self,
        codes: np.ndarray,
        weights: np.ndarray,
        rows: np.ndarray,
        sampled_features: np.ndarray,
    ) -> np.ndarray:
        """Compute the histogram of one large splittable leaf from the labelled codes of its rows."""
        counts = []
        row_weights = _take_unchecked(weights, rows).astype(float)
        offset = len(self.binning.cuts)
        for column in sampled_features[sampled_features < offset].tolist():
            counts.append(
                np.bincount(
                    _take_unchecked(codes[column], rows), row_weights, 2 * BINS
                ).reshape(-1, 2)
            )
        for column, cardinality in zip(codes[offset:], self.binning.slot_counts):
            if len(
                one_hot_features := sampled_features[
                    (sampled_features >= offset)
                    & (sampled_features < offset + cardinality)
                ]
            ):
                counts_by_code = np.bincount(
                    _take_unchecked(column, rows),
                    row_weights,
                    2 * (offset + cardinality),
                ).reshape(-1, 2)
                counts.append(counts_by_code.take(one_hot_features, 0))
            offset += cardinality
        return np.concatenate(counts)

    def _find_cells(
        self,
        codes: np.ndarray,
        rows: np.ndarray,
        frontier_indices: np.ndarray,
        sampled_features: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (row indices, flat histogram indices) for the features sampled at each row's leaf."""
        num_numeric = len(self.binning.cuts)
        num_features = len(self.binning.input_columns)
        offsets, _ = _compute_histogram_offsets(sampled_features < num_numeric)
        feature_positions = np.zeros(
            (len(sampled_features), num_features),
            np.min_scalar_type(sampled_features.shape[1]),
        )
        np.put_along_axis(
            feature_positions,
            sampled_features,
            np.arange(1, sampled_features.shape[1] + 1),
            1,
        )
        for column in codes[num_numeric:]:
            code = _take_unchecked(column, rows)
            position = _take_unchecked(
                feature_positions, frontier_indices * num_features + (code >> 1)
            )
            (matches,) = (position > 0).nonzero()
            yield _take_unchecked(rows, matches), 2 * offsets[
                _take_unchecked(frontier_indices, matches),
                _take_unchecked(position, matches) - 1,
            ] + (_take_unchecked(code, matches) & 1)
        for column, offset in zip(sampled_features.T.astype(np.intp), offsets.T):
            (matches,) = _take_unchecked(
                column < num_numeric, frontier_indices
            ).nonzero()
            if not len(matches):
                break
            rows = _take_unchecked(rows, matches)
            frontier_indices = _take_unchecked(frontier_indices, matches)
            yield rows, _take_unchecked(2 * offset, frontier_indices) + _take_unchecked(
                codes, _take_unchecked(column * codes.shape[1], frontier_indices) + rows
            )

    def _split(
        self, level: Broadcast, tree_histogram: tuple[int, np.ndarray]
    ) -> tuple[int, _GrowingTree]:
        """Apply each splittable leaf's best split, if one reduces impurity and satisfies ``min_leaf_rows``."""
        number, histogram = tree_histogram
        tree, frontier, sampled_features = level.value[number]
        is_numeric = sampled_features < len(self.binning.cuts)
        offsets, _ = _compute_histogram_offsets(is_numeric)
        widths = np.where(is_numeric, BINS, 1).ravel()
        candidate_indices = np.repeat(np.arange(sampled_features.size), widths)
        frontier_indices = candidate_indices // sampled_features.shape[1]
        nodes = frontier[frontier_indices]

        # Splitting at a bin sends that bin and all higher bins of the same feature to the right child.
        prefix_sums = np.vstack(
            [[0, 0], histogram.reshape(-1, 2).cumsum(0, dtype=np.int64)]
        )
        right_negatives, right_positives = (
            prefix_sums[(offsets.ravel() + widths)[candidate_indices]]
            - prefix_sums[:-1]
        ).T
        right_counts = right_negatives + right_positives
        gains = _gini_decrease(
            tree.rows[nodes], tree.positives[nodes], right_counts, right_positives
        )
        gains[
            np.minimum(right_counts, tree.rows[nodes] - right_counts)
            < self.min_leaf_rows
        ] = 0
        best_bins = np.flatnonzero(
            (gains > 0)
            & (gains == np.maximum.reduceat(gains, offsets[:, 0])[frontier_indices])
        )
        best_bins = best_bins[
            np.unique(frontier_indices[best_bins], return_index=True)[1]
        ]

        parents = nodes[best_bins]
        best_candidates = candidate_indices[best_bins]
        first_new_node = len(tree.child)
        count_pairs = [(tree.rows, right_counts), (tree.positives, right_positives)]
        leaves = Tree.leaves(
            *(
                np.c_[total[parents] - right[best_bins], right[best_bins]].ravel()
                for total, right in count_pairs
            ),
            first_new_node,
        )
        new_tree = Tree(*map(np.concatenate, zip(tree, leaves)))
        split_features = sampled_features.ravel()[best_candidates]
        new_tree.column[parents] = self.binning.input_columns[split_features]
        new_tree.low[parents] = np.where(
            is_numeric.ravel()[best_candidates],
            best_bins - offsets.ravel()[best_candidates],
            split_features,
        )
        new_tree.width[parents] = widths[best_candidates]
        new_tree.child[parents] = leaves.child[::2]
        return number, self._draw(number, new_tree, first_new_node)


def _persist_samples(bags: RDD) -> RDD:
    """Persist at a storage level that avoids compressing the pickled arrays or serialising them again."""
    return bags.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _update_node_assignments(
    level: Broadcast, bags: Iterator[tuple]
) -> Iterator[tuple]:
    if header := next(bags, None):
        yield header
        for number, bag in enumerate(bags):
            yield _BootstrapSample(
                bag.draws, bag.at_leaves(level.value[number].tree, header[0]).narrowed()
            )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at flat indices known to be in bounds. NumPy's default mode takes over twice as long."""
    return values.take(indices, mode="wrap")


def _filter_by_mask(mask: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Filter by a boolean mask. Boolean indexing copies contiguous runs, so it is only fast when it drops few values."""
    return (
        values[mask]
        if np.count_nonzero(mask) > 0.98 * len(values)
        else _take_unchecked(values, mask.nonzero()[0])
    )


def _compute_histogram_offsets(is_numeric: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each sampled feature's starting offset in the histogram, and the total number of bins."""
    widths = np.where(is_numeric, BINS, 1)
    return widths.cumsum().reshape(widths.shape) - widths, widths.sum()


def _gini_decrease(
    row_counts: np.ndarray,
    positives: np.ndarray,
    child_counts: np.ndarray,
    child_positives: np.ndarray,
) -> np.ndarray:
    """Compute a split's row-weighted decrease in Gini impurity from the counts of the parent and either child."""
    imbalance = (child_positives * row_counts - positives * child_counts).astype(float)
    return (
        2
        * imbalance**2
        / np.maximum(
            row_counts.astype(float) * child_counts * (row_counts - child_counts), 1
        )
    )


def _to_feature_matrix(inputs: pa.ListArray) -> np.ndarray:
    return inputs.flatten().to_numpy().reshape(len(inputs), -1).T
