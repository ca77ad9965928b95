"""Tests for the random forest: exact node counts, optimal splits and avoiding dense one-hot encoding."""

from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import RDD
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from ranktide.prediction import classifiers, trees
from ranktide.prediction.classifiers import Forest, SubForest
from ranktide.prediction.preprocessing import COMPACT_INPUTS
from ranktide.prediction.trees import Binning, RandomForestTrainer, build_binned_blocks
from tests.support.results import values
from tests.support.spark import settings

NUM_MARKETS = 1_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data with two uninformative numeric features and a high-cardinality market feature.

    Market 7 has a third of the rows and all of the positive labels.
    """
    features_expr = f"array(double(id % 5), double(id % 11), if(id % 3 = 0, 7, 8 + id % {NUM_MARKETS - 9})) AS {COMPACT_INPUTS}"
    labelled_df = spark.range(30_000, numPartitions=3).selectExpr(
        "id", "double(id % 3 = 0) AS label", features_expr
    )
    return labelled_df.withMetadata(COMPACT_INPUTS, {"slot_counts": [NUM_MARKETS]})


@pytest.fixture(scope="module")
def grove(rows):
    trainer = RandomForestTrainer(Binning.fit(rows), 15, 5, 42)
    return SubForest(
        trainer, trainer.grow(build_binned_blocks(rows, trainer.binning, 3), 30)
    )


def test_identifies_predictive_market_from_three_bin_codes_per_row(rows, grove):
    assert [
        codes.shape
        for codes, _ in build_binned_blocks(rows, grove.grower.binning, 1).collect()
    ] == [(3, 10_000)] * 3
    importances = Forest([grove]).input_weights()
    assert (len(importances), importances.argmax(), importances.sum()) == (
        2 + NUM_MARKETS,
        2 + 7,
        pytest.approx(1),
    )


def test_node_counts_are_exact_across_partitions(rows, grove):
    binned_blocks = build_binned_blocks(rows, grove.grower.binning, 1).collect()
    bootstrapped_blocks = [
        grove.grower._bootstrap(len(grove.trees), block) for block in binned_blocks
    ]
    codes, labels, bootstrap_weights, _ = zip(*bootstrapped_blocks)
    codes = np.hstack(codes).astype(int)
    labels = np.hstack(labels)
    for tree, weights in zip(grove.trees, np.hstack(bootstrap_weights)):
        indices_by_node = {0: np.arange(len(labels))}
        for node, (column, low, width, child, count, positives) in enumerate(
            zip(*tree)
        ):
            row_indices = indices_by_node[node]
            assert (count, positives) == (
                weights[row_indices].sum(),
                (weights * labels)[row_indices].sum(),
            ) and count >= 5
            if width:
                in_split_range = (low <= codes[column, row_indices]) & (
                    codes[column, row_indices] < low + width
                )
                indices_by_node |= {
                    child: row_indices[~in_split_range],
                    child + 1: row_indices[in_split_range],
                }


def test_split_threshold_minimizes_gini_impurity(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(20, size=2_000)
    labels = rng.random(len(x)) < x / 20
    table = pa.table(
        {
            "label": labels.astype(float),
            COMPACT_INPUTS: [[value, 0.0] for value in x.astype(float)],
        }
    )
    train_df = (
        spark.createDataFrame(table)
        .coalesce(1)
        .withMetadata(COMPACT_INPUTS, {"slot_counts": [1]})
    )
    trainer = RandomForestTrainer(Binning.fit(train_df), 1, 5, 42)
    binned_rdd = build_binned_blocks(train_df, trainer.binning, 1)
    (tree,), (weights,) = (
        trainer.grow(binned_rdd, 1),
        trainer._bootstrap(1, binned_rdd.first()).draws,
    )

    def impurity(mask):
        return (
            weights[mask & labels].sum()
            * weights[mask & ~labels].sum()
            / weights[mask].sum()
        )

    assert tree.low[0] == min(
        range(1, 20),
        key=lambda threshold: impurity(x < threshold) + impurity(x >= threshold),
    )


def test_subforest_saves_one_row_per_tree_and_round_trips(spark, grove, tmp_path):
    Forest([grove]).save(spark, str(tmp_path))
    assert pq.read_table(tmp_path / "grove-0" / "trees").num_rows == len(grove.trees)
    (loaded,) = Forest.load(spark, str(tmp_path)).groves
    assert loaded.grower == grove.grower
    np.testing.assert_equal(loaded.trees, grove.trees)


def test_mllib_forest_scores_after_reload(spark, rows, tmp_path):
    features_df = rows.filter("id < 90").select(
        "id", "label", array_to_vector(COMPACT_INPUTS).alias("features")
    )
    Forest([RandomForestClassifier(numTrees=1, bootstrap=False).fit(features_df)]).save(
        spark, str(tmp_path)
    )
    scores_df = Forest.load(spark, str(tmp_path)).probabilities(features_df, ["id"])
    assert values(scores_df, "probability", order=["id"]) == [1, 0, 0] * 30


def test_scores_known_and_unseen_markets_without_one_hot_vectors(spark, grove):
    markets = [7, 8, NUM_MARKETS]
    table = pa.table(
        {"market": markets, COMPACT_INPUTS: [[1.0, 1.0, market] for market in markets]}
    )
    scores_df = Forest([grove]).probabilities(spark.createDataFrame(table), ["market"])
    positive_score, negative_score, unseen_score = values(
        scores_df, "probability", order=["market"]
    )
    assert (
        0
        <= min(negative_score, unseen_score)
        <= max(negative_score, unseen_score)
        < positive_score
        <= 1
    )


def test_training_to_full_depth_persists_three_rdds(rows, grove):
    binned_rdd = build_binned_blocks(rows, grove.grower.binning, 4)
    with patch.object(
        RDD, "persist", autospec=True, side_effect=RDD.persist
    ) as persist_spy:
        trained_trees = grove.grower.grow(binned_rdd, 5)
    np.testing.assert_equal(trained_trees, grove.trees[:5])
    assert persist_spy.call_count == 3


@pytest.mark.parametrize("markets", [3, 300])
def test_trained_tree_is_independent_of_large_node_threshold(monkeypatch, markets):
    rng = np.random.default_rng(2)
    trainer = RandomForestTrainer(
        Binning([list(range(31))] * 4, [5, markets]), 8, 5, 42
    )
    code_ranges = [(0, 32)] * 4 + [(4, 9), (9, 9 + markets)]
    codes = np.array(
        [rng.integers(*code_range, 5_000) for code_range in code_ranges],
        np.min_scalar_type(9 + markets),
    )
    bagged_blocks = list(
        trainer._bag(
            1, [(codes, (rng.integers(32, size=5_000) < codes[0]).astype(np.uint8))]
        )
    )

    def train_tree(row_threshold):
        monkeypatch.setattr(trees, "_CROWD_ROWS", row_threshold)
        level_broadcast = SimpleNamespace(
            value={0: trainer._draw(0, trees.Tree.leaves(*bagged_blocks[0][1].T))}
        )
        for _ in range(trainer.max_depth):
            level_broadcast.value |= dict(
                [
                    trainer._split(level_broadcast, histogram)
                    for histogram in trainer._tally(
                        level_broadcast, iter(bagged_blocks)
                    )
                ]
            )
        return level_broadcast.value[0].tree

    assert len(train_tree(1).child) > 16
    np.testing.assert_equal([train_tree(1), train_tree(200)], [train_tree(10_000)] * 2)


def test_single_pass_subforest_scoring_matches_separate_passes(
    rows, grove, monkeypatch, capsys
):
    forest = Forest(
        [SubForest(grove.grower, grove.trees[offset::3]) for offset in range(3)]
    )
    with patch.object(classifiers, "stage", wraps=classifiers.stage) as stage_spy:
        single_pass_scores = values(
            forest.probabilities(rows, ["id"]), "probability", order=["id"]
        )
    stage_spy.call_args.args[0].explain()
    assert (stage_spy.call_count, capsys.readouterr().out.count("vote(")) == (2, 1)
    monkeypatch.setattr(classifiers, "_ARRAY_NODES_PER_PASS", 1)
    assert (
        values(forest.probabilities(rows, ["id"]), "probability", order=["id"])
        == single_pass_scores
    )


def test_batch_scoring_matches_per_row_traversal(spark, rows, grove):
    codes = grove.grower.binning.codes(
        rows.toArrow().sort_by("id")[COMPACT_INPUTS].combine_chunks()
    )
    row_indices = np.arange(codes.shape[1])
    probability_sum = 0
    for tree in grove.trees:
        nodes = np.zeros_like(row_indices)
        for _ in range(grove.getMaxDepth()):
            nodes = tree.descend(codes, row_indices, nodes)
        probability_sum += tree.positives[nodes] / tree.rows[nodes]
    expected = (probability_sum / len(grove.trees)).tolist()

    with patch.object(
        trees.Tree, "descend", autospec=True, side_effect=trees.Tree.descend
    ) as descend_spy:
        assert grove.probability(codes).tolist() == expected
    assert sum(len(call.args[2]) for call in descend_spy.call_args_list) < len(
        row_indices
    ) * len(grove.trees)

    repeated_df = rows.selectExpr("*", "explode(sequence(1, 5)) AS copy").coalesce(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7000"}):
        scores_df = Forest([grove]).probabilities(repeated_df, ["copy", "id"])
    assert (
        scores_df.orderBy("copy", "id").toArrow()["probability"].to_pylist()
        == expected * 5
    )
