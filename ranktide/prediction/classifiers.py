"""Two classifiers with a common interface. Each is fitted on the ``label`` column and its ``INPUTS`` column."""

import json
import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from ranktide.concurrency import map_concurrently
from ranktide.prediction.preprocessing import COMPACT_INPUTS
from ranktide.prediction.trees import (
    Binning,
    RandomForestTrainer,
    NodeAssignment,
    Tree,
    build_binned_blocks,
)
from ranktide.sources.storage import (
    list_child_names,
    exists,
    frees_scratch,
    read_text_file,
    stage,
    write_note,
)

LOGISTIC_ITERATIONS = 2_000

# Random forest hyperparameters and seed.
FOREST_TREES = 300
MAX_DEPTH = 15
MIN_LEAF_ROWS = 5
FOREST_SEED = 42

# Number of sub-forests to train. Fewer sub-forests repeat less row preparation, but each is a larger model.
GROVES_SETTING = "spark.ranktide.forestGroves"
DEFAULT_GROVES = 10

# Use large tasks: each one sends model-sized statistics on every pass, regardless of its row count.
ROWS_PER_TASK_SETTING = "spark.ranktide.trainingRowsPerTask"
DEFAULT_ROWS_PER_TASK = 64_000

# Binned rows are small, so each forest training task handles the rows of several partitions.
_BLOCKS_PER_TASK = 8

# A scoring task holds every sub-forest it applies. Those beyond this node limit are deferred to another pass.
_NODES_PER_PASS = 500_000

# The equivalent limit for array-backed trees, which use 27 bytes per node.
_ARRAY_NODES_PER_PASS = 4_000_000

# Coalesce batches to this many rows before scoring, so most tree splits are evaluated on large groups of rows.
_ROWS_SCORED_AT_ONCE = 120_000

_GROWER_FILE = "grower.json"


def get_training_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions to use for ``row_count`` training rows."""
    return math.ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression that minimises the summed log loss plus half the squared L2 norm of the coefficients."""

    NAME: ClassVar[str] = "Logistic Regression"
    INPUTS: ClassVar[str] = "features"

    model: LogisticRegressionModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the model. MLlib averages the loss instead of summing it, so the penalty is divided by the row count."""
        estimator = LogisticRegression(
            regParam=1 / train_df.count(),
            standardization=False,
            maxIter=LOGISTIC_ITERATIONS,
        )
        return cls(estimator.fit(train_df))

    def probabilities(
        self, df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Return ``passthrough_columns`` and the positive-class ``probability`` for each row."""
        return _predict_probabilities(self.model, df, passthrough_columns)

    def input_weights(self) -> np.ndarray:
        """Return the coefficient of each feature."""
        return self.model.coefficients.toArray()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to a new folder."""
        self.model.write().session(spark).save(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a classifier written by ``save``."""
        return cls(LogisticRegressionModel.read().session(spark).load(folder))


@dataclass(frozen=True)
class SubForest:
    """A subset of a forest's trees. Mirrors the MLlib forest accessors so that ``Forest`` can hold either type."""

    grower: RandomForestTrainer
    trees: Sequence[Tree]

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return len(self.trees)

    @property
    def totalNumNodes(self) -> int:
        """The total number of nodes across all trees."""
        return sum(len(tree.child) for tree in self.trees)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's normalised impurity decrease, averaged over the trees."""
        feature_count = len(self.grower.binning.input_columns)
        return DenseVector(
            sum(tree.importances(feature_count) for tree in self.trees)
            / len(self.trees)
        )

    def getMaxDepth(self) -> int:
        """Return the maximum allowed tree depth."""
        return self.grower.max_depth

    def getMinInstancesPerNode(self) -> int:
        """Return the minimum number of rows each child must have after a split."""
        return self.grower.min_leaf_rows

    def getFeaturesCol(self) -> str:
        """Return the name of the features column."""
        return COMPACT_INPUTS

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Return the positive rate of the leaf reached by each sample in ``codes``, averaged over the trees."""
        root_assignment = NodeAssignment.at_root(np.arange(codes.shape[1]))
        votes = np.zeros(codes.shape[1])
        tree_votes = np.empty_like(votes)
        for tree in self.trees:
            positive_rates, (rows_by_leaf, row_indices, leaves) = (
                tree.positives / np.maximum(tree.rows, 1),
                tree.route(codes, root_assignment),
            )
            tree_votes[row_indices] = positive_rates[leaves]
            for leaf, leaf_rows in rows_by_leaf.items():
                tree_votes[leaf_rows] = positive_rates[leaf]
            votes += tree_votes
        return votes / len(self.trees)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the sub-forest to a new folder, with one row per tree."""
        tree_table = pa.Table.from_pylist(
            [
                {"number": index, **tree._asdict()}
                for index, tree in enumerate(self.trees)
            ]
        )
        spark.createDataFrame(tree_table).write.parquet(f"{folder}/trees")
        write_note(spark, f"{folder}/{_GROWER_FILE}", json.dumps(self.grower._asdict()))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a sub-forest written by ``save``."""
        settings = json.loads(read_text_file(spark, f"{folder}/{_GROWER_FILE}"))
        tree_table = (
            spark.read.parquet(f"{folder}/trees")
            .toArrow()
            .sort_by("number")
            .select(Tree._fields)
        )
        trees = [
            Tree(*(nodes.values.to_numpy() for nodes in tree))
            for tree in zip(*tree_table.columns)
        ]
        return cls(
            RandomForestTrainer(
                **settings | {"binning": Binning(*settings["binning"])}
            ),
            trees,
        )


@dataclass(frozen=True)
class Forest:
    """A random forest made of equal-sized sub-forests. In models saved by earlier versions, these are MLlib forests.

    The trees are independent, so averaging the sub-forests is equivalent to a single forest. Sub-forests can be
    trained concurrently, and no task has to hold the full model, which can reach twenty million nodes.
    """

    NAME: ClassVar[str] = "Random Forest"
    INPUTS: ClassVar[str] = COMPACT_INPUTS

    groves: Sequence[SubForest | RandomForestClassificationModel]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Bin the training data once and train each sub-forest on all rows.

        Training tracks each row's node assignment per tree, so concurrency is limited to what keeps the cores busy.
        """
        spark = train_df.sparkSession
        subforest_count = int(spark.conf.get(GROVES_SETTING, str(DEFAULT_GROVES)))
        if subforest_count < 1 or FOREST_TREES % subforest_count:
            raise ValueError(
                f"{GROVES_SETTING} must divide the {FOREST_TREES} trees, which {subforest_count} does not."
            )
        task_count = math.ceil(
            get_training_partition_count(spark, train_df.count()) / _BLOCKS_PER_TASK
        )
        binning = Binning.fit(train_df)
        blocks = build_binned_blocks(train_df, binning, task_count)

        def train_subforest(seed: int) -> SubForest:
            trainer = RandomForestTrainer(binning, MAX_DEPTH, MIN_LEAF_ROWS, seed)
            return SubForest(
                trainer, trainer.grow(blocks, FOREST_TREES // subforest_count)
            )

        seeds = random.Random(FOREST_SEED).sample(range(2**31), subforest_count)
        max_concurrency = (
            math.ceil(2 * spark.sparkContext.defaultParallelism / task_count) + 1
        )
        return cls(map_concurrently(spark, train_subforest, seeds, max_concurrency))

    @frees_scratch
    def probabilities(
        self, df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Return ``passthrough_columns`` and the positive-class ``probability`` for each row.

        Sub-forest votes are summed per row in a fixed order, which avoids a shuffle and gives identical inputs
        identical probabilities. The result is materialised so that downstream plans do not include the trees.
        """
        features_column = self.groves[0].getFeaturesCol()
        max_nodes = (
            _ARRAY_NODES_PER_PASS
            if isinstance(self.groves[0], SubForest)
            else _NODES_PER_PASS
        )
        df, pending = (
            df.select(*passthrough_columns, features_column, lit(0.0).alias("votes")),
            [],
        )
        for subforest in self.groves:
            if (
                pending
                and sum(model.totalNumNodes for model in [*pending, subforest])
                > max_nodes
            ):
                df, pending = _add_votes(stage(df), pending), []
            pending.append(subforest)
        df = _add_votes(stage(df), pending)
        return stage(
            df.select(
                *passthrough_columns,
                (col("votes") / len(self.groves)).alias("probability"),
            )
        )

    def input_weights(self) -> np.ndarray:
        """Return each feature's normalised impurity decrease, averaged over the trees."""
        importances = sum(
            subforest.featureImportances.toArray() for subforest in self.groves
        )
        return importances / (importances.sum() or 1)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to a new folder."""

        def save_subforest(index: int) -> None:
            subforest = self.groves[index]
            path = f"{folder}/grove-{index}"
            if isinstance(subforest, SubForest):
                subforest.save(spark, path)
            else:
                subforest.write().session(spark).save(path)

        map_concurrently(spark, save_subforest, range(len(self.groves)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a classifier written by ``save``."""

        def load_subforest(name: str) -> SubForest | RandomForestClassificationModel:
            if exists(spark, f"{folder}/{name}/{_GROWER_FILE}"):
                return SubForest.load(spark, f"{folder}/{name}")
            return (
                RandomForestClassificationModel.read()
                .session(spark)
                .load(f"{folder}/{name}")
            )

        return cls(
            map_concurrently(
                spark, load_subforest, sorted(list_child_names(spark, folder))
            )
        )


Classifier = Logistic | Forest


def _add_votes(
    df: DataFrame, subforests: Sequence[SubForest | Transformer]
) -> DataFrame:
    """Add each sub-forest's probability to ``votes`` in order, reusing bin codes when the binning is the same."""
    if not isinstance(subforests[0], SubForest):
        for subforest in subforests:
            scored_df = _predict_probabilities(subforest, df, df.columns).withColumn(
                "votes", col("votes") + col("probability")
            )
            df = scored_df.drop("probability")
        return df
    broadcast_subforests = df.sparkSession.sparkContext.broadcast(subforests)

    @arrow_udf("double")
    def vote(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for previous_votes, features in _coalesce_batches(batches):
            yield _accumulate_votes(
                broadcast_subforests.value, previous_votes, features
            )

    return df.withColumn("votes", vote("votes", COMPACT_INPUTS))


def _coalesce_batches(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[list[pa.Array]]:
    """Concatenate consecutive batches to at least ``_ROWS_SCORED_AT_ONCE`` rows. The last may be smaller."""
    buffered_batches, row_count = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        if (row_count := row_count + len(batch[0])) >= _ROWS_SCORED_AT_ONCE:
            yield [pa.concat_arrays(column) for column in zip(*buffered_batches)]
            buffered_batches, row_count = [], 0
    if row_count:
        yield [pa.concat_arrays(column) for column in zip(*buffered_batches)]


def _accumulate_votes(
    subforests: Sequence[SubForest], previous_votes: pa.Array, features: pa.Array
) -> pa.Array:
    votes = previous_votes.to_numpy()
    for binning, group in groupby(
        subforests, lambda subforest: subforest.grower.binning
    ):
        codes = binning.codes(features)
        for subforest in group:
            votes = votes + subforest.probability(codes)
    return pa.array(votes)


def _predict_probabilities(
    model: Transformer, df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    return model.transform(df).select(
        *passthrough_columns, vector_to_array("probability")[1].alias("probability")
    )
