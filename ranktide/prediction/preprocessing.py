"""Impute, scale and encode model features using statistics from the training set only.

MLlib's Imputer uses approximate medians, StandardScaler uses the sample standard deviation, and StringIndexer
collects all distinct values to the driver, so these three steps are implemented as DataFrame operations instead.
"""

import json
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, coalesce, col, expr, lit

from ranktide.operators.grouping import attach, create_labels_table, union_all
from ranktide.operators.ordering import (
    with_window_measures_by_group_size,
    row_number_measure,
)
from ranktide.operators.quantiles import compute_medians
from ranktide.prediction.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from ranktide.sources.sinks import write_table
from ranktide.sources.storage import read_text_file, stage, write_note

SLOT_COLUMNS = dict(zip(CATEGORICAL_FEATURES, ("category_slot", "region_slot")))

# Array column of numeric features followed by category indices. Its length is independent of the vocabulary size.
COMPACT_INPUTS = "compact_inputs"

_VOCABULARY_SCHEMA = "feature string, value string, slot int"


class Scaling(NamedTuple):
    """Imputation and standardisation statistics for one numeric feature."""

    median: float
    mean: float
    deviation: float


@dataclass(frozen=True)
class Preprocessing:
    """Fitted statistics. ``vocabulary`` maps each categorical value seen in training to its index (``slot``)."""

    scalings: dict[str, Scaling]
    slot_counts: dict[str, int]
    vocabulary: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the statistics and vocabulary. Scans ``train_df`` several times."""
        medians = (
            compute_medians(train_df, [], **{name: name for name in NUMERIC_FEATURES})
            .fillna(0.0)
            .first()
        )
        imputed_df = train_df.selectExpr(
            *[
                f"coalesce({name}, {medians[name]!r}D) AS {name}"
                for name in NUMERIC_FEATURES
            ]
        )
        # Scale constant features by 1 to avoid division by zero.
        moments = imputed_df.selectExpr(
            *[
                f"array(coalesce(avg({name}), 0), if(min({name}) < max({name}), stddev_pop({name}), 1)) AS {name}"
                for name in NUMERIC_FEATURES
            ]
        ).first()
        scalings = {
            name: Scaling(medians[name], *moments[name]) for name in NUMERIC_FEATURES
        }

        categories_df = stage(
            train_df.unpivot(
                [], list(CATEGORICAL_FEATURES), "feature", "value"
            ).distinct()
        )
        cardinalities = categories_df.selectExpr(
            *[f"count_if(feature = '{name}') AS {name}" for name in SLOT_COLUMNS]
        ).first()
        indexed_df = with_window_measures_by_group_size(
            categories_df,
            ["feature"],
            ["value"],
            max(cardinalities),
            position=row_number_measure(),
        )
        vocabulary_df = stage(
            indexed_df.selectExpr("feature", "value", "int(position - 1) AS slot")
        )
        return cls(scalings, cardinalities.asDict(), vocabulary_df)

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute and standardise numeric features, and add category indices (null for values unseen in training)."""
        scaled_df = df.withColumns(
            {
                name: expr(
                    f"(coalesce({name}, {median!r}D) - ({mean!r}D)) / {stddev!r}D"
                )
                for name, (median, mean, stddev) in self.scalings.items()
            }
        )
        for feature, slot_col in SLOT_COLUMNS.items():
            lookup_df = (
                self.vocabulary.filter(col("feature") == feature)
                .select("value", "slot")
                .toDF(feature, slot_col)
            )
            scaled_df = attach(scaled_df, lookup_df, [feature])
        return scaled_df

    def vectorise(self, df: DataFrame) -> DataFrame:
        """Add ``features`` (standardised numeric features, then one-hot categories) and ``COMPACT_INPUTS``."""
        # Unseen values map to an extra trailing index, which the encoder drops. Declaring the cardinality in the
        # column metadata saves the encoder a pass over the data.
        slot_exprs = {
            slot_col: coalesce(slot_col, lit(self.slot_counts[feature])).alias(
                slot_col,
                metadata={
                    "ml_attr": {
                        "type": "nominal",
                        "num_vals": self.slot_counts[feature] + 1,
                    }
                },
            )
            for feature, slot_col in SLOT_COLUMNS.items()
        }
        indexed_df = self.apply(df).select(*df.columns, *slot_exprs.values())
        one_hot_cols = [f"{slot_col}_indicators" for slot_col in slot_exprs]
        encoded_df = (
            OneHotEncoder(inputCols=list(slot_exprs), outputCols=one_hot_cols)
            .fit(indexed_df)
            .transform(indexed_df)
        )
        assembler = VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, *one_hot_cols], outputCol="features"
        )
        metadata = {
            "slot_counts": [self.slot_counts[feature] for feature in SLOT_COLUMNS]
        }
        compact_inputs = array(*NUMERIC_FEATURES, *slot_exprs).alias(
            COMPACT_INPUTS, metadata=metadata
        )
        return (
            assembler.transform(encoded_df)
            .select("*", compact_inputs)
            .drop(*slot_exprs, *one_hot_cols)
        )

    def input_names(self) -> DataFrame:
        """Return the feature ``name`` for each ``index`` of the feature vector."""
        numeric_df = create_labels_table(
            self.vocabulary.sparkSession, "name", NUMERIC_FEATURES
        ).withColumn(
            "index", array_position(lit(list(NUMERIC_FEATURES)), col("name")) - 1
        )
        name_dfs = [numeric_df]
        offset = len(NUMERIC_FEATURES)
        for feature in CATEGORICAL_FEATURES:
            categories_df = self.vocabulary.filter(col("feature") == feature)
            name_dfs.append(
                categories_df.selectExpr(
                    "concat(feature, '=', value) AS name", f"slot + {offset}L AS index"
                )
            )
            offset += self.slot_counts[feature]
        return union_all(name_dfs)

    def save(self, path: str) -> None:
        """Write the vocabulary and statistics under ``path``, overwriting any existing ones."""
        write_table(self.vocabulary, f"{path}/vocabulary")
        scalings = {name: scaling._asdict() for name, scaling in self.scalings.items()}
        statistics = json.dumps(
            {"scalings": scalings, "slot_counts": self.slot_counts}, indent=2
        )
        write_note(self.vocabulary.sparkSession, f"{path}/statistics.json", statistics)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the vocabulary and statistics written by ``save``."""
        statistics = json.loads(read_text_file(spark, f"{path}/statistics.json"))
        scalings = {
            name: Scaling(**scaling) for name, scaling in statistics["scalings"].items()
        }
        vocabulary_df = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
            f"{path}/vocabulary"
        )
        return cls(scalings, statistics["slot_counts"], vocabulary_df)
