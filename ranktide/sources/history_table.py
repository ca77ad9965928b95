"""Observation history: a Parquet table of typed observations, partitioned by UTC day and load."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from ranktide.domain import OBSERVATION_KEY, VIDEO_REGION_KEY
from ranktide.functions.times import utc_day
from ranktide.operators.cleaning import mark_as_typed
from ranktide.operators.grouping import get_first_per_group
from ranktide.sources.ledgers import ChangedInputError, Ledger
from ranktide.sources.sinks import create_append_writer, partitioned_append
from ranktide.sources.storage import PARQUET_COMPRESSION, exists, stage
from ranktide.sources.tables import read_table_or_empty

HISTORY_FOLDER = "history"

# Row sources in precedence order. If several provide the same observation, the first listed wins.
SOURCES = LOADED_SOURCE, ARCHIVE_SOURCE, COLLECTED_SOURCE = (
    "history",
    "archive",
    "collected",
)

# Skip rebalancing by day if the current partitioning already averages at least this many rows per file.
_ROWS_PER_FILE = 10_000

# Lineage columns: ``source`` is the row's origin and ``load`` is the ID of the load that inserted it.
_SCHEMA = """
    obs_id bigint, id string, region_code string, fetch_timestamp timestamp, fetch_date date, trending_rank int,
    video_title string, channel_id string, category_name string, channel_name string,
    view_count bigint, like_count bigint, comment_count bigint,
    channel_subscriber_count bigint, channel_view_count bigint, channel_video_count bigint,
    schema_version string, channel_looked_up boolean, source string, day date, load bigint
"""


@dataclass(frozen=True)
class HistoryTable:
    """The history table under an output folder. Writes skip existing rows, so they are idempotent.

    The table is append-only. A row from a snapshot file is superseded if the same observation later arrives from
    a higher-precedence source; it is then recorded in a ledger and filtered out on read.
    """

    spark: SparkSession
    root: str

    @property
    def is_stored(self) -> bool:
        """Whether the table exists in storage."""
        return exists(self.spark, self._folder)

    def read(self) -> DataFrame:
        """Read all rows that have not been superseded. Rows without a timestamp have a null ``day``."""
        stored_df = read_table_or_empty(self.spark, self._folder, _SCHEMA)
        active_df = stored_df.join(
            self._superseded.read(), ["source", *OBSERVATION_KEY], "anti"
        )
        return mark_as_typed(active_df.select(*stored_df.columns))

    def corrected_pairs(self, load: int) -> DataFrame:
        """Return the distinct (video, market) keys with a row superseded by the given load."""
        return (
            self._superseded.read()
            .filter(col("load") == load)
            .select(*VIDEO_REGION_KEY)
            .distinct()
        )

    def add_loaded(self, observations: DataFrame, load: int) -> None:
        """Append loaded history rows with a new obs_id, including duplicate observations.

        Raises before writing if an existing row is redelivered with different values. Rows missing from the
        input are retained, so raw files can expire.
        """
        new_df = observations.withColumn("source", lit(LOADED_SOURCE))
        if self.is_stored:
            loaded_df = self.read().filter(col("source") == LOADED_SOURCE)
            existing_ids_df = loaded_df.select(
                "obs_id", lit(True).alias("is_known")
            ).distinct()
            incoming_df = stage(new_df.join(existing_ids_df, "obs_id", "left"))
            _require_matches_stored(incoming_df.filter("is_known"), loaded_df)
            new_df = incoming_df.filter(isnull("is_known"))
            self._supersede(self._days_of(new_df), new_df, load)
        self._append(new_df, load)

    def insert_new(self, items: DataFrame, order: Sequence[str], load: int) -> None:
        """Insert the observations in ``items`` that are not yet stored, touching only their day partitions.

        Items are deduplicated per observation, keeping the first by source precedence and then by ``order``.
        Each gets a deterministic obs_id hashed from the observation key, above the loaded history's ID range.
        """
        stored_df = self._days_of(items)
        candidates_df = get_first_per_group(
            items, OBSERVATION_KEY, [source_precedence(), *order]
        )
        takes_precedence = coalesce(source_precedence() < col("rival"), lit(True))
        new_df = stage(
            candidates_df.join(
                _get_best_source_precedence(stored_df), list(OBSERVATION_KEY), "left"
            ).filter(takes_precedence)
        )
        self._supersede(stored_df, new_df, load)
        self._append(
            new_df.withColumn(
                "obs_id", shiftrightunsigned(xxhash64(*OBSERVATION_KEY), 2) + 2**62
            ),
            load,
        )

    @property
    def _folder(self) -> str:
        return f"{self.root}/{HISTORY_FOLDER}"

    @property
    def _superseded(self) -> Ledger:
        schema = "source string, id string, region_code string, fetch_timestamp timestamp, load bigint"
        return Ledger(self.spark, f"{self.root}/ledgers/superseded_rows", schema)

    def _days_of(self, df: DataFrame) -> DataFrame:
        # Collects only one value per calendar day; filtering on these enables partition pruning.
        days = [
            day
            for (day,) in df.select(utc_day("fetch_timestamp"))
            .dropna()
            .distinct()
            .collect()
        ]
        return self.read().filter(col("day").isin(days))

    def _supersede(self, stored_df: DataFrame, new_df: DataFrame, load: int) -> None:
        snapshot_df = stored_df.filter(col("source") != LOADED_SOURCE)
        if snapshot_df.isEmpty():
            return
        superseded_df = snapshot_df.join(
            _get_best_source_precedence(new_df), list(OBSERVATION_KEY)
        ).filter(col("rival") < source_precedence())
        self._superseded.record(
            superseded_df.select(
                "source", *OBSERVATION_KEY, lit(load).cast("bigint").alias("load")
            )
        )

    def _append(self, df: DataFrame, load: int) -> None:
        output_df = df.withColumns(
            {"load": lit(load), "day": utc_day("fetch_timestamp")}
        )
        rows_per_file = (
            output_df.groupBy(spark_partition_id(), "day")
            .count()
            .agg(avg("count"))
            .first()[0]
            or 0
        )
        typed_df = output_df.to(StructType.fromDDL(_SCHEMA))
        partition_cols = ["day", "load"]
        skip_rebalance = rows_per_file >= _ROWS_PER_FILE
        writer = (
            create_append_writer(typed_df).partitionBy(*partition_cols)
            if skip_rebalance
            else partitioned_append(typed_df, partition_cols)
        )
        writer.parquet(self._folder, compression=PARQUET_COMPRESSION)


def source_precedence() -> Column:
    """Return the position of a row's ``source`` in ``SOURCES``. Lower values take precedence."""
    return array_position(lit(list(SOURCES)), col("source"))


def _require_matches_stored(redelivered_df: DataFrame, stored_df: DataFrame) -> None:
    """Raise if a row differs from the stored row with the same obs_id. Only IDs and hashes are shuffled."""
    if redelivered_df.isEmpty():
        return
    string_cols = [
        col(name).cast("string")
        for name in stored_df.columns
        if name in redelivered_df.columns
    ]
    fingerprint_cols = ["obs_id", xxhash64(to_json(array(*string_cols)))]
    changed_df = redelivered_df.select(fingerprint_cols).subtract(
        stored_df.select(fingerprint_cols)
    )
    changed_count, min_obs_id = changed_df.agg(count("*"), F.min("obs_id")).first()
    if changed_count:
        raise ChangedInputError(
            f"Rows changed after they had been loaded: {changed_count}, from obs_id {min_obs_id} on. "
            "Restore them, or start again with another output folder."
        )


def _get_best_source_precedence(df: DataFrame) -> DataFrame:
    return df.groupBy(*OBSERVATION_KEY).agg(F.min(source_precedence()).alias("rival"))
