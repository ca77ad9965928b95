"""The five live tables maintained by streaming queries.

Each accepts any streaming DataFrame with the columns in its ``INPUT_SCHEMA``::

    states = LatestStates(spark, "/data/live/states")
    states.start(observation_stream, every="5 minutes")
    states.read().show()
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, substring_index, when
from pyspark.sql.streaming import StreamingQuery

from ranktide.domain import VIDEO_REGION_KEY
from ranktide.operators import collection, snapshots
from ranktide.operators.cleaning import clean_observations
from ranktide.operators.snapshots import MARKET_WINDOW
from ranktide.operators.state import fold_into_state, state_schema
from ranktide.sources import schemas
from ranktide.sources.archive import (
    filter_archived_items,
    find_malformed_files,
    parse_files,
)
from ranktide.sources.batch_tables import BatchTable, KeyedTable, UpsertTable
from ranktide.sources.storage import stage, staging_scope

_SNAPSHOT_TIMES_SCHEMA = "region_code string, fetch_timestamp string"


class LiveTable(ABC):
    """Base class for a persisted table that is updated one micro-batch at a time."""

    INPUT_SCHEMA: ClassVar[str]

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Retries are idempotent, wherever the previous attempt was interrupted."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint, triggering at the ``every`` interval, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(
            staging_scope()(self.apply_batch)
        ).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()


class ArchivedObservations(LiveTable):
    """Items parsed from snapshot files. Processed object keys are tracked so that no file is ingested twice."""

    INPUT_SCHEMA = "object_key string, body string"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._files = KeyedTable(
            spark,
            f"{folder}/files",
            "object_key string, day string, is_malformed boolean",
            ["object_key", "day"],
        )
        self._observations = BatchTable(
            spark,
            f"{folder}/observations",
            """object_key string, item_position int, schema_version string, id string, region_code string,
               fetch_timestamp timestamp, fetch_date date, trending_rank int,
               video_title string, category_name string, channel_name string, view_count bigint""",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        day = substring_index("object_key", "/region=", 1)
        processed_files_df = stage(
            self._files.lookup(batch_df.withColumn("day", day), batch_id)
        )
        parsed_df = stage(
            parse_files(batch_df.join(processed_files_df, "object_key", "anti"))
        )
        self._observations.write(filter_archived_items(parsed_df), batch_id)
        self._files.write(
            parsed_df.filter("item_position IS NULL OR item_position = 1").withColumn(
                "day", day
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._observations.read()

    def quarantine(self) -> DataFrame:
        """Return the object keys of malformed files."""
        return find_malformed_files(self._files.read())


class FirstSnapshots(LiveTable):
    """The first valid fetch to arrive for each market and window, plus the outcome of every other fetch."""

    INPUT_SCHEMA = schemas.CHART_FETCHES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        header_schema = "fetch_id bigint, region_code string, fetched_at timestamp"
        self._videos = BatchTable(
            spark,
            f"{folder}/videos",
            f"{header_schema}, trending_rank int, {schemas.VIDEO_SCHEMA}",
        )
        self._outcomes = KeyedTable(
            spark,
            f"{folder}/outcomes",
            f"{header_schema}, run_id string, window_start timestamp, records int, outcome string",
            MARKET_WINDOW,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        checked_df = stage(collection.check_fetches(batch_df))
        stored_df = self._outcomes.lookup(checked_df, batch_id)
        claimed_windows_df = stored_df.filter(col("outcome") == collection.WRITTEN)
        outcomes_df = stage(
            collection.claim_windows(
                checked_df.join(stored_df, "fetch_id", "anti"), claimed_windows_df
            )
        )
        self._outcomes.write(outcomes_df, batch_id)
        self._videos.write(collection.ranked_videos(batch_df, outcomes_df), batch_id)

    def read(self) -> DataFrame:
        outcome = col("outcome")
        written_fetch_aggs = [
            F.max(when(outcome == collection.WRITTEN, col(name))).alias(name)
            for name in ("fetch_id", "fetched_at", "records")
        ]
        valid_df = self.outcomes().filter(
            outcome.isin(collection.WRITTEN, collection.SKIPPED)
        )
        skipped_count = count_if(outcome == collection.SKIPPED).alias("skipped_fetches")
        return valid_df.groupBy(*MARKET_WINDOW).agg(*written_fetch_aggs, skipped_count)

    def outcomes(self) -> DataFrame:
        """Return every fetch with its outcome: written, skipped, or the reason it was rejected."""
        return self._outcomes.read()

    def videos(self) -> DataFrame:
        """Return the ranked videos from the written fetches."""
        return self._videos.read()


class WindowCounts(LiveTable):
    """The number of records received per market and collection window."""

    INPUT_SCHEMA = _SNAPSHOT_TIMES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._windows = UpsertTable(
            spark,
            f"{folder}/windows",
            """region_code string, window_start timestamp,
               records_received bigint, first_fetch timestamp, last_fetch timestamp""",
            MARKET_WINDOW,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = stage(
            snapshots.count_records_per_window(
                snapshots.compute_raw_snapshot_sizes(batch_df)
            )
        )
        self._windows.write(
            snapshots.merge_window_counts(
                self._windows.lookup(new_df, batch_id).unionByName(new_df)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return snapshots.with_completion(self._windows.read()).drop("record_difference")


class LatestStates(LiveTable):
    """The latest observation per video and market, with rank movement and view growth metrics."""

    INPUT_SCHEMA = f"""
        obs_id bigint, id string, {_SNAPSHOT_TIMES_SCHEMA}, trending_rank int,
        snippet struct<title string>, statistics struct<view_count string>
    """
    _TEXTS = ("video_title",)
    _SEEN = (
        *VIDEO_REGION_KEY,
        "obs_id",
        "fetch_timestamp",
        *_TEXTS,
        "trending_rank",
        "view_count",
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._states = UpsertTable(
            spark, f"{folder}/states", state_schema(self._TEXTS), VIDEO_REGION_KEY
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = clean_observations(batch_df, self._SEEN)
        self._states.write(
            fold_into_state(self._states.lookup(new_df, batch_id), new_df, self._TEXTS),
            batch_id,
        )

    def read(self) -> DataFrame:
        movement_cols = (
            "previous_rank",
            "rank_movement",
            "view_growth",
            "view_velocity",
        )
        return self._states.read().select(
            *self._SEEN, *movement_cols, "trending_observations", "first_seen"
        )


class GapAlerts(LiveTable):
    """The current outage alerts for each market.

    The table stores intervals of continuous coverage. A late snapshot merges, extends or adds intervals,
    which retracts, shortens or splits the alert for the gap between two of them.
    """

    INPUT_SCHEMA = _SNAPSHOT_TIMES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._spans = UpsertTable(
            spark,
            f"{folder}/spans",
            "region_code string, gap_start timestamp, first_fetch timestamp, last_fetch timestamp",
            ["region_code"],
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        interval_cols = ("region_code", "first_fetch", "last_fetch")
        new_df = snapshots.count_records_per_window(
            snapshots.compute_raw_snapshot_sizes(batch_df)
        ).select(*interval_cols)
        stored_df = self._spans.lookup(batch_df, batch_id).select(*interval_cols)
        self._spans.write(
            snapshots.merge_coverage_intervals(stored_df.unionByName(new_df)), batch_id
        )

    def read(self) -> DataFrame:
        return snapshots.find_coverage_gaps(self._spans.read())
