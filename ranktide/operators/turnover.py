"""Chart turnover between consecutive snapshots of a region: stays, dropouts, first entries and re-entries.

Snapshots are never compared as sets. Each observation already has its video's previous and next observation
timestamps, so events are classified by comparing those with the timestamps of the region's adjacent snapshots.
The functions take the video history and its snapshot sizes from ``compute_snapshot_sizes``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    sort_array,
    struct,
    when,
)

from ranktide.domain import VIDEO_REGION_KEY, SNAPSHOT_KEY
from ranktide.functions.times import hours_between
from ranktide.operators.grouping import attach
from ranktide.operators.snapshots import with_adjacent_snapshot_times

# Maximum expected gap between consecutive snapshots; turnover across a longer gap may be due to an outage.
EXPECTED_GAP_HOURS = 12

_TRANSITION_COLUMNS = (
    "region_code",
    "previous_time",
    "next_time",
    "gap_hours",
    "expected_gap",
)


def build_chart_events(history: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return one row per video and pair of consecutive snapshots, where at least one contains the video.

    ``event`` is ``stay``, ``first_entry``, ``reentry`` or ``dropout``.
    """
    timeline_df = with_adjacent_snapshot_times(sizes).drop("records_received")
    # Among duplicates in a snapshot, only the first can emit an incoming event and only the last a dropout.
    boundary_rows_df = history.filter(
        "NOT (previous_seen <=> fetch_timestamp AND next_seen <=> fetch_timestamp)"
    )
    incoming_event = expr(
        """CASE WHEN previous_seen = previous_time THEN 'stay'
                WHEN previous_seen < previous_time THEN 'reentry'
                WHEN previous_seen IS NULL AND previous_time IS NOT NULL THEN 'first_entry' END"""
    )
    dropout_event = expr(
        "CASE WHEN next_seen > next_time OR (next_seen IS NULL AND next_time IS NOT NULL) THEN 'dropout' END"
    )
    snapshot_time = col("fetch_timestamp")
    candidate_events = array(
        struct(
            "previous_time",
            snapshot_time.alias("next_time"),
            incoming_event.alias("event"),
        ),
        struct(
            snapshot_time.alias("previous_time"),
            "next_time",
            dropout_event.alias("event"),
        ),
    )
    events_df = attach(boundary_rows_df, timeline_df, SNAPSHOT_KEY, "inner").select(
        *VIDEO_REGION_KEY, inline(candidate_events)
    )
    gap_hours = hours_between("previous_time", "next_time")
    return events_df.filter("event IS NOT NULL").withColumns(
        {"gap_hours": gap_hours, "expected_gap": gap_hours <= EXPECTED_GAP_HOURS}
    )


def snapshot_transitions(
    history: DataFrame, sizes: DataFrame, with_ids: bool = True
) -> DataFrame:
    """Aggregate turnover for each pair of consecutive snapshots in a region.

    The ID arrays are bounded by the chart size. Set ``with_ids=False`` to omit them for very large charts.
    """
    stay_count, dropout_count, reentry_count, first_entry_count = (
        count_if(col("event") == event)
        for event in ("stay", "dropout", "reentry", "first_entry")
    )
    aggregates = {
        "previous_count": stay_count + dropout_count,
        "next_count": stay_count + reentry_count + first_entry_count,
        "stayed_count": stay_count,
        "dropped_count": dropout_count,
        "entered_count": reentry_count + first_entry_count,
        "reentry_count": reentry_count,
        "first_entry_count": first_entry_count,
    }
    if with_ids:
        for name, event in {
            "dropped_video_ids": "dropout",
            "reentered_video_ids": "reentry",
        }.items():
            aggregates[name] = sort_array(
                collect_list(when(col("event") == event, col("id")))
            )
    grouped_events = build_chart_events(history, sizes).groupBy(*_TRANSITION_COLUMNS)
    return grouped_events.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def find_dropouts_and_reentries(history: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return an event log of chart dropouts and re-entries for each video and region."""
    events_df = build_chart_events(history, sizes).filter(
        "event IN ('dropout', 'reentry')"
    )
    return events_df.select(
        *VIDEO_REGION_KEY,
        "next_time",
        "event",
        "previous_time",
        "gap_hours",
        "expected_gap"
    )
