"""Jobs that build the seven intelligence tables: video history, latest states, rising videos and four trend reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ranktide.domain import VIDEO_REGION_KEY
from ranktide.jobs.outputs import row_counts, write_outputs
from ranktide.jobs.quarantine import identified_items
from ranktide.operators import categories, channels, markets, momentum, reach
from ranktide.operators.cleaning import mark_as_typed
from ranktide.operators.grouping import attach
from ranktide.plans.inputs import (
    VIDEO_HISTORY,
    load_source_observations,
    load_parsed_archive,
)
from ranktide.sources.archive import ITEM_KEY, assign_observation_ids
from ranktide.sources.sinks import write_json, write_partitioned
from ranktide.sources.storage import resolve_output_folder, stage, staging_scope

TREND_REPORTS = {
    "channel_trends": channels.channel_trends,
    "category_trends": categories.category_trends,
    "regional_trends": markets.regional_trends,
    "reach_performance": reach.reach_performance,
}

# Joins that enrich the latest states, as table name -> (join keys, metric column, output alias).
_CONTEXT_JOINS = {
    "rising_videos": (VIDEO_REGION_KEY, "position", "rising_position"),
    "channel_trends": (
        ("channel_name", "region_code"),
        "dominance_pct",
        "channel_dominance_pct",
    ),
    "category_trends": (
        ("category_name", "region_code"),
        "median_rank",
        "category_median_rank",
    ),
    "regional_trends": (
        ("region_code",),
        "average_view_velocity",
        "region_average_velocity",
    ),
}


@staging_scope()
def build_intelligence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the video history, its six derived tables and their row counts, and return the rising videos.

    The output directory can then be used as ``data_dir`` for history queries, which read the materialised video
    history without parsing or sorting it again. It is partitioned by date, so date filters prune partitions.
    """
    output_path = resolve_output_folder(spark, output_dir)
    return write_intelligence(load_source_observations(spark, data_dir), output_path)[
        "rising_videos"
    ]


@staging_scope()
def archive_intelligence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the intelligence tables from the snapshot archive only, and return the enriched latest states.

    Load order is defined by object key, then by position within the file. Malformed files and items missing a
    video id or region code are quarantined. A rerun reads the full archive again and overwrites all tables.
    """
    output_path = resolve_output_folder(spark, output_dir)
    items = identified_items(
        stage(load_parsed_archive(spark, data_dir)), VIDEO_REGION_KEY, output_path
    )
    return _enrich_states(
        write_intelligence(assign_observation_ids(items), output_path)
    )


def write_intelligence(
    observations: DataFrame, output_path: str
) -> dict[str, DataFrame]:
    """Overwrite the seven tables and their ``row_counts`` under ``output_path``, and return the written tables."""
    video_metrics = momentum.with_acceleration(momentum.video_history(observations))
    history = mark_as_typed(
        write_partitioned(video_metrics, f"{output_path}/{VIDEO_HISTORY}", "fetch_date")
    )
    states = momentum.get_latest_states(history)
    builders = {
        "latest_video_state": lambda: states,
        "rising_videos": partial(momentum.rising_videos, states),
        **{
            name: partial(report_fn, history)
            for name, report_fn in TREND_REPORTS.items()
        },
    }
    tables = {
        VIDEO_HISTORY: history,
        **write_outputs(observations.sparkSession, output_path, builders),
    }
    write_json(row_counts(tables, "output").coalesce(1), f"{output_path}/row_counts")
    return tables


def _enrich_states(tables: dict[str, DataFrame]) -> DataFrame:
    history = tables[VIDEO_HISTORY]
    latest_observations = history.filter("next_seen IS NULL").select(
        "obs_id", *ITEM_KEY, "view_velocity_change"
    )
    states = tables["latest_video_state"].join(latest_observations, "obs_id")
    for table_name, (join_keys, metric_col, alias) in _CONTEXT_JOINS.items():
        states = attach(
            states,
            tables[table_name].selectExpr(*join_keys, f"{metric_col} AS {alias}"),
            join_keys,
        )
    reach_ranks = tables["reach_performance"].selectExpr(
        "reach_type", "average_rank AS reach_average_rank"
    )
    return attach(
        attach(states, reach.classify_video_reach(history), ["id"]),
        reach_ranks,
        ["reach_type"],
    ).select(
        *VIDEO_REGION_KEY,
        *ITEM_KEY,
        *(
            "fetch_timestamp",
            "video_title",
            "channel_name",
            "category_name",
            "trending_rank",
            "rank_movement",
        ),
        *(
            "view_velocity",
            "engagement_rate",
            "trending_observations",
            "view_velocity_change",
        ),
        *[alias for _, _, alias in _CONTEXT_JOINS.values()],
        *reach_ranks.columns,
    )
