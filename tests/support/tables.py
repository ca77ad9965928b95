"""Input row builders with sensible defaults. All test data is synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 1, 6, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")


def _string_fields(names):
    return [(name, pa.string()) for name in names.split()]


_VIDEO_FIELDS = [
    *_string_fields("kind etag id"),
    (
        "snippet",
        pa.struct(
            [
                *_string_fields(
                    "published_at channel_id title description channel_title"
                ),
                ("tags", pa.list_(pa.string())),
                *_string_fields("category_id"),
            ]
        ),
    ),
    ("content_details", pa.struct(_string_fields("duration"))),
    ("statistics", pa.struct(_string_fields("view_count like_count comment_count"))),
]

SCHEMAS = {
    "chart_observations": [
        ("obs_id", pa.int64()),
        *_VIDEO_FIELDS,
        *_string_fields("fetch_timestamp fetch_date region_code"),
        ("trending_rank", pa.int32()),
        *_string_fields(
            "category_name channel_name channel_subscriber_count channel_view_count"
        ),
        *_string_fields("channel_video_count schema_version"),
    ],
    "snapshot_files": [
        *_string_fields("object_key"),
        ("stored_at", _TIMESTAMP_TYPE),
        *_string_fields("body"),
    ],
    "chart_fetches": [
        ("fetch_id", pa.int64()),
        *_string_fields("run_id region_code"),
        ("fetched_at", _TIMESTAMP_TYPE),
        ("http_status", pa.int32()),
        ("retry_count", pa.int32()),
        ("videos", pa.list_(pa.struct(_VIDEO_FIELDS))),
    ],
    "channel_lookups": [
        ("fetch_id", pa.int64()),
        *_string_fields("channel_id title subscriber_count view_count video_count"),
    ],
    "video_categories": _string_fields("category_id title"),
    "run_audits": [
        *_string_fields("run_id"),
        ("started_at", _TIMESTAMP_TYPE),
        ("ended_at", _TIMESTAMP_TYPE),
        *_string_fields("status"),
        *[
            (name, pa.int64())
            for name in ("records_fetched", "records_written", "retry_count")
        ],
        *_string_fields("error_type error_message"),
    ],
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from rows. A missing observation ``obs_id`` defaults to the row number."""
    if table_name == "chart_observations":
        rows = [{"obs_id": row_number, **row} for row_number, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def write_tables(data_dir, **rows_by_table):
    """Write all input tables as Parquet and return the directory path. Tables are empty unless rows are given."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def timestamp_at(hours):
    """Return the timestamp the given number of hours after ``START`` (Monday 00:00 UTC)."""
    return START + timedelta(hours=hours)


def date_at(days):
    """Return the date the given number of days after ``START``."""
    return timestamp_at(24 * days).date()


def make_video(video_id, views=1000, likes=10, comments=0, **snippet):
    """Build a chart entry in the chart service's response format."""
    counts = {"view_count": views, "like_count": likes, "comment_count": comments}
    return {
        "id": video_id,
        "snippet": {
            "published_at": "2025-01-01T00:00:00Z",
            "channel_id": "ch1",
            "title": f"Title of {video_id}",
            "channel_title": "Channel",
            "category_id": "1",
            **snippet,
        },
        "statistics": {
            name: None if count is None else str(count)
            for name, count in counts.items()
        },
    }


def observation(entry="a", hours=0, rank=1, region="US", **columns):
    """Build a raw observation from a chart entry, or from a video ID using default values."""
    return {
        **(make_video(entry) if isinstance(entry, str) else entry),
        "fetch_timestamp": timestamp_at(hours).isoformat(),
        "fetch_date": timestamp_at(hours).date().isoformat(),
        "region_code": region,
        "trending_rank": rank,
        "category_name": "Tunes",
        "channel_name": "Channel",
        "channel_subscriber_count": "100",
        "channel_view_count": "5000",
        "channel_video_count": "7",
        "schema_version": "1.0",
        **columns,
    }


def make_fetch(fetch_id, hours=0, ids="ab", region="US", run=None, **columns):
    """Build a successful chart fetch with one video per ID. It gets its own run ID unless ``run`` is given."""
    return {
        "fetch_id": fetch_id,
        "run_id": run or f"run{fetch_id}",
        "region_code": region,
        "fetched_at": timestamp_at(hours),
        "http_status": 200,
        "retry_count": 0,
        "videos": [make_video(video_id) for video_id in ids],
        **columns,
    }


def item(video_id="a", hours=0, rank=1, region="US", views="1000", **fields):
    """Build an item for a snapshot file."""
    return {
        "id": video_id,
        "snippet": {"title": f"Title of {video_id}", "channelId": "ch1"},
        "statistics": {"viewCount": views},
        "fetch_timestamp": timestamp_at(hours).isoformat(),
        "fetch_date": timestamp_at(hours).date().isoformat(),
        "region_code": region,
        "trending_rank": rank,
        **fields,
    }


def make_snapshot_file(relative_path, body):
    """Build a ``snapshot_files`` row from raw text or a list of items."""
    if not isinstance(body, str):
        body = json.dumps({"metadata": {"schema_version": "1.0"}, "items": body})
    return {
        "object_key": f"raw/trending/{relative_path}",
        "stored_at": START,
        "body": body,
    }


def make_audit(run_id, hours=0, status="SUCCESS", **columns):
    """Build the audit record for a run."""
    counts = {"records_fetched": 100, "records_written": 100, "retry_count": 0}
    timestamps = {
        "started_at": timestamp_at(hours - 0.1),
        "ended_at": timestamp_at(hours),
    }
    return {"run_id": run_id, "status": status, **timestamps, **counts, **columns}
