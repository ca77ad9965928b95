"""Tests for snapshot file ingestion. The malformed payloads are synthetic."""

import json

from ranktide.jobs.catalog import archive_catalog
from ranktide.jobs.intelligence import archive_intelligence
from ranktide.plans.momentum import latest_video_state
from ranktide.sources.sinks import read_json
from ranktide.streaming.live_tables import ArchivedObservations
from ranktide.streaming.replay import stream_archive_ingest
from tests.support.results import collect_single_row, values
from tests.support.tables import item, make_snapshot_file

ITEMS = [item("a"), item('é "\U0001f600"', rank="2", views=7)]
DOCUMENT = json.dumps({"metadata": {"schema_version": "1.0"}, "items": ITEMS})
REPAIRED_BY_WRAPPING = [
    json.dumps(ITEMS) + ', "metadata": {"schema_version": "9"}',
    json.dumps(ITEMS) + ',["x"]] junk',
    DOCUMENT + ",{}] junk",
    DOCUMENT + ",null]",
    DOCUMENT + ",{}",
]


def write_archive_files(archive_dir, *files):
    for file in files:
        path = archive_dir / file["object_key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["body"], encoding="utf-8")


def test_streaming_ingest_quarantines_malformed_files(spark, tables, tmp_path):
    files = [
        make_snapshot_file(f"{index}.json", body)
        for index, body in enumerate(REPAIRED_BY_WRAPPING)
    ]
    assert (
        stream_archive_ingest(
            spark, tables(snapshot_files=files), str(tmp_path)
        ).count()
        == 0
    )
    assert ArchivedObservations(
        spark, f"{tmp_path}/live_observations"
    ).quarantine().count() == len(files)


def test_analytics_pick_up_new_files_from_archive_directory(spark, tmp_path):
    archive_dir = tmp_path / "tree"
    output_dir = f"{tmp_path}/output"
    write_archive_files(
        archive_dir,
        make_snapshot_file(
            "b.json", [item("a", 0, rank=9), item("a", 6, rank=7), item(None)]
        ),
    )
    assert values(
        archive_intelligence(spark, str(archive_dir), output_dir), "rank_movement"
    ) == [2]

    # Both snapshots are at hour 12. The file with the larger object key is treated as loaded later.
    write_archive_files(
        archive_dir,
        make_snapshot_file("c.json", [item("a", 12, rank=1)]),
        make_snapshot_file("a.json", [item("a", 12, rank=5)]),
    )
    columns = (
        "object_key",
        "rank_movement",
        "trending_observations",
        "rising_position",
        "reach_average_rank",
    )
    assert values(
        archive_intelligence(spark, str(archive_dir), output_dir), *columns
    ) == [("raw/trending/c.json", 4, 4, 1, 5.5)]
    assert values(
        spark.read.parquet(f"{output_dir}/quarantine/items"), "item_position"
    ) == [3]
    assert values(
        latest_video_state(spark, str(archive_dir)), "trending_rank", "rank_movement"
    ) == [(1, 4)]


def test_catalog_keeps_first_item_with_publish_time_per_video(spark, tables, tmp_path):
    snippet = {
        "publishedAt": "2025-01-01T00:00:00Z",
        "categoryId": 1,
        "description": ["no text"],
    }
    items = [
        item("a", views="5"),
        item("a", views="7", snippet={**snippet, "tags": ["x", {"no": "tag"}, "[y]"]}),
        item("b", views="0", snippet=snippet),
        item(
            None,
            snippet={**snippet, "tags": "no list"},
            contentDetails={"duration": "PT1S"},
        ),
    ]
    files = [
        make_snapshot_file("1.json", items),
        make_snapshot_file(
            "2.json", [item(video_id, snippet=snippet) for video_id in "ab"]
        ),
    ]
    categories = [{"category_id": "1", "title": "Tunes"}]
    data_dir = tables(
        snapshot_files=[*files, *files, make_snapshot_file("3.json", "{")],
        video_categories=categories,
    )
    columns = (
        "video_id",
        "item_position",
        "view_count",
        "tags",
        "description",
        "duration",
        "category",
    )
    assert values(archive_catalog(spark, data_dir, str(tmp_path)), *columns) == [
        ("", 4, 1000, "", "", "PT1S", "Tunes"),
        ("a", 2, 7, "x|[y]", "", "", "Tunes"),
    ]
    assert collect_single_row(read_json(spark, f"{tmp_path}/load_counts")) == {
        "files_loaded": 2,
        "raw_items": 6,
        "catalog_videos": 2,
    }
