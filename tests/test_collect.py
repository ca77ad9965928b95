"""Tests for the collector and load jobs: stored output, idempotency and restart safety."""

import json

import pyarrow.parquet as pq
import pytest
from ranktide.plans.collection import validate_fetches
from ranktide.plans.runs import failure_types
from tests.support.results import values
from tests.support.tables import (
    date_at,
    make_fetch,
    item,
    make_snapshot_file,
    make_video,
)

WINDOW_PARTITION = "year=2025/month=01/day=06/region=US/window=06"


def get_part_file_mtimes(directory):
    return {
        path.relative_to(directory): path.stat().st_mtime_ns
        for path in directory.rglob("part-*")
    }


def test_fetch_validation_assigns_first_matching_outcome(spark, tables):
    cases = [
        ("skipped", make_fetch(1, hours=2)),
        ("written", make_fetch(2, hours=1)),
        ("skipped", make_fetch(3, hours=6)),
        ("http_error", make_fetch(4, hours=12, run="r", http_status=500, videos=None)),
        ("not_reached", make_fetch(5, hours=12, run="r")),
        ("empty", make_fetch(6, hours=12, ids="")),
        (
            "missing_field",
            make_fetch(
                7,
                hours=12,
                videos=[make_video("a"), {**make_video("a"), "statistics": None}],
            ),
        ),
        ("duplicate_id", make_fetch(8, hours=12, ids="aba")),
        ("written", make_fetch(9, hours=13, ids="aA")),
    ]
    data_dir = tables(
        chart_fetches=[fetch for _, fetch in cases] * 2,
        snapshot_files=[make_snapshot_file(f"{WINDOW_PARTITION}/x.tmp", "")],
    )
    assert values(validate_fetches(spark, data_dir), "outcome", order=["fetch_id"]) == [
        outcome for outcome, _ in cases
    ]
