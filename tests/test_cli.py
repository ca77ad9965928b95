"""Tests for the command-line interface."""

import inspect
from datetime import UTC, datetime, timedelta

import pytest

from ranktide import cli
from ranktide.sources.sinks import read_json
from tests.support.results import values
from tests.support.tables import timestamp_at, make_audit, observation


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_query_accepts_cli_options_and_exports_results(spark, tables, tmp_path, capsys):
    data_dir = tables(chart_observations=list(map(observation, "abc")))
    cli.main(
        [
            "video_drilldown",
            data_dir,
            "--video-ids",
            "a",
            "c",
            "--export-dir",
            str(tmp_path),
            "--format",
            "json",
        ]
    )
    assert "total_observations" in capsys.readouterr().out
    assert values(read_json(spark, f"{tmp_path}/video_drilldown.json"), "id") == [
        "a",
        "c",
    ]


def test_freshness_uses_current_time_by_default(spark, tables, tmp_path):
    cli.main(
        [
            "run_health_summary",
            tables(run_audits=[make_audit("a")]),
            "--export-dir",
            str(tmp_path),
            "--format",
            "json",
        ]
    )
    (freshness_hours,) = values(
        read_json(spark, f"{tmp_path}/run_health_summary.json"), "freshness_hours"
    )
    assert abs(timestamp_at(freshness_hours) - datetime.now(UTC)) < timedelta(minutes=1)


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["failure_types", str(tmp_path)])
    assert exc_info.value.code == 1 and "run_audits.parquet" in capsys.readouterr().err
