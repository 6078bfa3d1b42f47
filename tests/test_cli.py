"""Tests for the command-line interface."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from shoptrail import cli
from shoptrail.plans.reports_sql import SESSION_AGGR_STAT, DEFAULT_TASKID
from tests.support import assert_matches_sql, assert_rows

TASK_JSON = json.dumps(
    {"startDate": "2019-09-01", "endDate": "2019-09-30", "targetPageFlow": "0,1,2"}
)


@pytest.fixture
def command(spark, messy_shop):
    return lambda job, *options: cli.main([job, messy_shop, *map(str, options)])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(cli.get_jobs()) <= set(help_tokens)


def test_every_job_is_documented():
    repo_root = Path(__file__).parents[1]
    for doc_path in ("README.md", "docs/jobs.md"):
        text = (repo_root / doc_path).read_text(encoding="utf-8")
        assert [name for name in cli.get_jobs() if f"`{name}`" not in text] == []


def test_catalog_tables_persist_across_processes(spark, messy_shop, tmp_path):
    load_args = [
        "load_warehouse_tables",
        messy_shop,
        "--schema",
        "lasting",
        "--warehouse",
        "tables",
    ]
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    base_cmd = [sys.executable, "-m", "shoptrail"]
    subprocess.run(base_cmd + load_args, cwd=tmp_path, env=env, check=True, timeout=600)
    options = ["--taskid", DEFAULT_TASKID, "--output", str(tmp_path / "report")]
    assert (
        cli.main(["session_aggr_stat", f"catalog:lasting@{tmp_path}/tables", *options])
        == 0
    )
    assert_matches_sql(spark.read.parquet(options[-1]), messy_shop, SESSION_AGGR_STAT)
    assert spark.catalog.tableExists("lasting.user_info")


def test_page_flow_is_read_from_task_params(spark, command, tmp_path):
    command("page_conversion", "--task", TASK_JSON, "--reports", tmp_path)
    report = spark.read.parquet(str(tmp_path / "page_conversion"))
    assert_rows(report.select("step", "from_page", "to_page"), [(1, 0, 1), (2, 1, 2)])


def test_invalid_task_is_rejected_before_any_write(command, tmp_path, capsys):
    options = [
        "--task",
        '{"startDate": "2019-09-01"}',
        "--reports",
        tmp_path,
        "--quarantine",
        tmp_path,
    ]
    assert command("session_analysis_run", *options) == 2
    assert "bad_date" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_stream_accepts_destination_and_checkpoint_dirs(spark, command, tmp_path):
    options = ["--run", tmp_path / "tables", "--restart", tmp_path / "restart"]
    for attempt in ("first", "second"):
        command("ingest_ad_clicks", *options, "--output", tmp_path / attempt)
    first_count, second_count = (
        spark.read.parquet(str(tmp_path / name)).count() for name in ("first", "second")
    )
    assert first_count == second_count > 0
    assert (tmp_path / "restart" / "clicks" / "offsets").is_dir()


def test_checkpoint_dir_without_destination_is_rejected(command, tmp_path, capsys):
    with pytest.raises(SystemExit):
        command("ingest_ad_clicks", "--restart", tmp_path)
    assert "--restart needs --run" in capsys.readouterr().err


def test_naive_timestamps_are_parsed_as_utc(spark, command, tmp_path):
    range_args = ["--after", "2019-09-24 09:59:59", "--before", "2019-09-24 10:00:01"]
    command("slice_by_time", *range_args, "--output", tmp_path / "slices")
    result = spark.read.parquet(str(tmp_path / "slices")).filter(
        "session_id = 'copies'"
    )
    assert_rows(
        result.select("slice_name", "elapsed_seconds").distinct(), [("between", 1)]
    )
