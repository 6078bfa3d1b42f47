"""Tests for parsing analysis tasks from JSON."""

import json
import logging
from datetime import date

import pytest

from shoptrail.operators.tasks import InvalidTask, Task, parse_task
from shoptrail.plans import task_queue
from shoptrail.plans.inputs import read_task_sessions
from tests.support import append_rows, assert_rows, collect_rows

DATE_PARAMS = {"startDate": "2019-09-01", "endDate": "2019-09-30"}
DATE_RANGE = date(2019, 9, 1), date(2019, 9, 30)


def parse_task_with_params(spark, **params):
    return parse_task(spark, json.dumps({**DATE_PARAMS, **params}))


def test_parses_all_params(spark):
    task = parse_task_with_params(
        spark,
        startAge=20,
        endAge="50",
        professionals="a,,b ",
        cities="苔舟",
        sex="m,f",
        keywords="it's",
        categoryIds=",05,5",
        targetPageFlow="3,1",
    )
    assert task == Task(
        *DATE_RANGE, 20, 50, ("a", "b "), ("苔舟",), "m,f", ("it's",), (5, 5), (3, 1)
    )


def test_preserves_original_text_of_numeric_literals(spark):
    json_fragment = (
        r'"sex": 1.50, "cities": 1e2, "keywords": "a\\\"1", "professionals": -0}'
    )
    task = parse_task(spark, json.dumps(DATE_PARAMS).replace("}", f", {json_fragment}"))
    assert task == Task(*DATE_RANGE, None, None, ("-0",), ("1e2",), "1.50", ('a\\"1',))


def test_warns_on_single_age_bound_after_many_invalid_tasks(spark, tmp_path, caplog):
    task_params = ["junk"] * 30 + [json.dumps({**DATE_PARAMS, "endAge": 50})]
    rows = [dict(task_id=n, task_params=text) for n, text in enumerate(task_params)]
    shop = append_rows(tmp_path, analysis_tasks=rows)
    with caplog.at_level(logging.WARNING):
        task_queue.validate_tasks(spark, shop, destination=shop)
    assert "Task 30: only one age bound" in caplog.text and "(one of 30)" in caplog.text
    assert spark.read.parquet(f"{shop}/findings").count() == 31


def test_treats_missing_null_and_empty_params_as_unset(spark):
    assert parse_task_with_params(
        spark, sex=None, cities="", startAge="", endAge=None
    ) == Task(*DATE_RANGE)


def test_ignores_single_age_bound_with_warning(spark, caplog):
    with caplog.at_level(logging.WARNING):
        assert parse_task_with_params(spark, startAge=20) == Task(*DATE_RANGE)
    assert "only one age bound" in caplog.text


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ("{startDate: 1}", "bad_json"),
        (json.dumps(DATE_PARAMS) + "}", "bad_json"),
        ('{"startDate": "2019-09-01"}', "bad_date"),
        (json.dumps({**DATE_PARAMS, "endDate": "2019-02-29"}), "bad_date"),
        (json.dumps({**DATE_PARAMS, "startAge": "twenty"}), "bad_number"),
        (json.dumps({**DATE_PARAMS, "categoryIds": "1,x"}), "bad_number"),
    ],
)
def test_invalid_task_raises_with_error_code(spark, text, problem):
    with pytest.raises(InvalidTask, match=problem):
        parse_task(spark, text)


@pytest.mark.parametrize("flow", ["", "1", "1,two"])
def test_invalid_page_flow_raises_only_when_required(spark, flow):
    task = parse_task_with_params(spark, targetPageFlow=flow)
    with pytest.raises(InvalidTask, match="targetPageFlow"):
        task.required_page_flow()


def test_queue_selects_same_sessions_as_individual_tasks(spark, messy_shop):
    queue_rows = collect_rows(task_queue.filter_sessions_per_task(spark, messy_shop))
    params_by_task = dict(
        collect_rows(spark.read.parquet(f"{messy_shop}/analysis_tasks.parquet"))
    )
    for task_id in {row[0] for row in queue_rows}:
        sessions_df = read_task_sessions(
            spark, messy_shop, parse_task(spark, params_by_task[task_id])
        )
        assert_rows(
            sessions_df.select("session_id", "user_id", "visit_length", "step_length"),
            [row[1:] for row in queue_rows if row[0] == task_id],
        )


def test_queue_reports_invalid_tasks_and_is_idempotent(
    spark, messy_shop, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        for _ in range(2):
            report_df = task_queue.session_aggr_stat_per_task(
                spark, messy_shop, destination=str(tmp_path)
            )
    invalid_df = spark.read.parquet(str(tmp_path / "invalid_tasks"))
    all_tasks_df = spark.read.parquet(f"{messy_shop}/analysis_tasks.parquet").select(
        "task_id"
    )
    assert_rows(
        report_df.select("task_id").union(invalid_df.select("task_id")),
        collect_rows(all_tasks_df),
    )
    assert "Task 3: only one age bound" in caplog.text
    assert "Task 6: bad_number" in caplog.text
