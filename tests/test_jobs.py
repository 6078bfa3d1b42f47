"""Test each job against its reference SQL, if any, on sample, messy and empty datasets."""

import importlib
import importlib.util
from functools import partial

import pytest

from shoptrail.cli import get_jobs
from shoptrail.operators.joins import BROADCAST_THRESHOLD_CONF
from shoptrail.plans.reports_sql import DEFAULT_TASKID
from tests.support import assert_matches_sql, settings

NO_BROADCAST_CONF = {BROADCAST_THRESHOLD_CONF: "-1"}


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def check(spark, folder, name):
    job = get_jobs()[name]
    options = (
        {"taskid": DEFAULT_TASKID} if "taskid" in (job.__kwdefaults__ or ()) else {}
    )
    result = job(spark, folder, **options)
    if get_reference_sql(job):
        assert_matches_sql(result, folder, get_reference_sql(job))
    else:
        assert result.toArrow().column_names == result.columns


@pytest.mark.parametrize(
    "name", [name for name, job in get_jobs().items() if get_reference_sql(job)]
)
def test_job_on_sample_data(spark, sample_shop, side_by_side):
    side_by_side(partial(check, spark, sample_shop(0.01)))


@pytest.mark.parametrize("name", get_jobs())
def test_job_on_messy_data_without_broadcast_joins(spark, messy_shop, side_by_side):
    with settings(spark, NO_BROADCAST_CONF):
        side_by_side(partial(check, spark, messy_shop))


@pytest.mark.parametrize("name", get_jobs())
def test_job_on_empty_tables(spark, empty_shop, side_by_side):
    side_by_side(partial(check, spark, empty_shop))
