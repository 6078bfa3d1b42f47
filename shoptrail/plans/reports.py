"""Session reports for a task. Each is saved to a report table under the run's ``taskid``.

A new ``taskid`` is generated if none is provided. Pass an existing one to retry that run.
"""

import logging
import uuid
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_add, lit

from shoptrail.functions.times import date_literal
from shoptrail.operators import (
    cleaning,
    filters,
    pages,
    rankings,
    sampling,
    sessions,
    stats,
)
from shoptrail.operators.tasks import Task
from shoptrail.plans.inputs import (
    ACTION_LOG,
    DEFAULT_SEED,
    DEFAULT_TASK,
    read_actions,
    read_task_sessions,
    read_users,
)
from shoptrail.plans.warehouse import load_warehouse_tables
from shoptrail.sources.embedded import can_embed_database, embedded_database
from shoptrail.sources.reports import (
    DatabaseReportStore,
    FolderReports,
    ReportStore,
    validate_taskid,
)
from shoptrail.sources.tables import (
    CATALOG_PREFIX,
    TYPED_PREFIX,
    read_table,
    overwrite_partitions,
)
from shoptrail.workspace import materialize, new_temp_path, run_concurrently

TOP_CATEGORIES = 10
TOP_SESSIONS = 10
SESSIONS_DRAWN_PER_DAY = 20
OCTOBER_TASK = replace(
    DEFAULT_TASK, start_date=date(2019, 10, 1), end_date=date(2019, 10, 31)
)

log = logging.getLogger(__name__)


def session_aggr_stat(
    spark: SparkSession,
    location: str,
    *,
    task: Task = DEFAULT_TASK,
    taskid: str | None = None,
    reports: ReportStore | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Count a task's sessions and compute the share in each visit-length and step-length bucket.

    The result is saved to the ``session_aggr_stat`` table in ``reports``, which defaults to an
    embedded database when Spark runs in a single process and to the shared directory otherwise.
    Invalid rows in the task's date range go to the ``invalid_actions`` table under ``quarantine``.
    Rows whose date cannot be assigned to any range are left to ``normalize_actions``.
    """
    taskid = _resolve_taskid(taskid)
    if not reports and can_embed_database(spark):
        log.warning(
            "No report store is named, so the report is gone when this process ends"
        )
        reports = DatabaseReportStore(embedded_database(spark))
    report = stats.session_aggr_stat(read_task_sessions(spark, location, task))
    saved_report, _ = run_concurrently(
        spark,
        lambda: _resolve_report_store(spark, reports).save(
            "session_aggr_stat", taskid, report
        ),
        lambda: _quarantine_invalid_rows(spark, location, task, taskid, quarantine),
    )
    return saved_report


def report_from_catalog(
    spark: SparkSession,
    location: str,
    *,
    task: Task = DEFAULT_TASK,
    next_task: Task = OCTOBER_TASK,
    warehouse: str | None = None,
    schema: str = "shop",
    reports: ReportStore | None = None,
) -> DataFrame:
    """Load the catalog, then run the report from it twice for ``task`` and once for ``next_task``.

    Chains ``load_warehouse_tables`` and ``session_aggr_stat``, which are also standalone commands.
    Each run receives only its task, the catalog and the store, and generates its own ``taskid``.
    The three result rows are read back from the store, which retains rows from earlier runs.
    """
    warehouse = warehouse or new_temp_path(spark, "warehouse")
    store = _resolve_report_store(spark, reports)
    load_warehouse_tables(spark, location, warehouse=warehouse, schema=schema)
    catalog = f"{CATALOG_PREFIX}{schema}@{warehouse}"
    runs = [
        session_aggr_stat(spark, catalog, task=run_task, reports=store).selectExpr(
            f"{run_no} AS run_no", "*"
        )
        for run_no, run_task in enumerate([task, task, next_task], 1)
    ]
    return reduce(lambda a, b: a.union(b), runs)


def session_random_extract(
    spark: SparkSession,
    location: str,
    *,
    task: Task = DEFAULT_TASK,
    taskid: str | None = None,
    reports: ReportStore | None = None,
    per_day: int = SESSIONS_DRAWN_PER_DAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly sample a task's sessions per day, stratified by hour in proportion to traffic."""
    actions = read_actions(spark, location, task)
    filtered_sessions = filters.task_sessions(
        actions, read_users(spark, location), task
    )
    sample = sampling.session_random_extract(actions, filtered_sessions, per_day, seed)
    return _resolve_report_store(spark, reports).save(
        "session_random_extract", _resolve_taskid(taskid), sample
    )


def top_categories(
    spark: SparkSession,
    location: str,
    *,
    task: Task = DEFAULT_TASK,
    taskid: str | None = None,
    reports: ReportStore | None = None,
) -> DataFrame:
    """Rank the top ten categories by clicks, orders and payments in a task's sessions."""
    ranked_categories = rankings.top_categories(
        _read_session_category_counts(spark, location, task), TOP_CATEGORIES
    )
    return _resolve_report_store(spark, reports).save(
        "top_categories", _resolve_taskid(taskid), ranked_categories
    )


def top_sessions_per_category(
    spark: SparkSession,
    location: str,
    *,
    task: Task = DEFAULT_TASK,
    taskid: str | None = None,
    reports: ReportStore | None = None,
) -> DataFrame:
    """Rank the top ten sessions by click count for each of a task's top categories."""
    top_sessions = _get_top_sessions(
        _read_session_category_counts(spark, location, task)
    )
    return _resolve_report_store(spark, reports).save(
        "top_sessions_per_category", _resolve_taskid(taskid), top_sessions
    )


def session_detail(
    spark: SparkSession,
    location: str,
    *,
    task: Task = DEFAULT_TASK,
    taskid: str | None = None,
    reports: ReportStore | None = None,
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Export all actions of the selected sessions for report drill-down.

    ``chosen`` is any DataFrame with a ``sessionid`` column, such as a random sample. It defaults
    to the most active sessions in the task's top categories.
    """
    if chosen is None:
        chosen = _get_top_sessions(_read_session_category_counts(spark, location, task))
    detail = _get_session_detail(read_actions(spark, location, task), chosen)
    return _resolve_report_store(spark, reports).save(
        "session_detail", _resolve_taskid(taskid), detail
    )


def page_conversion(
    spark: SparkSession,
    location: str,
    *,
    task: Task = DEFAULT_TASK,
    taskid: str | None = None,
    reports: ReportStore | None = None,
) -> DataFrame:
    """Compute the conversion rate between each pair of adjacent pages in a task's page flow."""
    page_flow = task.required_page_flow()
    filtered_sessions = read_task_sessions(spark, location, task)
    rates = pages.page_conversion(
        read_actions(spark, location, task), filtered_sessions, page_flow
    )
    return _resolve_report_store(spark, reports).save(
        "page_conversion", _resolve_taskid(taskid), rates
    )


def session_analysis_run(
    spark: SparkSession,
    location: str,
    *,
    task: Task = DEFAULT_TASK,
    taskid: str | None = None,
    reports: ReportStore | None = None,
    quarantine: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a task's five session reports under one ``taskid`` and return the saved row counts.

    The task's sessions and both rankings are computed once and reused. Retries are idempotent:
    rerunning an interrupted run with the same ``taskid`` completes every table without duplicates.
    """
    taskid, store = _resolve_taskid(taskid), _resolve_report_store(spark, reports)
    actions = read_actions(spark, location, task)
    filtered_sessions = filters.task_sessions(
        actions, read_users(spark, location), task
    )
    filtered_sessions = materialize(
        filtered_sessions.select(
            "session_id", "start_time", "visit_length", "step_length"
        )
    )
    saved_reports: dict[str, DataFrame] = {}

    def save_report(table: str, df: DataFrame) -> DataFrame:
        saved_reports[table] = store.save(table, taskid, df)
        return saved_reports[table]

    def save_sample() -> None:
        sample = sampling.session_random_extract(
            actions, filtered_sessions, SESSIONS_DRAWN_PER_DAY, seed
        )
        save_report("session_random_extract", sample)

    def save_rankings() -> None:
        category_counts = _read_session_category_counts(spark, location, task)
        ranked_categories = save_report(
            "top_categories", rankings.top_categories(category_counts, TOP_CATEGORIES)
        )
        top_sessions = rankings.top_sessions_per_category(
            category_counts, ranked_categories, TOP_SESSIONS
        )
        save_report(
            "session_detail",
            _get_session_detail(
                actions, save_report("top_sessions_per_category", top_sessions)
            ),
        )

    run_concurrently(
        spark,
        save_rankings,
        save_sample,
        partial(
            save_report, "session_aggr_stat", stats.session_aggr_stat(filtered_sessions)
        ),
        partial(_quarantine_invalid_rows, spark, location, task, taskid, quarantine),
    )
    row_counts = [
        df.agg(lit(table), lit(taskid), count("*"))
        for table, df in sorted(saved_reports.items())
    ]
    return reduce(lambda a, b: a.union(b), row_counts).toDF(
        "table_name", "taskid", "row_count"
    )


def backfill_daily_session_stat(
    spark: SparkSession,
    location: str,
    *,
    task: Task = DEFAULT_TASK,
    destination: str | None = None,
) -> DataFrame:
    """Backfill the main report for each day in a task's date range, partitioned by date.

    All days are computed in a single scan. Only partitions within the range are overwritten.
    """
    actions = read_actions(spark, location, task).withColumn("report_date", col("date"))
    daily_sessions = filters.task_sessions(
        actions, read_users(spark, location), task, by=["report_date"]
    )
    start_date = date_literal(task.start_date)
    end_date = date_literal(task.end_date)
    date_spine = spark.range((task.end_date - task.start_date).days + 1).select(
        date_add(start_date, col("id").cast("int")).alias("report_date")
    )
    path = destination or new_temp_path(spark, "daily_session_stat")
    saved_report = overwrite_partitions(
        stats.compute_session_stats_by_group(daily_sessions, date_spine),
        path,
        ["report_date"],
    )
    return saved_report.filter(col("report_date").between(start_date, end_date))


def visit_length_histogram(
    spark: SparkSession, location: str, *, task: Task = DEFAULT_TASK
) -> DataFrame:
    """Count a task's sessions in the nine visit-length buckets."""
    return stats.build_visit_length_histogram(read_task_sessions(spark, location, task))


def step_length_histogram(
    spark: SparkSession, location: str, *, task: Task = DEFAULT_TASK
) -> DataFrame:
    """Count a task's sessions in the six action-count buckets."""
    return stats.build_step_length_histogram(read_task_sessions(spark, location, task))


def count_by_key(
    spark: SparkSession, location: str, *, task: Task = DEFAULT_TASK
) -> DataFrame:
    """Compute the named counters for a task's main report, in the same format as the archive's."""
    return stats.compute_session_counters(read_task_sessions(spark, location, task))


def session_stat_by_segment(
    spark: SparkSession, location: str, *, task: Task = DEFAULT_TASK
) -> DataFrame:
    """Compare a task's sessions across sex, profession and city, with all subtotals."""
    return stats.compute_stats_by_segment(read_task_sessions(spark, location, task))


def sampled_session_stat(
    spark: SparkSession,
    location: str,
    *,
    task: Task = DEFAULT_TASK,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the main report's bucket shares from a sample of sessions."""
    actions = sampling.sample_whole_sessions(
        read_actions(spark, location, task), fraction, seed
    )
    return sampling.compute_sample_shares(
        filters.task_sessions(actions, read_users(spark, location), task)
    )


def _resolve_taskid(taskid: str | None) -> str:
    if taskid is None:
        taskid = str(uuid.uuid4())
        log.info("To retry this run, give it the taskid %s", taskid)
    validate_taskid(taskid)
    return taskid


def _resolve_report_store(
    spark: SparkSession, reports: ReportStore | None
) -> ReportStore:
    return reports or FolderReports(new_temp_path(spark, "reports"))


def _quarantine_invalid_rows(
    spark: SparkSession, location: str, task: Task, taskid: str, quarantine: str | None
) -> None:
    if location.startswith(TYPED_PREFIX):
        # The reports read the typed table; the job that wrote it already quarantined invalid rows.
        return
    raw_actions = read_table(spark, location, ACTION_LOG)
    invalid_actions = cleaning.rejected_actions(
        cleaning.scan_actions(raw_actions, task.start_date, task.end_date)
    )
    path = quarantine or new_temp_path(spark, "quarantine")
    FolderReports(path).save("invalid_actions", taskid, invalid_actions)


def _read_session_category_counts(
    spark: SparkSession, location: str, task: Task
) -> DataFrame:
    actions = read_actions(spark, location, task)
    return rankings.session_tallies(actions, read_users(spark, location), task)


def _get_top_sessions(category_counts: DataFrame) -> DataFrame:
    ranked_categories = rankings.top_categories(category_counts, TOP_CATEGORIES)
    return rankings.top_sessions_per_category(
        category_counts, ranked_categories, TOP_SESSIONS
    )


def _get_session_detail(actions: DataFrame, chosen: DataFrame) -> DataFrame:
    return sessions.session_detail(
        actions, chosen.select(col("sessionid").alias("session_id"))
    )
