"""Jobs that load, validate, clean and maintain the warehouse tables."""

import json
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, lit

from shoptrail.operators import cleaning, profiles, sessions
from shoptrail.operators.tasks import Task
from shoptrail.plans.inputs import (
    ACTION_LOG,
    SEPTEMBER,
    TYPED_ACTIONS,
    read_actions,
    read_users,
)
from shoptrail.sources import files
from shoptrail.sources.incremental import IncrementalTable
from shoptrail.sources.tables import (
    get_default_warehouse,
    ensure_database,
    read_with_schema_of,
    read_table,
    replace_folder,
    overwrite_table,
)
from shoptrail.workspace import new_temp_path, run_concurrently

WAREHOUSE_TABLES = (ACTION_LOG, "user_info", "product_info")


def load_warehouse_tables(
    spark: SparkSession,
    location: str,
    *,
    warehouse: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Overwrite the catalog's action, user and product tables with the raw inputs.

    All three input schemas are validated before any table is modified. Files are written under
    ``warehouse``, and the tables are registered in the catalog database ``schema``. Later commands
    can read them from the location ``catalog:SCHEMA@WAREHOUSE``, or ``catalog:SCHEMA`` if only a
    schema was given. Returns the row count, null count and total text length of every stored
    column, for load reconciliation.
    """
    inputs = {
        table: read_table(spark, location, table, exact=True)
        for table in WAREHOUSE_TABLES
    }
    if not warehouse:
        warehouse = (
            get_default_warehouse(spark, schema)
            if schema
            else new_temp_path(spark, "warehouse")
        )
    warehouse, schema = (
        files.qualify_path(spark, warehouse),
        schema or spark.catalog.currentDatabase(),
    )
    ensure_database(spark, schema, warehouse)

    def load_table(table: str) -> DataFrame:
        stored_df = overwrite_table(
            inputs[table], f"{schema}.{table}", f"{warehouse}/{table}.parquet"
        )
        return cleaning.column_totals(stored_df).select(
            lit(table).alias("table_name"), "*"
        )

    stats_dfs = run_concurrently(
        spark, *[partial(load_table, table) for table in WAREHOUSE_TABLES]
    )
    return reduce(lambda left, right: left.union(right), stats_dfs)


def scan_actions(
    spark: SparkSession,
    location: str,
    *,
    start: date = SEPTEMBER[0],
    end: date = SEPTEMBER[1],
) -> DataFrame:
    """Read the valid, typed actions in a range of log dates, pruning files outside the range."""
    return read_actions(spark, location, Task(start, end))


def scan_users(spark: SparkSession, location: str) -> DataFrame:
    """Read the user table, validating it against its declared schema."""
    return read_users(spark, location)


def normalize_actions(
    spark: SparkSession, location: str, *, destination: str | None = None
) -> DataFrame:
    """Write the typed action log partitioned by date, and quarantine invalid rows.

    Overwrites the ``actions`` and ``invalid_actions`` tables under ``destination``. If that is the
    input folder, other batch jobs can read the typed table from the location ``typed:FOLDER``.
    """
    raw_df = read_table(spark, location, ACTION_LOG)
    valid_df = cleaning.normalize_actions(raw_df)
    invalid_df = cleaning.rejected_actions(raw_df)
    destination = destination or new_temp_path(spark, "normalized")
    stored_df, _ = run_concurrently(
        spark,
        lambda: replace_folder(
            valid_df, f"{destination}/{TYPED_ACTIONS}.parquet", ["date"]
        ),
        lambda: replace_folder(invalid_df, f"{destination}/invalid_actions.parquet"),
    )
    return stored_df


def normalize_products(spark: SparkSession, location: str) -> DataFrame:
    """Normalize the product table by extracting the product status from its JSON column."""
    return cleaning.normalize_products(read_table(spark, location, "product_info"))


def action_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Count the action log's invalid, duplicate, late-arriving and orphaned rows."""
    tables = (ACTION_LOG, "user_info", "product_info", "city_info")
    return cleaning.quality_report(
        *[read_table(spark, location, table) for table in tables]
    )


def deduplicate_actions(
    spark: SparkSession, location: str, *, destination: str | None = None
) -> DataFrame:
    """Write the deduplicated raw actions, with their occurrence counts, to a new table.

    ``destination`` must not exist yet, so the job can never overwrite its own input.
    """
    deduped_df = cleaning.count_duplicates(read_table(spark, location, ACTION_LOG))
    destination = destination or new_temp_path(spark, "distinct_actions")
    deduped_df.write.mode("errorifexists").parquet(destination)
    return spark.read.schema(deduped_df.schema).parquet(destination)


def merge_daily_sessions(
    spark: SparkSession,
    location: str,
    *,
    destination: str | None = None,
    initial_until: date = SEPTEMBER[1],
) -> DataFrame:
    """Incrementally update the session table, one log date at a time.

    The initial load of a new table covers all dates through ``initial_until``; every other date
    gets its own batch. The ``merged_dates`` table, next to ``sessions`` in ``destination``, maps
    each date to its batch ID. A run reads only unmerged dates, which may arrive out of order, so a
    date must be complete in the log before the job processes it.
    """
    raw_df = read_table(spark, location, ACTION_LOG)
    destination = destination or new_temp_path(spark, "sessions")

    def summarize(df: DataFrame, *group_cols: str) -> DataFrame:
        summaries_df = sessions.summarize_sessions(
            cleaning.normalize_actions(df), group_cols
        )
        return summaries_df.drop(*sessions.SESSION_LIST_COLUMNS)

    def build_manifest(batch_by_date: dict[str, int]) -> DataFrame:
        map_col = from_json(lit(json.dumps(batch_by_date)), "map<string, bigint>")
        return spark.range(1).select(explode(map_col).alias("date", "batch"))

    sessions_table = IncrementalTable(
        f"{destination}/sessions", summarize(raw_df), sessions.merge_sessions
    )
    manifest_table = IncrementalTable(f"{destination}/merged_dates", build_manifest({}))
    # Dates are recorded before the merge, so a date counts as merged only if its batch committed.
    next_batch_id = sessions_table.next_batch()
    merged_dates = dict(
        manifest_table.read().filter(col("batch") < next_batch_id).collect()
    )

    unmerged_df = summarize(
        raw_df.filter(~col("date").isin(list(merged_dates))), "date"
    )
    staged_df = replace_folder(
        unmerged_df, new_temp_path(spark, "daily_sessions"), ["date"]
    )
    pending_dates = sorted(
        day for (day,) in staged_df.selectExpr("string(date)").distinct().collect()
    )
    initial_dates = [
        day
        for day in pending_dates
        if not next_batch_id and day <= initial_until.isoformat()
    ]
    batches = [initial_dates] * bool(initial_dates) + [
        [day] for day in pending_dates[len(initial_dates) :]
    ]
    if batches:
        planned_dates = {
            day: batch_id
            for batch_id, dates in enumerate(batches, next_batch_id)
            for day in dates
        }
        manifest_table.replace(
            manifest_table.next_batch(), build_manifest(merged_dates | planned_dates)
        )
    for batch_id, dates in enumerate(batches, next_batch_id):
        batch_df = staged_df.filter(col("date").between(dates[0], dates[-1]))
        sessions_table.apply(batch_id, sessions.merge_sessions(batch_df))
    return sessions_table.read()


def erase_deleted_users(
    spark: SparkSession, location: str, *, destination: str | None = None
) -> DataFrame:
    """Delete closed accounts' actions, including their guest activity, from a copy of the log.

    The copy is the ``log`` table under ``destination`` and is created on the first run. No older
    versions are kept: retained rows are staged in ``remaining`` and then overwrite the table.
    If a run is interrupted, the next one recovers from the staged data.
    """
    raw_df = read_table(spark, location, ACTION_LOG)
    closed_accounts_df = profiles.closed_accounts(
        read_table(spark, location, "user_changes")
    )
    destination = destination or new_temp_path(spark, "action_log")
    log_path = f"{destination}/log"
    staging_path = f"{destination}/remaining"
    if files.matches_size_marker(spark, staging_path):
        replace_folder(read_with_schema_of(raw_df, staging_path), log_path)
    elif not files.is_complete(spark, log_path):
        replace_folder(raw_df, log_path)

    log_df = read_with_schema_of(raw_df, log_path)
    if (
        files.exists(spark, staging_path)
        or not profiles.rows_of_users(log_df, closed_accounts_df).isEmpty()
    ):
        managed_folders = files.ManagedFolders(spark)
        managed_folders.write(
            profiles.without_users(log_df, closed_accounts_df), staging_path
        )
        files.write_size_marker(spark, staging_path)
        replace_folder(read_with_schema_of(raw_df, staging_path), log_path)
        managed_folders.discard(staging_path)
    return read_with_schema_of(raw_df, log_path)
