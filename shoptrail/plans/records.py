"""Jobs that import, update and export packed ``key=value`` session records."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import filters, packed, sessions, stats
from shoptrail.operators.tasks import Task
from shoptrail.plans.inputs import DEFAULT_TASK, read_actions, read_users
from shoptrail.sources.tables import read_table
from shoptrail.workspace import materialize, new_temp_path


def unpack_session_records(spark: SparkSession, location: str) -> DataFrame:
    """Parse the archive of packed session records into typed columns."""
    archive = read_table(spark, location, "session_archive")
    return packed.unpack_records(archive, "packed", packed.SESSION_FIELDS)


def update_packed_records(
    spark: SparkSession, location: str, *, key: str = "city", value: str = "undisclosed"
) -> DataFrame:
    """Overwrite one field in every archived record. By default, mask the city."""
    archive = read_table(spark, location, "session_archive")
    return packed.update_packed_records(archive, "packed", key, value)


def archived_session_counters(
    spark: SparkSession, location: str, *, start_age: int = 20, end_age: int = 50
) -> DataFrame:
    """Count archived sessions for users in an age range, using the main report's counter names."""
    records = unpack_session_records(spark, location)
    return stats.compute_session_counters(
        filters.filter_range(records, "age", start_age, end_age)
    )


def pack_sessions(
    spark: SparkSession,
    location: str,
    *,
    task: Task = DEFAULT_TASK,
    destination: str | None = None,
) -> DataFrame:
    """Export a task's sessions as packed records, one per line.

    Writes text files to ``records`` under ``destination``, overwriting any previous export.
    """
    actions = read_actions(spark, location, task)
    users = read_users(spark, location)
    filtered_actions = sessions.filter_actions_by_sessions(
        actions, filters.task_sessions(actions, users, task)
    )
    enriched_sessions = sessions.join_user_profile(
        sessions.summarize_sessions(filtered_actions), users
    )
    records = materialize(packed.pack_sessions(enriched_sessions))
    destination = destination or new_temp_path(spark, "packed_sessions")
    records.select("packed").write.mode("overwrite").text(f"{destination}/records")
    return records
