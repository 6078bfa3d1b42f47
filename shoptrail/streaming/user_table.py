"""Maintain the user table from its change data capture (CDC) stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.operators import profiles
from shoptrail.sources.incremental import IncrementalTable
from shoptrail.sources.schemas import PROFILE_COLUMNS
from shoptrail.streaming.run import StreamRun, merge_into_table

_SNAPSHOT_BATCH_ID = -1


def merge_user_changes(
    users: DataFrame, changes: DataFrame, run: StreamRun
) -> DataFrame:
    """Initialize the ``users`` table from a snapshot and merge the change stream into it.

    The table keeps each user's latest change, including delete tombstones, so an older change that
    arrives late has no effect. Changes of unknown types go to the ``unknown_changes`` table.
    """
    entries = profiles.change_entries(changes)
    table = IncrementalTable(run.path("users"), entries, profiles.last_entries)
    if table.last_batch() is None:
        table.replace(_SNAPSHOT_BATCH_ID, profiles.initial_entries(users))
    run.execute(
        users=merge_into_table(entries, table, profiles.last_entries),
        unknown_changes=run.appender(
            profiles.unknown_changes(changes), "unknown_changes"
        ),
    )
    last_change_id = col("change_id").alias("last_change_id")
    return (
        table.read()
        .filter("NOT deleted")
        .select("user_id", *PROFILE_COLUMNS, last_change_id)
    )
