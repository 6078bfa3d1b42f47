"""Approximate aggregation jobs that trade a small, known error for bounded memory."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from shoptrail.operators import sketches
from shoptrail.operators.ad_clicks import parse_clicks
from shoptrail.operators.joins import lookup_join
from shoptrail.plans.inputs import read_actions, read_sessions
from shoptrail.sources.incremental import IncrementalTable
from shoptrail.sources.tables import read_table
from shoptrail.workspace import materialize, new_temp_path


def approx_daily_visitors(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the distinct users and sessions per day and city."""
    return sketches.estimate_daily_visitors(read_actions(spark, location))


def approx_session_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the daily median and tail percentiles of visit length and step length."""
    return sketches.estimate_session_percentiles(read_sessions(spark, location))


def approx_frequent_keywords(
    spark: SparkSession, location: str, *, share: float = 0.0045
) -> DataFrame:
    """Find heavy-hitter search keywords without keeping a count for every long-tail keyword.

    The default finds every keyword with at least 0.5% of searches, and none with less than 0.4%.
    """
    return sketches.find_frequent_keywords(read_actions(spark, location), share)


def approx_ad_reach(
    spark: SparkSession, location: str, *, destination: str | None = None
) -> DataFrame:
    """Estimate each ad's daily and cumulative reach from persisted daily sketches.

    Each run merges new log files into the ``audiences`` table under ``destination``, so reach is
    retained after raw clicks are deleted, and late-arriving clicks count toward their event date.
    The ``loads`` table tracks ingested files by a checksum of their messages, so duplicate or moved
    files have no effect. A file rewritten with additional messages is treated as new.
    """
    messages = read_table(spark, location, "ad_click_log")
    checksum = bit_xor(xxhash64(*messages.columns)).alias("checksum")
    messages = messages.withColumn("file", col("_metadata.file_path"))
    source_files = materialize(
        messages.groupBy("file").agg(checksum, count("*").alias("messages"))
    )

    def build_sketches(df: DataFrame) -> DataFrame:
        return sketches.build_daily_ad_sketches(parse_clicks(df))

    destination = destination or new_temp_path(spark, "ad_audiences")
    loads = IncrementalTable(f"{destination}/loads", source_files.select("checksum"))
    audiences = IncrementalTable(
        f"{destination}/audiences",
        build_sketches(messages),
        sketches.merge_ad_audiences,
    )
    # If an interrupted run registered a batch without writing it, finish that batch separately first.
    for batch_id in itertools.count(audiences.next_batch()):
        new_files = source_files.join(
            loads.read(before=batch_id), "checksum", "left_anti"
        )
        if new_files.isEmpty():
            return sketches.estimate_ad_reach(audiences.read())
        batch_files = source_files.join(
            loads.apply(batch_id, new_files), "checksum", "left_semi"
        )
        batch_messages = lookup_join(
            messages, batch_files, "file", "left_semi", weight="messages"
        )
        audiences.apply(batch_id, build_sketches(batch_messages))


def approx_category_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Estimate how many users clicked either category, and how many clicked both, for each pair."""
    return sketches.estimate_category_overlap(read_actions(spark, location))
