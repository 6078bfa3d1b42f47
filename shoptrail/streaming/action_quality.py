"""Streaming data quality checks for the action log, aggregated by log date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, sha2, struct, to_json, unhex, when

from shoptrail.functions.times import is_valid_date, parse_date
from shoptrail.operators.cleaning import (
    count_duplicates,
    quality_counts,
    rejection_reason,
)
from shoptrail.operators.joins import is_small_lookup, lookup_join
from shoptrail.sources.incremental import IncrementalTable, sum_by_key
from shoptrail.streaming.lookups import filter_by_changed_keys
from shoptrail.streaming.run import StreamRun, foreach_batch
from shoptrail.workspace import (
    materialize,
    materialize_with_metrics,
    estimate_num_partitions,
)

UNKNOWN_DAY = "unknown"


def daily_quality(
    raw_df: DataFrame,
    users: DataFrame,
    products: DataFrame,
    cities: DataFrame,
    run: StreamRun,
) -> DataFrame:
    """Maintain the ``daily_quality`` table, with a ``row_count`` per ``filed_day`` and check.

    Duplicates share the same log date no matter how late they arrive, so the hashes of valid rows
    are partitioned by day and each batch looks for duplicates only in its own days' partitions.
    The other checks are row-level, so only hashes are shuffled to find duplicates, not full rows.
    """
    date_col = col("date")
    row_hash = unhex(sha2(to_json(struct(*raw_df.columns)), 256))
    derived_cols = {
        "filed_day": when(is_valid_date(date_col), date_col).otherwise(UNKNOWN_DAY),
        "day": parse_date(date_col),
        "digest": row_hash,
    }
    template_df = raw_df.withColumns(derived_cols)
    hashes_table = IncrementalTable(
        run.path("row_digests"), template_df.select("day", "digest"), cluster_by="day"
    )
    counts_table = IncrementalTable(
        run.path("daily_quality"),
        template_df.selectExpr("filed_day", "'' AS check_name", "0L AS row_count"),
        sum_by_key("filed_day", "check_name"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = batch_df.withColumns(derived_cols)
        valid_hash = when(rejection_reason().isNull(), col("digest"))
        hashes_df = materialize(
            enriched_df.select("filed_day", "day", valid_hash.alias("digest"))
        )
        deduped_df = count_duplicates(
            hashes_df.filter("digest IS NOT NULL"), "day", "digest", ranged=True
        )
        valid_df, metrics = materialize_with_metrics(
            deduped_df.drop("copies"), size=count("*")
        )
        num_partitions = estimate_num_partitions(valid_df.sparkSession, metrics["size"])
        seen_df = materialize(
            hashes_table.read(
                before=batch_id,
                within=valid_df,
                only=filter_by_changed_keys(valid_df, "digest"),
            )
        )
        # Each hash represents one distinct row, so its join weight is 1.
        seen_df = seen_df.select("digest", lit(1).alias("known"))
        unseen_df = lookup_join(
            valid_df,
            seen_df,
            "digest",
            "left_anti",
            weight="known",
            tasks=num_partitions,
        )
        inserted_df = hashes_table.apply(
            batch_id, unseen_df, num_partitions, in_place=is_small_lookup(seen_df)
        )

        # Count every valid row as a duplicate, then subtract one per hash inserted by this batch.
        days_df = hashes_df.select("filed_day").distinct()
        weighted_df = enriched_df.withColumn("copies", lit(1))
        checks_df = quality_counts(
            weighted_df, col("copies"), days_df, users, products, cities
        )
        adjustments_df = inserted_df.groupBy(
            col("day").cast("string").alias("filed_day")
        ).agg(lit("repeated").alias("check_name"), (-count("*")).alias("row_count"))
        counts_table.apply(
            batch_id,
            sum_by_key("filed_day", "check_name")(
                checks_df.unionByName(adjustments_df)
            ),
        )

    run.execute(daily_quality=foreach_batch(raw_df, process_batch))
    return counts_table.read()
