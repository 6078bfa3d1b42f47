"""Tests for globally ordered operations against sequential reference implementations."""

from bisect import bisect_left
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, collect_list, lit

from shoptrail.llm.frames import (
    search_sorted,
    range_partition_with_overlap,
    add_running_totals,
)
from tests.support import assert_rows


@pytest.mark.parametrize("count", [0, 9, 300])
def test_running_totals_match_sequential_sum_with_tied_sort_keys(spark, count):
    df = spark.range(count).selectExpr("if(id % 3 = 0, 100, id) AS value")
    result, totals = add_running_totals(
        df, ["value"], before=col("value"), place=lit(1)
    )
    values = sorted(100 if n % 3 == 0 else n for n in range(count))
    assert_rows(result, list(zip(values, accumulate(values, initial=0), range(count))))
    assert totals == {"before": sum(values), "place": count}


def test_search_sorted_matches_bisect_left(spark):
    boundary_lists = [[], [3], [1, 3, 3, 7], list(range(0, 9, 2))]
    result = spark.range(10).select(
        "id", *[search_sorted(boundaries, col("id")) for boundaries in boundary_lists]
    )
    assert_rows(
        result,
        [
            (n, *(bisect_left(boundaries, n) for boundaries in boundary_lists))
            for n in range(10)
        ],
    )


def test_range_partitions_preserve_neighbors_even_when_smaller_than_overlap(spark):
    neighbor_ids = collect_list("id").over(
        Window.partitionBy("range").orderBy("id").rowsBetween(-3, 3)
    )
    for count in (1, 11, 100):
        partitioned_df = range_partition_with_overlap(spark.range(count), "id", 3)
        result = (
            partitioned_df.withColumn("nearby", neighbor_ids)
            .filter("NOT is_guest")
            .select("id", "nearby")
        )
        assert partitioned_df.filter("is_guest").count() <= 7 * 2 * 3
        assert_rows(
            result,
            [(n, tuple(range(max(n - 3, 0), min(n + 4, count)))) for n in range(count)],
        )
