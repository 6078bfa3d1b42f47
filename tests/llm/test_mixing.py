"""Tests for source mixing: word targets, sampled word counts and recursive quota splitting."""

from collections import Counter, defaultdict
from statistics import pvariance

import pytest
from pyspark.sql.functions import spark_partition_id

from shoptrail.llm.mixing import MixPlan, MixSettings, sample_blocks, split_quotas
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    split_words,
)
from tests.support import assert_rows, executed_plan, collect_rows

# One source has most of the rows, and two are too small for their weights.
SOURCES = ["hot"] * 30 + ["a"] * 8 + ["Z"] * 8 + ["tiny", None]
ROWS = [
    (n, "word " * (1 + n * 7 % 40), "en", SOURCES[n % len(SOURCES)])
    for n in range(2000)
]


def reference_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not capped:
            return sizes, targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_source_counts(tally_rows, input_rows):
    sizes, targets = reference_targets(input_rows)
    assert Counter((r.doc_id, r.size) for r in tally_rows) == Counter(
        (r[0], len(split_words(r[1]))) for r in input_rows
    )
    for source, target in targets.items():
        source_rows = [row for row in tally_rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copy_counts = [len(row.shards) for row in source_rows]
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)


def test_mix_meets_source_targets_per_shard_and_is_deterministic(spark):
    plan = MixPlan(documents(spark, ROWS), (1, 2, 3))
    tally_rows = plan.tally().collect()
    assert_source_counts(tally_rows, ROWS)
    assert "Python" not in executed_plan(plan.tally())

    mixed_rows = (
        MixPlan(documents(spark, ROWS[::-1]).repartition(5), (1, 2, 3))
        .documents()
        .collect()
    )
    assert Counter((r.doc_id, r.shard) for r in mixed_rows) == Counter(
        (r.doc_id, s) for r in tally_rows for s in r.shards
    )
    sizes, targets = reference_targets(ROWS)
    for shard in range(16):
        shard_rows = [row for row in mixed_rows if row.shard == shard]
        hot_word_count = sum(
            len(row.text.split()) for row in shard_rows if row.source == "hot"
        )
        assert sum(len(row.text.split()) for row in shard_rows) == pytest.approx(
            sizes.total() / 16, rel=0.25
        )
        assert hot_word_count == pytest.approx(targets["hot"] / 16, rel=0.45)
        assert (
            sum(a.source != b.source for a, b in zip(shard_rows, shard_rows[1:]))
            > len(shard_rows) / 2
        )


def test_shards_stay_unsplit_and_ordered_when_they_outnumber_partitions(spark):
    plan = MixPlan(documents(spark, ROWS), (1, 2, 3), MixSettings(shard_words=700))
    assignments = (
        plan.documents().select("shard", spark_partition_id().alias("task")).collect()
    )
    assert assignments == sorted(assignments)
    assert (
        len(set(assignments)) == plan.shards > 50
        and len({row.task for row in assignments}) == 16
    )


def test_applies_explicit_weights_and_sampling_fraction(spark):
    weights_df = spark.createDataFrame(
        [("hot", 1), ("a", 3), ("Z", 0), ("absent", 9)], ["source", "weight"]
    )
    tally_df = MixPlan(
        documents(spark, ROWS), weights_df, MixSettings(share=0.2)
    ).tally()
    words_per_weight = reference_targets(ROWS)[0].total() * 0.2 / 4
    expected = {
        "hot": words_per_weight,
        "a": 3 * words_per_weight,
        "Z": 0,
        "tiny": 0,
        None: 0,
    }
    assert dict(collect_rows(tally_df.groupBy("source").sum("taken"))) == pytest.approx(
        expected, abs=20
    )


def test_split_quotas_are_exact_and_disjoint_with_hypergeometric_variance(spark):
    quotas = {origin: 420 for origin in range(20)} | {20: 1, 21: 0}
    num_shards = 21
    shard_quotas_df = split_quotas(
        spark.createDataFrame(list(quotas.items()), "origin int, quota long"),
        num_shards,
        0,
    )
    samples = collect_rows(sample_blocks(shard_quotas_df, 0))
    blocks = defaultdict(list)
    for origin, block, _ in sorted(samples):
        blocks[origin].append(block)
    assert all(blocks[origin] == list(range(quota)) for origin, quota in quotas.items())
    assert sorted(Counter(shard for *_, shard in samples).values()) == [400] * 20 + [
        401
    ]
    block_counts = Counter(
        (origin, shard) for origin, _, shard in samples if origin < 20
    )
    assert pvariance(block_counts.values()) == pytest.approx(
        400 * 0.05 * 0.95 * 20 / 21, rel=0.25
    )


def test_handles_edge_case_documents(spark):
    plan = MixPlan(make_edge_case_documents(spark), (1, 2, 3))
    tally_rows = plan.tally().collect()
    assert_source_counts(tally_rows, EDGE_CASE_ROWS)
    rows_by_id = {row[0]: (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS}
    assert_rows(
        plan.documents(None),
        [rows_by_id[row.doc_id] for row in tally_rows for _ in row.shards],
    )


def test_corpus_without_words_produces_empty_mix(spark):
    tally_df = MixPlan(documents(spark, EDGE_CASE_ROWS[:3]), (1, 2, 3)).tally()
    assert_rows(tally_df.select("target", "taken", "shards"), [(0.0, 0, ())] * 3)
