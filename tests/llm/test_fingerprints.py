"""Tests for SimHash, both Hamming searches and clustering against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from shoptrail.llm import jobs
from shoptrail.llm.components import connected_components
from shoptrail.llm.hamming import IndexTable
from shoptrail.llm.near_duplicates import (
    deletion_variant_tables,
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from shoptrail.llm.simhash import (
    to_hex,
    find_similar_fingerprints,
    permuted_block_tables,
    simhash,
    with_neighbors,
)
from shoptrail.operators.joins import BROADCAST_THRESHOLD_CONF
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_edge_case_documents,
)
from tests.support import assert_rows, collect_rows, settings


def reference_simhash(text, shingle_size, weight_fn):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    shingle_counts = Counter(
        xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42) for i in starts
    )
    bit_sums = [
        sum(
            weight_fn(n) * (shingle_hash >> bit & 1 or -1)
            for shingle_hash, n in shingle_counts.items()
        )
        for bit in range(64)
    ]
    return sum((bit_sum > 0) << bit for bit, bit_sum in enumerate(bit_sums))


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_clustered_fingerprints():
    """Generate sparse clusters, a long chain, and a dense cluster that varies in only ten bits."""
    rng, fingerprints = random.Random(0), [(1 << bits) - 1 for bits in range(0, 65, 2)]
    for _ in range(30):
        center = rng.getrandbits(64)
        fingerprints += [
            center ^ sum(1 << n for n in rng.sample(range(64), k))
            for k in (0, 1, 2, 2, 3, 4)
        ]
    varying_bits = rng.sample(range(64), 10)
    fingerprints += [
        center ^ sum(rng.getrandbits(1) << n for n in varying_bits) for _ in range(150)
    ]
    return [value - (value >> 63 << 64) for value in fingerprints]


@pytest.mark.parametrize("radius", range(4))
def test_index_tables_cover_all_differences_within_radius(radius):
    def count_matching_tables(tables, diff_mask):
        return sum(
            not t.key & diff_mask and all(mask & diff_mask for mask in t.differing)
            for t in tables
        )

    rng = random.Random(0)
    block_tables = permuted_block_tables(IndexTable(), radius)
    variant_tables = deletion_variant_tables(IndexTable(), radius)
    for _ in range(3000):
        diff_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, radius))
        )
        assert count_matching_tables(block_tables, diff_mask) == 1
        assert 1 <= count_matching_tables(variant_tables, diff_mask) <= radius // 2 + 1


@pytest.mark.parametrize("bucket_limit", [2048, 30])
def test_block_tables_find_each_similar_pair_once(spark, bucket_limit):
    fingerprints = make_clustered_fingerprints()
    df = spark.createDataFrame(
        [(value,) for value in [*fingerprints, None]], "fingerprint long"
    )
    pairs = [
        (a, b, distance(a, b)) for a, b in combinations(sorted(set(fingerprints)), 2)
    ]
    assert_rows(
        find_similar_fingerprints(df, 3, bucket_limit),
        [pair for pair in pairs if pair[2] <= 3],
    )


def test_neighbor_counts(spark):
    fingerprints = make_clustered_fingerprints()
    df = spark.createDataFrame(
        [(value, 1) for value in [*fingerprints, None]], "fingerprint long, row int"
    )
    expected = [
        (
            a,
            1,
            fingerprints.count(a) - 1,
            sum(0 < distance(a, b) <= 3 for b in {*fingerprints}),
        )
        for a in fingerprints
    ]
    assert_rows(with_neighbors(df), [*expected, (None, 1, 0, 0)])
    assert_rows(with_neighbors(df.limit(0)), [])


@pytest.mark.parametrize(("bucket_limit", "broadcast"), [(2048, "-1"), (16, "10m")])
def test_clustering_preserves_connectivity_in_skewed_buckets(
    spark, bucket_limit, broadcast
):
    fingerprints = dict(enumerate(make_clustered_fingerprints()))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    df = spark.createDataFrame(
        list(fingerprints.items()), "member long, fingerprint long"
    )
    with settings(spark, {BROADCAST_THRESHOLD_CONF: broadcast}):
        result = cluster_fingerprints(df, 2, bucket_limit).select("member", "leader")
        assert_rows(
            result, list(reference_connected_components(fingerprints, edges).items())
        )


def test_connected_components_spanning_multiple_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, -n) for n in range(2, 100)]
        + [(500, 501)]
    )
    result = dict(
        collect_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"), 100)
        )
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert result.keys() == expected.keys()
    assert (
        len({(result[node], expected[node]) for node in result})
        == len(set(result.values()))
        == 3
    )


def test_weighted_simhash_handles_edge_case_documents(spark):
    result = make_edge_case_documents(spark).select(
        "doc_id", to_hex(simhash(col("text")))
    )
    assert_rows(
        result,
        [
            (doc_id, f"{reference_simhash(text, 2, int.bit_length):016x}")
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ],
    )


def test_near_duplicate_groups_handles_edge_case_documents(spark):
    result = near_duplicate_groups(make_edge_case_documents(spark))
    assert_rows(
        result.withColumn("fingerprint", to_hex(col("fingerprint"))),
        [
            (
                doc_id,
                f"{reference_simhash(text, 3, int):016x}",
                {2: 1, 3: 1, 8: 7}.get(doc_id, doc_id),
            )
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ],
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    expected = {
        (*row, *CONFLICTING_COLUMNS)
        for row in EDGE_CASE_ROWS
        if row[0] not in (2, 3, 8)
    }
    assert_rows(drop_near_duplicates(make_edge_case_documents(spark)), list(expected))


def test_near_duplicates_match_brute_force_on_sample_corpus(spark, sample_shop):
    texts = collect_rows(jobs.read(spark, sample_shop(0.001)).select("doc_id", "text"))
    fingerprints = {doc_id: reference_simhash(text, 3, int) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    ]
    assert edges
    assert_rows(jobs.near_duplicates(spark, sample_shop(0.001)), expected)
