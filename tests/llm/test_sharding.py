"""Tests for minimax sharding, checked against dynamic programming over all contiguous splits."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from xxhash import xxh64_intdigest

from shoptrail.llm import sharding
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import assert_rows


def optimal_max_shard_size(sizes, num_shards):
    prefix_sums = list(accumulate(sizes, initial=0))
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            min(max(best[split], total - prefix_sums[split]) for split in range(i + 1))
            for i, total in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_sharding_invariants(spark, texts, num_shards):
    """Shard the texts, assert the invariants and return the sorted shard sizes in bytes."""
    assignments = sharding.assign_shards(
        documents(spark, list(enumerate(texts))), num_shards
    ).collect()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    group_sizes = Counter()
    for row in assignments:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        group_sizes[
            xxh64_intdigest(texts[row.doc_id].encode(), 42) ^ 2**63, row.shard
        ] += row.size
    assert sorted(row.doc_id for row in assignments) == list(range(len(texts)))
    assert len(group_sizes) == len(set(texts))
    assert sorted(shard_sizes) == list(range(min(num_shards, len(group_sizes))))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        [group_sizes[key] for key in sorted(group_sizes)], num_shards
    )
    return sorted(shard_sizes.values())


@pytest.mark.parametrize("lookaround", [64, 1])
def test_minimizes_largest_shard_size(spark, monkeypatch, lookaround):
    monkeypatch.setattr(sharding, "_LOOKAROUND", lookaround)
    rng = random.Random(lookaround)
    texts = [f"{n} " + "é" * int(rng.lognormvariate(4, 1)) for n in range(300)]
    assert_sharding_invariants(spark, texts + texts[:40], 16)


def test_skewed_group_leaves_other_shards_balanced(spark):
    *others, largest = assert_sharding_invariants(
        spark, [f"text {n % 3 and n:03}" for n in range(450)], 16
    )
    assert largest == 150 * 9 and max(others) <= 22 * 9


@pytest.mark.parametrize(("groups", "shards"), [(17, 16), (3, 16), (5, 1)])
def test_equal_sized_groups_use_as_many_shards_as_possible(spark, groups, shards):
    assert_sharding_invariants(spark, [f"{n:02}" for n in range(groups)], shards)


def test_writes_edge_case_documents_without_data_loss(spark, tmp_path):
    sharding.write_shards(make_edge_case_documents(spark), str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    encoded_texts = [(row[1] or "").encode() for row in EDGE_CASE_ROWS]
    assert_rows(
        written_df.select("doc_id", "text", "size", "text_crc32", "group"),
        [
            (*row[:2], len(text) + 1, zlib.crc32(text), "group")
            for row, text in zip(EDGE_CASE_ROWS, encoded_texts)
        ],
    )
    assert written_df.select("shard", "slot").distinct().count() == len(EDGE_CASE_ROWS)
    assert_rows(sharding.assign_shards(documents(spark, [])), [])
