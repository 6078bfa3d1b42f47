"""Tests for tokenization, scheduling and packing, using the reference tokenizer and round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoptrail.llm import jobs, tokens
from shoptrail.llm.packing import PackSettings, pack_documents, assemble_sequences
from shoptrail.llm.round_robin import DeficitRoundRobin
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, collect_rows


def reference_token_ids(texts, path=None):
    tokenizer = Tokenizer.from_file(path or jobs.resolve_tokenizer_path())
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for text in texts
    ]


def reassemble_token_ids(pieces, group_col, offset_col):
    """Return the token IDs of each document or sequence, asserting its pieces are contiguous."""
    token_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert (
            piece[offset_col] == len(token_ids[piece[group_col]])
            and len(piece.ids) == 4 * piece.length > 0
        )
        token_ids[piece[group_col]] += np.frombuffer(piece.ids, "<u4").tolist()
    return token_ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 5000)
    rng = random.Random(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        *" \n\n  \t\r.,.,'sab1é\x00\x1c\x85\xa0 語😀<",
        "<|endoftext|>",
        "'ll",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    texts += [
        None,
        "",
        "a" * 9000,
        *(f"a{char}b {char * 2}1 " for char in map(chr, range(0x300))),
    ]
    vocabulary = tokens.Vocabulary.load(path, 1)
    actual = [
        tuple(np.frombuffer(ids, vocabulary.id_type))
        for _, batch in tokens.TextEncoder(vocabulary).encode(pa.array(texts))
        for ids in batch.to_pylist()
    ]
    assert actual == reference_token_ids(texts, path)


@pytest.mark.parametrize(
    ("min_run", "windows_per_run"), [(1, 7), (1, 1000), (16, 7), (16, 1000)]
)
def test_deficits_are_bounded_across_windows_and_runs(min_run, windows_per_run):
    lengths = [30_001, 9000, 8000, 700, 35, 1]
    scheduler = DeficitRoundRobin(lengths, lengths, 256, min_run)
    run_starts = range(0, scheduler.windows, windows_per_run)
    allocations = np.array(
        [
            window
            for start in run_starts
            for window in scheduler.run(start, start + windows_per_run)
        ]
    )
    assert allocations.sum(axis=0).tolist() == lengths and set(
        allocations.sum(axis=1)[:-1]
    ) == {256}
    cumulative_targets = np.outer(allocations.sum(axis=1).cumsum(), lengths) / sum(
        lengths
    )
    assert np.abs(allocations.cumsum(axis=0) - cumulative_targets).max() <= min_run + 1


def test_windows_follow_weights_until_source_is_exhausted(spark):
    rows = [(n, generate_text(n), "en", ["a", "b", None][n % 3]) for n in range(60)]
    settings = PackSettings(length=128, min_run=1, windows_per_task=5)
    pieces_df = pack_documents(
        documents(spark, rows),
        jobs.resolve_tokenizer_path(),
        {"a": 1, None: 2},
        settings=settings,
    )
    windows = collect_rows(
        pieces_df.groupBy("sequence_id").pivot("source", ["a", "b", None]).sum("length")
    )
    token_counts = [window[1:] for window in sorted(windows)]
    assert set(token_counts[:40]) == {(32, 32, 64)} and set(token_counts[-20:-10]) == {
        (64, 64, None)
    }


@pytest.mark.parametrize("weights", [None, {"a": 1, "e": 2, "f": 3, None: 2}])
def test_shared_queue_preserves_source_proportions(spark, weights):
    sources = ["a", "b", "c", "d", "e", "f", None]
    doc_sources = [
        source
        for source in sources
        for _ in range(130 if source in ("a", "b") else 100)
    ]
    docs_df = documents(
        spark,
        [
            (n, generate_text(0, 8), "en", source)
            for n, source in enumerate(doc_sources)
        ],
    )
    settings = PackSettings(length=128, min_run=1, max_queues=2)
    pieces = pack_documents(
        docs_df, jobs.resolve_tokenizer_path(), weights, settings=settings
    ).collect()
    tokens_per_doc = pieces[0].doc_tokens
    assert sum(piece.length for piece in pieces) == tokens_per_doc * len(doc_sources)

    rates = (
        {source: weights.get(source, 1) for source in sources}
        if weights
        else Counter(doc_sources)
    )
    for num_windows in (10, 20, 30):
        for source, rate in rates.items():
            token_count = sum(
                p.length
                for p in pieces
                if p.source == source and p.sequence_id < num_windows
            )
            assert token_count == pytest.approx(
                128 * num_windows * rate / sum(rates.values()), abs=tokens_per_doc
            )


def test_edge_case_documents_round_trip_through_pieces_and_sequences(spark):
    settings = PackSettings(length=100, max_queues=3, windows_per_task=64)
    pieces_df = pack_documents(
        make_edge_case_documents(spark),
        jobs.resolve_tokenizer_path(),
        settings=settings,
    )
    pieces = pieces_df.collect()
    expected = reference_token_ids(row[1] for row in EDGE_CASE_ROWS)
    assert Counter(
        map(tuple, reassemble_token_ids(pieces, "place", "start").values())
    ) == Counter(expected)
    assert {(p.doc_id, p.doc_tokens) for p in pieces} == {
        (row[0], len(ids)) for row, ids in zip(EDGE_CASE_ROWS, expected)
    }

    sequences = reassemble_token_ids(pieces, "sequence_id", "offset")
    assert all(
        len(sequences[sequence_id]) == 100 for sequence_id in range(len(sequences) - 1)
    )
    for row in assemble_sequences(pieces_df, 100).collect():
        ids = sequences.pop(row.sequence_id)
        padding = 0 if len(ids).bit_count() == 1 else 100 - len(ids)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids + [0] * padding
    assert not sequences


def test_sample_corpus_manifest_matches_reference_tokens(spark, sample_shop):
    texts = dict(
        collect_rows(jobs.read(spark, sample_shop(0.001)).select("doc_id", "text"))
    )
    token_ids = dict(zip(texts, reference_token_ids(texts.values())))
    pieces = jobs.packed_pieces(spark, sample_shop(0.001)).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) == -(-total_tokens // 2048)
    for piece in pieces:
        expected_ids = np.array(
            token_ids[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (
            piece.ids_crc32 == zlib.crc32(expected_ids)
            and piece.offset + piece.length <= 2048
        )


def test_rejects_zero_weight_and_accepts_empty_input(spark):
    with pytest.raises(ValueError, match="positive"):
        pack_documents(documents(spark, []), jobs.resolve_tokenizer_path(), {"web": 0})
    assert_rows(pack_documents(documents(spark, []), jobs.resolve_tokenizer_path()), [])
