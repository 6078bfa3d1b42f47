"""Tests for sentence span deduplication, checked against a sequential pass over the corpus."""

import random

import pytest

from shoptrail.llm.repeated_spans import (
    SpanSettings,
    remove_seen_spans,
    remove_repeated_spans,
    spans,
)
from shoptrail.operators.joins import BROADCAST_THRESHOLD_CONF
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, settings

PASSAGE = generate_text(0, 56)
ONE_SENTENCE = PASSAGE.replace(".", "") + ". Yes. No. So. Oh."


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_matches_sequential_reference(spark, broadcast):
    rng = random.Random(0)
    pool = [generate_text(n, 8) for n in range(9)]
    corpus = [
        rng.choices(pool, k=rng.randrange(12)) if n % 3 else pool[:5]
        for n in range(150)
    ]
    seen, expected = set(), []
    for doc_id, sentences in enumerate(corpus):
        duplicate_indices = set()
        for i, span in enumerate(zip(sentences, sentences[1:], sentences[2:])):
            duplicate_indices |= {i, i + 1, i + 2} if span in seen else set()
            seen.add(span)
        expected.append(
            (
                doc_id,
                " ".join(
                    s for i, s in enumerate(sentences) if i not in duplicate_indices
                ),
            )
        )

    docs_df = documents(
        spark, [(n, " ".join(sentences)) for n, sentences in enumerate(corpus)][::-1]
    )
    with settings(spark, {BROADCAST_THRESHOLD_CONF: broadcast}):
        assert_rows(remove_repeated_spans(docs_df).select("doc_id", "text"), expected)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"Before. {PASSAGE} After.", "Before. After."),
        (f"Before\n{PASSAGE}\nAfter", "Before\nAfter"),
        (f"Before. {PASSAGE}\n\nAfter.", "Before.\n\nAfter."),
        (f'"Before?" {PASSAGE.replace(" ", "  ")}', '"Before?"'),
        (f"Before.\n{ONE_SENTENCE}\nAfter.", "Before.\nAfter."),
        ("Yes. No. Maybe. Version 2.0 is out.", "Yes. No. Maybe. Version 2.0 is out."),
    ],
    ids=["inside", "own line", "line end", "spacing", "long sentence", "short run"],
)
def test_removes_seen_spans_and_preserves_surrounding_text(text, expected):
    previous_text = f"Yes. No. Maybe. {PASSAGE}\n{ONE_SENTENCE}".encode()
    seen = {digest for digest, *_ in spans(previous_text, SpanSettings())}
    assert (
        remove_seen_spans(text.encode(), seen, SpanSettings())[0].decode() == expected
    )


def make_unique_words(rng, prefix, count, period_probability):
    """Return unique words, each ending a sentence with probability ``period_probability``."""
    return [
        f"{prefix}{n}{'.' * (rng.random() < period_probability)}".encode()
        for n in range(count)
    ]


@pytest.mark.parametrize("stop_share", [0, 0.02, 0.08, 0.3])
def test_detects_long_repeated_passage_at_any_offset(stop_share):
    rng = random.Random(stop_share)
    for _ in range(300):
        passage = make_unique_words(rng, "p", rng.choice([50, 51, 60, 200]), stop_share)
        a, b, c, d = (
            make_unique_words(rng, prefix, rng.randrange(70), stop_share)
            for prefix in "abcd"
        )
        first = b" ".join(a + passage + b)
        second = b" ".join(c + passage + d)
        seen = set()
        assert remove_seen_spans(first, seen, SpanSettings()) == (first, [])

        remaining_words = remove_seen_spans(second, seen, SpanSettings())[0].split()
        assert [word for word in remaining_words if word not in passage] == c + d
        retained_mask = "".join(
            "+" if word in remaining_words else " " for word in passage
        )
        assert max(map(len, retained_mask.split()), default=0) <= 30


def test_detects_unpunctuated_passage_across_documents(spark):
    passage = generate_text(1, 64).replace(".", "")
    rows = [
        (n, f"{generate_text(10 + n)[:-1]} {passage} {generate_text(20 + n)}")
        for n in range(3)
    ]
    result_df = remove_repeated_spans(
        documents(spark, [*rows, (3, generate_text(30).replace(".", ""))])
    )
    actual = {
        row.doc_id: (passage in row.text, bool(row.removed))
        for row in result_df.collect()
    }
    assert actual == {
        0: (True, False),
        1: (False, True),
        2: (False, True),
        3: (False, False),
    }


def test_settings_reject_span_longer_than_passage():
    with pytest.raises(ValueError):
        SpanSettings(enough_words=60)


def test_handles_edge_case_documents(spark):
    emptied_row = (
        8,
        "",
        "en",
        None,
        *CONFLICTING_COLUMNS,
        ((0, len(generate_text(7).encode())),),
    )
    expected = [
        emptied_row if row[0] == 8 else (*row, *CONFLICTING_COLUMNS, ())
        for row in EDGE_CASE_ROWS
    ]
    assert_rows(remove_repeated_spans(make_edge_case_documents(spark)), expected)
    assert_rows(remove_repeated_spans(documents(spark, [])), [])
