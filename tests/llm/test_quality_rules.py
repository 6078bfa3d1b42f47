"""Tests for text statistics against a Python reference, and the robust fit on injected outliers."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import jobs
from shoptrail.llm.covariance import RobustCovariance
from shoptrail.llm.quality_rules import evaluate_documents, text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_indices = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a "] * 12 + ["b#", "\n", "\n", "\r\n", " ", "é😀 "]
    rows = [
        (100 + n, "".join(rng.choices(fragments, k=n // 3))) for n in range(300)
    ] + EDGE_CASE_ROWS
    stats_df = text_statistics(documents(spark, rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows(stats_df, [(row[0], *reference_statistics(row[1])) for row in rows])


def test_fit_is_robust_to_20_percent_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    true_covariance = np.array([[1, 0.9], [0.9, 1]])
    points = np.vstack(
        [
            rng.multivariate_normal([0, 0], true_covariance, 4000),
            rng.normal([3, -3], 0.3, (1000, 2)),
        ]
    )
    all_points = np.vstack([points, 10 + 2 * points])
    table = pa.table(
        {
            "group": np.repeat([1, 2], 5000),
            "x0": all_points[:, 0],
            "x1": all_points[:, 1],
        }
    )
    models = (
        RobustCovariance([0.001, 0.001]).fit(spark.createDataFrame(table)).collect()
    )
    assert len(models) == 2
    for model in models:
        assert model.center == pytest.approx([10 * (model.group - 1)] * 2, abs=0.1)
        covariance = np.linalg.inv(np.reshape(model.precision, (2, 2)))
        # The correction factor for trimmed tails is 1.104, which overcorrects a contaminated group.
        ratios = covariance / np.cov(points[:4000].T) / model.group**2
        assert 1 <= ratios.min() and ratios.max() <= 1.11


def test_fit_is_independent_of_partitioning(spark):
    x0, x1 = np.random.default_rng(1).lognormal(size=(2, 6000))
    points_df = spark.createDataFrame(
        pa.table({"group": [1] * 6000, "x0": x0, "x1": x1})
    )
    model_a, model_b = (
        RobustCovariance([0.05, 0.05]).fit(partitioned_df).first()
        for partitioned_df in (points_df.coalesce(1), points_df.repartition(7))
    )
    assert model_a.center + model_a.precision == pytest.approx(
        model_b.center + model_b.precision, rel=1e-9
    )


def test_evaluates_documents_within_their_group_and_handles_edge_cases(spark):
    rows = [(100 + n, generate_text(n, 60 + n), "en", "web") for n in range(160)]
    rows += [(300 + n, generate_text(n).upper(), None, None) for n in range(50)]
    rows += [(400 + n, generate_text(0), "en", "mirror") for n in range(50)]
    uppercase_outliers = [
        (n, generate_text(n).upper(), *group_key)
        for n, group_key in enumerate([("en", "web"), ("en", "rare"), ("xx", "")], 500)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + uppercase_outliers + EDGE_CASE_ROWS[:-1])
    )
    assert_rows(
        evaluate_documents(docs_df).select("doc_id", "base_failed", "kept"),
        [(row[0], False, True) for row in rows + EDGE_CASE_ROWS[6:-1]]
        + [(row[0], False, False) for row in uppercase_outliers]
        + [(row[0], True, False) for row in EDGE_CASE_ROWS[:6]],
    )


def test_high_duplicate_line_ratio_alone_rejects_document(spark):
    def make_text_with_repeated_line(seed, repeat_counts):
        # Synthetic low-quality text: repeat one short line without repeating any 8-gram.
        words = generate_text(seed, 160).split()
        lines = [" ".join(words[start : start + 40]) for start in range(0, 160, 40)]
        return "\n".join(
            line + "\nbelsha" * count for line, count in zip(lines, repeat_counts)
        )

    rows = [(n, make_text_with_repeated_line(n, [0, 0, 0, 0])) for n in range(100)]
    rows += [
        (100, make_text_with_repeated_line(100, [1, 0, 0, 1])),
        (101, make_text_with_repeated_line(101, [2, 2, 2, 1])),
    ]
    assert_rows(
        evaluate_documents(documents(spark, rows)).select(
            "doc_id", "n_repeat_words", "kept"
        ),
        [(n, 0, n != 101) for n in range(102)],
    )


def test_falls_back_to_base_rules_when_corpus_is_too_small_to_model(spark):
    evaluated_df = evaluate_documents(
        documents(
            spark,
            [(1, generate_text(1).upper()), (2, "again " * 50), EDGE_CASE_ROWS[-1]],
        )
    )
    assert_rows(
        evaluated_df.select("distance", "kept"),
        [(None, True), (None, False), (None, True)],
    )
    assert_rows(evaluate_documents(documents(spark, [])), [])


def test_rejects_low_quality_and_keeps_clean_sample_documents(spark, sample_shop):
    evaluated_df = jobs.quality_outliers(spark, sample_shop(0.01)).filter(
        "NOT base_failed"
    )
    labelled_df = evaluated_df.join(
        jobs.read(spark, sample_shop(0.01), "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_rows(labelled_df.select("quality", "kept")))
    assert (
        confusion_matrix[0, False] > 20
        and confusion_matrix[0, True] <= 1
        and confusion_matrix[1, False] <= 1
    )
