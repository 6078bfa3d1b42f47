"""Tests for the quality classifier's FTRL updates, held-out accuracy and score invariance."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shoptrail.llm import classifier, jobs
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, collect_rows

LABEL_SCHEMA = "doc_id long, label int"
FAST_TRAINING_SETTINGS = classifier.TrainingSettings(
    passes=2, shards=2, feature_bits=14
)


def test_ftrl_update_matches_per_coordinate_reference():
    rng = random.Random(0)
    state = np.zeros((2, 1 << 14))
    z = defaultdict(float)
    squared_grad_sums = defaultdict(float)

    def compute_weight(i):
        if abs(z[i]) <= FAST_TRAINING_SETTINGS.l1:
            return 0.0
        denominator = (
            FAST_TRAINING_SETTINGS.beta + math.sqrt(squared_grad_sums[i])
        ) / FAST_TRAINING_SETTINGS.alpha + FAST_TRAINING_SETTINGS.l2
        return -(z[i] - math.copysign(FAST_TRAINING_SETTINGS.l1, z[i])) / denominator

    for seed in range(30):
        vector, label = classifier.features(
            generate_text(seed, 20).encode(), 2, 14
        ), rng.randrange(2)
        classifier.apply_ftrl_update(state, vector, label, FAST_TRAINING_SETTINGS)
        probability = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in vector.tolist()))
        )
        for i, x in vector.tolist():
            gradient = (probability - label) * x
            sigma = (
                math.sqrt(squared_grad_sums[i] + gradient**2)
                - math.sqrt(squared_grad_sums[i])
            ) / FAST_TRAINING_SETTINGS.alpha
            z[i] += gradient - sigma * compute_weight(i)
            squared_grad_sums[i] += gradient**2
    assert state[0][list(z)] == pytest.approx(list(z.values()))


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_shop, tmp_path
):
    data_dir = sample_shop(0.01)
    labels = jobs.read(spark, data_dir, "labels")
    docs = jobs.read(spark, data_dir)
    scores = jobs.quality_scores(spark, data_dir)
    predictions = collect_rows(
        scores.filter("held_out").join(labels, "doc_id").select("quality", "predicted")
    )
    assert predictions.count((0, 0)) >= 5 and sum(
        a == b for a, b in predictions
    ) >= 0.97 * len(predictions)

    flipped_label = when(jobs.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(jobs.quality_scores(spark, str(tmp_path)), collect_rows(scores))


def test_training_respects_max_examples(spark):
    docs = documents(spark, [(n, f"word{chr(97 + n)}") for n in range(20)])
    capped_settings = classifier.TrainingSettings(
        max_examples=5, passes=1, shards=1, l1=0
    )
    model = classifier.train(
        docs,
        spark.createDataFrame([(n, 1) for n in range(-50, 20)], LABEL_SCHEMA),
        capped_settings,
    )
    assert np.count_nonzero(model.weights) == 5 + len(["bias", "shape"])


def test_handles_edge_case_documents_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = [
        (1, 0),
        (3, 0),
        (4, None),
        (None, 0),
        (7, 1),
        (7, 1),
        (5, 0),
        (5, 1),
        (2**63 - 1, 1),
    ]
    model = classifier.train(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), FAST_TRAINING_SETTINGS
    )
    scores = dict(collect_rows(docs.select("doc_id", model.score(spark, col("text")))))
    assert 0 < scores[1] == scores[2] == scores[3] < 0.5 < scores[7] == scores[8] < 1
    assert_rows(
        model.keep(docs, 0.5),
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in EDGE_CASE_ROWS
            if scores[row[0]] >= 0.5
        ],
    )


def test_all_scores_are_one_half_with_empty_training_set(spark):
    docs = make_edge_case_documents(spark)
    model = classifier.train(
        docs, spark.createDataFrame([], LABEL_SCHEMA), FAST_TRAINING_SETTINGS
    )
    assert_rows(docs.select(model.score(spark, col("text"))).distinct(), [(0.5,)])
