"""Tests for the corpus pipeline, checking each stage's output against its input."""

from collections import Counter

import corpus_pipeline
from shoptrail.llm import jobs
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_rows, collect_rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_transforms_sample_corpus(spark, sample_shop, tmp_path):
    data_dir = sample_shop(0.01)
    pieces_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    docs_df = jobs.read(spark, data_dir)
    stage_dfs = [spark.read.parquet(str(tmp_path / name)) for name in STAGE_NAMES[:-1]]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        collect_rows(df.select("doc_id", "text")) for df in stage_dfs
    )

    labels = collect_rows(
        jobs.read(spark, data_dir, "labels").select("doc_id", "quality")
    )
    assert sum(
        (doc_id in dict(filtered)) == quality for doc_id, quality in labels
    ) >= 0.99 * len(labels)
    assert set(deduplicated) < set(filtered)
    assert (
        len({text for _, text in deduplicated})
        == len(deduplicated)
        >= 0.99 * len({text for _, text in filtered})
    )
    assert dict(redacted).keys() == dict(deduplicated).keys()
    assert not any("@" in text for _, text in set(redacted) & set(deduplicated))
    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3
    assert_rows(
        pieces_df.filter("start = 0").select("doc_id"), [row[:1] for row in mixed]
    )


def test_processes_edge_case_documents_and_preserves_columns(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    stage_dfs = [spark.read.parquet(str(tmp_path / name)) for name in STAGE_NAMES[:-1]]
    assert all(df.columns == docs_df.columns for df in stage_dfs)
    assert [df.count() for df in stage_dfs[:3]] == [12, 8, 8]
    assert pieces_df.filter("start = 0").count() == stage_dfs[-1].count() > 0


def test_empty_corpus_produces_no_pieces(spark, sample_shop, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    jobs.read(spark, sample_shop(0.001), "labels").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
