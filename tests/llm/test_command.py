"""Tests for the corpus jobs CLI."""

from shoptrail.llm import jobs
from shoptrail.llm.__main__ import main


def test_cli_writes_complete_job_output(spark, sample_shop, tmp_path):
    main(["document_fingerprints", sample_shop(0.001), str(tmp_path / "result")])
    docs = jobs.read(spark, sample_shop(0.001))
    result = spark.read.parquet(str(tmp_path / "result")).join(docs, "doc_id")
    duplicate_counts = (
        result.groupBy("text", "fingerprint", "n_equal").count().collect()
    )
    assert (
        len(duplicate_counts)
        == docs.select("text").distinct().count()
        < result.count()
        == docs.count()
    )
    assert all(row.n_equal >= row["count"] - 1 for row in duplicate_counts)
