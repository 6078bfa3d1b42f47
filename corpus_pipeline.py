"""Five-stage pipeline that converts raw documents into packed training sequences.

Run it as ``python corpus_pipeline.py TABLES OUTPUT`` or with ``spark-submit``. Each stage is
checkpointed to Parquet and read back by the next, so completed stages are not recomputed after an
executor failure.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shoptrail.llm import jobs
from shoptrail.llm.mixing import MixPlan
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.packing import pack_documents
from shoptrail.llm.pseudonyms import pseudonymize
from shoptrail.llm.text import text_or_empty
from shoptrail.spark import build_session
from shoptrail.workspace import new_temp_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and drop low-scoring documents.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If no
    documents are labelled, all rows are kept.
    """
    return jobs.train_quality_model(spark, docs, sf_dir).keep(
        docs, jobs.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id.

    Identical rows count as duplicates, as do all texts that are null or contain no words.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII, preserving all rows and leaving null text as null."""
    if "n_chars" not in docs.columns:
        return pseudonymize(docs, jobs.get_pseudonym_key())
    # Pseudonymizing a date can change the text length, so adjust n_chars by the difference.
    n_chars = col("n_chars")
    text_length = length(text_or_empty())
    pseudonymized_df = pseudonymize(
        docs.withColumn("n_chars", n_chars - text_length), jobs.get_pseudonym_key()
    )
    return pseudonymized_df.withColumn("n_chars", n_chars + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, then shuffle them.

    Upsampled documents keep their ids. A null source is treated as its own source, and null text
    counts as zero words.
    """
    return MixPlan(docs, jobs.SOURCE_WEIGHTS).documents(shard_column=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences in mix order and return the piece manifest.

    Each copy of a document is packed under its own ``place``. Null text yields only an EOS token.
    """
    return jobs.build_piece_manifest(
        pack_documents(docs, jobs.resolve_tokenizer_path()), "place", "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's table is written under ``output_dir``, a new directory that defaults to a temporary
    path in shared storage.
    """
    output_dir = output_dir or new_temp_path(spark, "corpus")
    docs = jobs.read(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.option("compression", "zstd").parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables, arguments.output)
