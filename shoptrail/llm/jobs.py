"""Jobs that run the corpus operators on a folder of tables with production settings."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, size, xxhash64

from shoptrail.llm import classifier, packing, sharding
from shoptrail.llm.mixing import MixPlan
from shoptrail.llm.near_duplicates import near_duplicate_groups
from shoptrail.llm.page_differencing import extract_main_text
from shoptrail.llm.pseudonyms import pseudonymize
from shoptrail.llm.quality_rules import evaluate_documents
from shoptrail.llm.repeated_spans import remove_repeated_spans
from shoptrail.llm.simhash import to_hex, simhash, with_neighbors

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"

PSEUDONYM_KEY_ENV_VAR = "SHOPTRAIL_PSEUDONYM_KEY"
_INSECURE_DEMO_KEY = "public key for trial runs"

log = logging.getLogger(__name__)


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> classifier.QualityModel:
    """Train the classifier on the folder's quality labels, excluding the holdout set."""
    train_labels = read(spark, folder, "labels").filter(~is_held_out())
    return classifier.train(
        docs, train_labels.select("doc_id", col("quality").alias("label"))
    )


def get_pseudonym_key() -> bytes:
    """Read the key from the environment, or warn and fall back to the insecure demo key."""
    if not os.environ.get(PSEUDONYM_KEY_ENV_VAR):
        log.warning(
            "%s is not set, so anyone can reverse the pseudonyms", PSEUDONYM_KEY_ENV_VAR
        )
    return (os.environ.get(PSEUDONYM_KEY_ENV_VAR) or _INSECURE_DEMO_KEY).encode()


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the production tokenizer's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read(spark, folder, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_shared_lines",
        "partner_ids",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and count its exact and near matches."""
    fingerprints = read(spark, folder).select(
        "doc_id", simhash(col("text")).alias("fingerprint")
    )
    return with_neighbors(fingerprints).withColumn(
        "fingerprint", to_hex(col("fingerprint"))
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate cluster."""
    clusters = near_duplicate_groups(
        read(spark, folder), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return clusters.withColumn("fingerprint", to_hex(col("fingerprint")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    return MixPlan(read(spark, folder), SOURCE_WEIGHTS).tally()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier and score every document."""
    docs = read(spark, folder)
    score = train_quality_model(spark, docs, folder).score(spark, col("text"))
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    ).withColumn("predicted", (col("score") >= QUALITY_THRESHOLD).cast("int"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in every document with linked pseudonyms."""
    docs = pseudonymize(
        read(spark, folder).select("doc_id", "text"), get_pseudonym_key(), "spans"
    )
    return docs.select("doc_id", "text", size("spans").alias("n_replaced"), "spans")


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 16 shards balanced by size in bytes."""
    return (
        sharding.assign_shards(read(spark, folder))
        .selectExpr("doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot")
        .withColumn("grown_shard", lit(None).cast("int"))
    )


def build_piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's metadata and token id checksum, followed by ``extra_cols``."""
    content_cols = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces.select(*content_cols, "sequence_id", "offset", "source", *extra_cols)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences that each match the corpus's source mix."""
    pieces = packing.pack_documents(
        read(spark, folder), resolve_tokenizer_path(), order=xxhash64("doc_id")
    )
    return build_piece_manifest(pieces)


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that pass the base rules and are not outliers for their language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_documents(read(spark, folder))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the sentence spans that appear earlier in the corpus."""
    docs = remove_repeated_spans(read(spark, folder).select("doc_id", "text"))
    removed_bytes_expr = "aggregate(removed, 0L, (total, passage) -> total + passage.end - passage.start)"
    return docs.selectExpr(
        "doc_id", "text", f"{removed_bytes_expr} AS removed_bytes", "removed"
    )
