"""Small test corpora. All text, including personal data, is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"size shard slot fingerprint group doc copy identity draws owner lost score".split(),
    *"row range key start place words lines Member _row _range".split(),
    "odd.name",
]


def generate_text(seed, num_words=80):
    """Generate sentences of synthetic words, with different text for each seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tus", "ö", "bel", "sha", "dor", "vi"]
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        f"{' '.join(tokens[i : i + 8]).capitalize()}." for i in range(0, num_words, 8)
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, *("en", "web")[len(row) - 2 :])))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df):
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c", "en", ""),
    (4, "one", "de", "web"),
    (5, "Two WORDS", "en", "books"),
    (6, "ÉCOLE İ 語 😀 a b c \x00 <|endoftext|> & |\r\n\r\n|", None, "books"),
    (7, generate_text(7), "en", "web"),
    (7, generate_text(7), "en", "web"),
    (8, generate_text(7), "en", None),
    (None, generate_text(9), "en", "web"),
    (-(2**63), generate_text(10), "en", "😀"),
    (2**63 - 1, generate_text(11, 40_000), "en", "～"),
]


def make_edge_case_documents(spark):
    """Create documents with nulls, empty and long texts, ties, duplicates and column name clashes."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]
