"""Word splitting and hashing that are consistent between Spark expressions and Python tasks."""

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all
from xxhash import xxh64_intdigest

# Words are delimited by ASCII whitespace, matching bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The seed of Spark's xxhash64, so that Spark and Python produce the same hashes.
HASH_SEED = 42


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over a batch of texts as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def hash_shingles(tokens: Sequence[bytes], shingle_size: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined shingle of ``shingle_size`` tokens.

    A non-empty input with fewer tokens produces a single shingle.
    """
    ngrams = zip(*(tokens[offset:] for offset in range(min(shingle_size, len(tokens)))))
    shingles = tokens if shingle_size == 1 else map(b" ".join, ngrams)
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
