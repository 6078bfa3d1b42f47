"""Deduplicate passages across a corpus by hashing sliding windows of sentences."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, explode, when
from xxhash import xxh3_128_digest

from shoptrail.llm.frames import unique_column_name, checkpoint_to_storage
from shoptrail.llm.text import iter_text_bytes, mix64
from shoptrail.operators.joins import lookup_join

# A sentence ends at a newline, or at ".", "?" or "!" followed by whitespace.
_SENTENCE_PATTERN = re.compile(
    rb"(?:[^.!?\n]++|[.!?](?![\"')\]]*+\s))*+(?:[.!?][\"')\]]*+)?\s*+"
)
_SPACED_WORD_PATTERN = re.compile(rb"\s*+\S++\s*+")

# Keeps the collision probability negligible even with a trillion distinct spans.
_HASH_BYTES = 12

_WINDOW_BATCH_SIZE = 1 << 14

ByteRange = tuple[int, int]

# Parallel arrays of start (inclusive) and end (exclusive) word indices.
SpanBounds = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SpanSettings:
    """Span length thresholds and the passage length at which duplicate detection is guaranteed.

    A span covers ``sentences`` sentences and is extended until it has ``min_words`` words, because
    short spans repeat by chance. It ends early once it has ``enough_words``, so that passages of one
    or two long sentences are also detected. Every duplicate of ``passage_words`` words has at least
    one span removed, even if it starts and ends mid-sentence or has no punctuation.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    passage_words: int = 50

    def __post_init__(self):
        if self.sentences < 1 or not 0 < self.enough_words <= self.passage_words:
            raise ValueError(
                "A span needs a sentence, and from 1 to passage_words words"
            )


def _find_sentence_spans(text: bytes, settings: SpanSettings) -> SpanBounds:
    """Return the shortest spans that start or end at each sentence, in sorted order.

    Together they cover every complete sentence of a repeated passage.
    """
    sentence_lengths = map(len, map(bytes.split, _SENTENCE_PATTERN.findall(text)))
    word_offsets = np.fromiter(
        accumulate(filter(None, sentence_lengths), initial=0), np.int64
    )
    default_ends = np.arange(len(word_offsets)) + settings.sentences
    earliest_ends = np.minimum(
        np.maximum(
            default_ends, word_offsets.searchsorted(word_offsets + settings.min_words)
        ),
        word_offsets.searchsorted(word_offsets + settings.enough_words),
    )
    ends = np.arange(earliest_ends[0], len(word_offsets))
    latest_starts = earliest_ends.searchsorted(ends, "right") - 1
    starts = np.flatnonzero(earliest_ends < len(word_offsets))
    return _union_spans(
        (word_offsets[starts], word_offsets[earliest_ends[starts]]),
        (word_offsets[latest_starts], word_offsets[ends]),
    )


def _find_gap_spans(
    word_hashes: np.ndarray, sentence_spans: SpanBounds, settings: SpanSettings
) -> SpanBounds:
    """Select a span for each window of ``passage_words`` with no sentence span strictly inside it.

    Uses winnowing (Schleimer et al., 2003) to pick the span of ``enough_words`` with the minimum
    rolling hash. The choice depends only on the window, so all copies of a passage get the same span.
    """
    window_size = settings.passage_words
    span_length = settings.enough_words
    n_words = len(word_hashes)
    window_starts = np.arange(n_words - window_size + 1)
    next_ends = np.append(sentence_spans[1], n_words)[
        sentence_spans[0].searchsorted(window_starts, "right")
    ]
    starts = window_starts[next_ends >= window_starts + window_size]

    prefix_sums = np.append(np.uint64(0), word_hashes.cumsum())
    rolling_hashes = sliding_window_view(
        prefix_sums[span_length:] - prefix_sums[:-span_length],
        window_size - span_length + 1,
    )
    for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        starts[batch] += rolling_hashes[starts[batch]].argmin(axis=1)
    return starts, starts + span_length


def _union_spans(left: SpanBounds, right: SpanBounds) -> SpanBounds:
    """Return the sorted, deduplicated union of two sets of spans."""
    keys = np.sort(
        np.concatenate([starts << 32 | ends for starts, ends in (left, right)])
    )
    keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    return np.divmod(keys, 1 << 32)


def spans(text: bytes, settings: SpanSettings) -> Iterator[tuple[bytes, int, int]]:
    """Return each span's whitespace-normalized hash and its start and end word indices, in order."""
    words = text.split()
    bounds = _find_sentence_spans(text, settings)
    normalized = b" ".join(words) + b" "
    byte_values = np.frombuffer(normalized, np.uint8)
    offsets = np.append(0, np.flatnonzero(byte_values == ord(" ")) + 1)
    if len(words) >= settings.passage_words:
        word_hashes = mix64(np.add.reduceat(byte_values, offsets[:-1], dtype=np.uint64))
        bounds = _union_spans(bounds, _find_gap_spans(word_hashes, bounds, settings))
    starts, ends = bounds
    byte_ranges = zip(offsets[starts].tolist(), offsets[ends].tolist())
    digests = [
        xxh3_128_digest(normalized[start:end])[:_HASH_BYTES]
        for start, end in byte_ranges
    ]
    return zip(digests, starts.tolist(), ends.tolist())


def _collect_span_hashes(text: bytes, settings: SpanSettings) -> list[bytes]:
    """Return a text's span hashes, each at most twice, which is enough to detect a duplicate."""
    counts = Counter(map(itemgetter(0), spans(text, settings)))
    return [*counts, *(digest for digest, count in counts.items() if count > 1)]


def remove_seen_spans(
    text: bytes, seen: set[bytes], settings: SpanSettings
) -> tuple[bytes, list[ByteRange]]:
    """Remove spans that are in ``seen`` or occur earlier in ``text``.

    Returns the remaining text and the removed byte ranges. A newline at the end of a removed passage
    is preserved unless the passage starts a line.
    """
    duplicate_ranges = []
    for digest, start, end in spans(text, settings):
        if digest in seen:
            if duplicate_ranges and start <= duplicate_ranges[-1][1]:
                start, previous_end = duplicate_ranges.pop()
                end = max(end, previous_end)
            duplicate_ranges.append((start, end))
        seen.add(digest)
    if not duplicate_ranges:
        return text, []

    offsets = list(accumulate(map(len, _SPACED_WORD_PATTERN.findall(text)), initial=0))
    removed_ranges = [(offsets[start], offsets[end]) for start, end in duplicate_ranges]
    parts, input_pos = [], 0
    for start, end in removed_ranges:
        part = text[input_pos:start]
        passage = text[start:end]
        trailing_whitespace = passage[len(passage.rstrip()) :]
        if end == len(text) or (
            b"\n" in trailing_whitespace and part.strip() and not part.endswith(b"\n")
        ):
            part = part.rstrip() + trailing_whitespace * bool(part)
        parts.append(part)
        input_pos = end
    return b"".join(parts) + text[input_pos:], removed_ranges


def remove_repeated_spans(
    docs: DataFrame,
    settings: SpanSettings = SpanSettings(),
    removed_column: str = "removed",
) -> DataFrame:
    """Remove duplicate spans from ``text``, keeping the first occurrence of each in the corpus.

    Occurrences are ordered by ``doc_id``, then by position. Partial sentences are only removed where
    sentences are too long for a span of complete ones to fit within a passage. ``removed_column`` is
    added or replaced, and lists the start and end of each removed passage as UTF-8 byte offsets into
    the original text.

    All rows and columns are preserved, even if a text becomes empty. Null texts and texts shorter
    than a span are unchanged. Rows with the same ID count as one document and are not deduplicated
    against each other. Rows with a null ID are excluded from deduplication.
    """

    @arrow_udf("array<binary>")
    def span_hashes_udf(texts: pa.Array) -> pa.Array:
        hashes = (
            _collect_span_hashes(text, settings) for text in iter_text_bytes(texts)
        )
        return pa.array(hashes, pa.list_(pa.binary()))

    @arrow_udf("text binary, removed array<struct<start: int, end: int>>")
    def remove_duplicates_udf(texts: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        range_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        results = (
            remove_seen_spans(text, set(seen.as_py()), settings) if text else (None, [])
            for text, seen in zip(iter_text_bytes(texts), duplicate_hashes)
        )
        return pa.array(
            results,
            pa.struct([("text", pa.binary()), ("removed", pa.list_(range_type))]),
        )

    spans_df = checkpoint_to_storage(
        docs.filter("doc_id IS NOT NULL").select(
            "doc_id", explode(span_hashes_udf("text")).alias("span")
        ),
        "sentence_spans",
    )
    duplicate_spans_df = (
        spans_df.groupBy("span")
        .agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("times"))
        .filter("times > 1")
    )
    join_key = unique_column_name(docs, "owner")
    duplicates_column = unique_column_name(docs, "lost")
    affected_docs_df = (
        lookup_join(spans_df, duplicate_spans_df, "span", weight="times")
        .groupBy(col("doc_id").alias(join_key))
        .agg(
            collect_set(when(col("doc_id") > col("first_doc"), col("span"))).alias(
                duplicates_column
            )
        )
    )
    result = remove_duplicates_udf(
        when(col(duplicates_column).isNotNull(), col("text")), duplicates_column
    )
    text = coalesce(result["text"].cast("string"), "text")
    return (
        docs.join(
            affected_docs_df.hint("merge"), col("doc_id") == col(join_key), "left"
        )
        .withColumns({"text": text, removed_column: result["removed"]})
        .drop(join_key, duplicates_column)
    )
