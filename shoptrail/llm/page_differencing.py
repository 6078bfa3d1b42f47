"""Extract the main text of web pages by diffing each against its nearest pages on the same host.

Pages with similar URLs share a template, so the lines they have in common, in the same order, are
treated as boilerplate. Boilerplate that varies between pages, such as ads and comments, is detected
by its markup or by its position outside the headline's container element.
"""

import pickle
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, repeat
from operator import itemgetter
from os.path import commonprefix
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    format_string,
    lit,
    lower,
    nullif,
    regexp_extract,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from shoptrail.llm.frames import range_partition_with_overlap
from shoptrail.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    MAIN,
    UNMARKED,
    TextLine,
    extract_text_lines,
)
from shoptrail.llm.text import iter_text_bytes, text_or_empty
from shoptrail.workspace import get_shuffle_partitions

# Captures the host and the path (including the query) of a URL. The scheme is optional.
_URL_PATTERN = r"(?s)^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?([^/?#]*?)(?::\d+)?([/?][^#]*)?(?:#.*)?$"

# A line marked up as content only counts as shared if it appears in every partner page and there
# are at least this many partners.
_EVIDENCE_PAGES = 3

# Minimum fraction of the remaining text a marked-up region needs to count as the whole article.
_REGION_SHARE = 0.25

# Maximum fraction of text that may differ between near-duplicates.
_NEAR_DUPLICATE_TOLERANCE = 0.2
# Smaller differences within a slot are assumed to be a counter or a date rather than an article.
_MIN_ARTICLE_BYTES = 100

_LINE_PROPERTIES = ("hashes", "sizes", *TextLine._fields[1:])

# Fields of a run's head (its first page) that are shared with other ranges.
_RUN_HEAD_SCHEMA = {
    "page_id": "long",
    "host": "string",
    "path": "string",
    "table": "binary",
}

# A run is buffered while the following runs are read, and spills to disk above this size.
_RUN_MEMORY_BYTES = 8 << 20
_BATCH_ROWS = 256


def longest_common_subsequence(
    sequence: Sequence[int], other: Sequence[int]
) -> list[int]:
    """Return the indices in ``sequence`` of an LCS with ``other``, in linear space (Hirschberg, 1975)."""
    common_items = set(sequence) & set(other)
    indices = [i for i, item in enumerate(sequence) if item in common_items]
    lcs_indices = []
    stack = [(indices, [item for item in other if item in common_items])]
    while stack:
        indices, items = stack.pop()
        while indices and items and sequence[indices[-1]] == items[-1]:
            lcs_indices.append(indices.pop())
            items.pop()
        if len(indices) == 1 and sequence[indices[0]] in items:
            lcs_indices += indices
        elif len(indices) > 1 and items:
            left, right = indices[: len(indices) // 2], indices[len(indices) // 2 :]
            forward_lengths = _lcs_prefix_lengths([sequence[i] for i in left], items)
            backward_lengths = _lcs_prefix_lengths(
                [sequence[i] for i in reversed(right)], items[::-1]
            )
            split = int(np.argmax(forward_lengths + backward_lengths[::-1]))
            stack += (left, items[:split]), (right, items[split:])
    return sorted(lcs_indices)


def _lcs_prefix_lengths(sequence: list[int], other: list[int]) -> np.ndarray:
    """Return the LCS length between ``sequence`` and each prefix of ``other``.

    Only matching items are processed (Hunt and Szymanski, 1977). For each length, ``thresholds``
    holds the smallest index in ``other`` at which a common subsequence of that length ends.
    """
    indices_by_item = defaultdict(list)
    for i, item in enumerate(other):
        indices_by_item[item].append(i)
    matches = {
        item: np.array(indices_by_item[item])
        for item in indices_by_item.keys() & sequence
    }
    thresholds = np.full(len(other), len(other))
    for indices in (matches[item] for item in sequence if item in matches):
        np.minimum.at(thresholds, thresholds.searchsorted(indices), indices)
    return thresholds.searchsorted(np.arange(len(other) + 1))


def _is_contained_in(page: dict, other: dict) -> bool:
    """Return whether ``other`` contains nearly all of the page's text and the rest is not an article."""
    zones = page["zone"]
    sizes = page["sizes"]
    other_hashes = set(other["hashes"])
    missing_sizes = [
        size * (line_hash not in other_hashes)
        for line_hash, size in zip(page["hashes"], sizes)
    ]

    def sum_at(values: list[int], indices: list[int]) -> int:
        return sum(values[i] for i in indices)

    body = region = [i for i, zone in enumerate(zones) if zone != FURNITURE]
    for zone in (MAIN, ARTICLE):
        region = [i for i in region if zones[i] >= zone] or region
        if sum_at(sizes, region) >= _REGION_SHARE * sum_at(sizes, body):
            body = region
    if any(
        sum_at(missing_sizes, part) > _NEAR_DUPLICATE_TOLERANCE * sum_at(sizes, part)
        for part in (body, region)
    ):
        return False

    # A short article in a large template is also a small diff overall, so check each slot separately.
    unique_bytes = Counter()
    longest_shared = Counter()
    for i in body:
        if zones[i] != ARTICLE:
            slot = page["slot"][i]
            unique_bytes[slot] += missing_sizes[i]
            longest_shared[slot] = max(
                longest_shared[slot], sizes[i] - missing_sizes[i]
            )
    return all(
        size < max(_MIN_ARTICLE_BYTES, 2 * longest_shared[slot])
        for slot, size in unique_bytes.items()
    )


def _are_near_duplicates(page: dict, other: dict) -> bool:
    return _is_contained_in(page, other) and _is_contained_in(other, page)


def diff_page(page: dict, max_partners: int) -> tuple[list[int], int, list[int]]:
    """Return a page's article line indices, shared line count and partner page IDs."""
    zones, sizes = page["zone"], page["sizes"]

    def proximity_key(other: dict) -> tuple[int, int]:
        return -len(commonprefix([page["path"], other["path"]])), other["distance"]

    def count_content_bytes(indices: Sequence[int]) -> int:
        return sum(sizes[i] for i in indices if zones[i] != FURNITURE)

    is_same_article = _is_contained_in if ARTICLE in zones else _are_near_duplicates
    candidates = sorted(
        (o for o in page["others"] if not is_same_article(page, o)), key=proximity_key
    )
    alignments = [
        longest_common_subsequence(page["hashes"], other["hashes"])
        for other in candidates
    ]
    # Skip candidates that leave far less unmatched text than the rest: they contain the same article.
    unmatched_sizes = [
        count_content_bytes(range(len(zones))) - count_content_bytes(lcs)
        for lcs in alignments
    ]
    partner_indices = [
        j for j, size in enumerate(unmatched_sizes) if 2 * size > max(unmatched_sizes)
    ][:max_partners]

    match_counts = Counter(i for j in partner_indices for i in alignments[j])
    min_matches = max(len(partner_indices), _EVIDENCE_PAGES)
    shared_indices = {
        i
        for i, count in match_counts.items()
        if zones[i] in (UNMARKED, FURNITURE) or count >= min_matches
    }
    content_indices = [
        i
        for i, zone in enumerate(zones)
        if i not in shared_indices and zone != FURNITURE
    ]
    for zone in (MAIN, ARTICLE):
        region = [i for i in content_indices if zones[i] >= zone]
        if count_content_bytes(region) >= _REGION_SHARE * count_content_bytes(
            content_indices
        ):
            content_indices = region
    if all(zones[i] == UNMARKED for i in content_indices):
        content_indices = _select_headline_container_lines(page, content_indices)
    return (
        content_indices,
        len(shared_indices),
        [candidates[j]["page_id"] for j in partner_indices],
    )


def _select_headline_container_lines(
    page: dict, content_indices: list[int]
) -> list[int]:
    """Filter line indices to the innermost element containing the headline and the entire largest slot."""
    headline_indices = [i for i in content_indices if page["headline"][i]]
    bytes_by_slot = Counter()
    for i in content_indices:
        bytes_by_slot[page["slot"][i]] += page["sizes"][i] * (not page["headline"][i])
    if not headline_indices or not bytes_by_slot.total():
        return content_indices
    largest_slot = max(bytes_by_slot, key=bytes_by_slot.get)
    required_indices = [i for i in content_indices if page["slot"][i] == largest_slot]
    required_indices.append(min(headline_indices, key=page["headline"].__getitem__))

    ancestor_depths, first, last = (
        [*page["joint"], 0],
        min(required_indices),
        max(required_indices),
    )
    container_depth = min(ancestor_depths[first + 1 : last + 1])
    while ancestor_depths[first] >= container_depth:
        first -= 1
    while ancestor_depths[last + 1] >= container_depth:
        last += 1
    return [i for i in content_indices if first <= i <= last]


def _parse_page(html: Column) -> Column:
    """Parse HTML into a packed numeric ``table`` of line properties and the compressed ``text``."""
    result_type = pa.struct({"table": pa.binary(), "text": pa.binary()})

    def parse_html(page: bytes, compressor: ZstdCompressor) -> tuple[bytes, bytes]:
        lines = extract_text_lines(page.decode("utf-8-sig", "replace"))
        texts = [line.text.encode() for line in lines]
        table = [
            (xxh64_intdigest(text) >> 1, len(text), *line[1:])
            for text, line in zip(texts, lines)
        ]
        return np.array(table, "<i8").T.tobytes(), compressor.compress(
            b"\n".join(texts)
        )

    @arrow_udf(from_arrow_type(result_type))
    def parse_pages_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_html, iter_text_bytes(pages), repeat(ZstdCompressor(1))),
            result_type,
        )

    return parse_pages_udf(html)


def _unpack_line_table(table: bytes) -> dict:
    """Deserialize a page's ``table`` into one list per line property."""
    columns = np.frombuffer(table, "<i8").reshape(len(_LINE_PROPERTIES), -1)
    return dict(zip(_LINE_PROPERTIES, columns.tolist()))


def _mark_run_heads(pages: Iterable[dict]) -> Iterator[tuple[dict, bool]]:
    """Yield ``(page, is_head)`` for each page in a range, skipping overlap rows.

    A run is one or more consecutive duplicate or near-duplicate pages on a host, and its head is
    the first of them. A run can be any length and span any number of ranges.
    """
    previous = {"host": None}
    for page in pages:
        page |= _unpack_line_table(page["table"])
        if not page["is_guest"]:
            same_host = page["host"] and page["host"] == previous["host"]
            yield page, not (same_host and _are_near_duplicates(page, previous))
        previous = page


def _attach_neighbor_pages(pages: Iterator[dict], runs_per_side: int) -> Iterator[dict]:
    """Yield a range's pages with up to ``runs_per_side`` run heads from each side as ``others``.

    Overlap rows are skipped. The first row holds the run heads ``before`` and ``after`` the range.
    """
    first_page = next(pages)
    heads, heads_after = (
        [head | _unpack_line_table(head["table"]) for head in first_page.pop(side)]
        for side in ("before", "after")
    )
    buffered_runs = deque()

    def flush_oldest_run() -> Iterator[dict]:
        head_index = len(heads) - len(buffered_runs)
        neighbors = [
            head | {"distance": distance}
            for side in (
                heads[:head_index][::-1],
                heads[head_index + 1 :] + heads_after,
            )
            for distance, head in enumerate(side[:runs_per_side])
            if head["host"] and head["host"] == heads[head_index]["host"]
        ]
        del heads[: max(head_index - runs_per_side, 0)]
        with buffered_runs.popleft() as run_file:
            end = run_file.tell()
            run_file.seek(0)
            while run_file.tell() < end:
                yield pickle.load(run_file) | {"others": neighbors}

    for page, is_head in _mark_run_heads(chain([first_page], pages)):
        if is_head:
            heads.append(page)
        if is_head or not buffered_runs:
            buffered_runs.append(SpooledTemporaryFile(_RUN_MEMORY_BYTES))
        pickle.dump(page, buffered_runs[-1])
        if len(buffered_runs) > runs_per_side:
            yield from flush_oldest_run()
    while buffered_runs:
        yield from flush_oldest_run()


def _find_boundary_run_heads(
    partitioned_df: DataFrame, runs_per_side: int
) -> DataFrame:
    """Find the nearest run heads ``before`` and ``after`` each ``range``, even in non-adjacent ranges."""

    def collect_boundary_heads(rows: Iterator[dict]) -> Iterator[dict]:
        for range_id, pages in groupby(rows, itemgetter("range")):
            # Keep one extra trailing head because the last run may continue into the next range.
            first_heads = []
            last_heads = deque(maxlen=runs_per_side + 1)
            for page in (page for page, is_head in _mark_run_heads(pages) if is_head):
                last_heads.append({name: page[name] for name in _RUN_HEAD_SCHEMA})
                if len(first_heads) < runs_per_side:
                    first_heads.append(last_heads[-1])
            yield {"range": range_id, "first": first_heads, "last": list(last_heads)}

    def propagate_heads(rows: Iterator[dict]) -> list[dict]:
        ranges = sorted(rows, key=itemgetter("range"))
        before = []
        after = []
        for row in ranges:
            row["before"], before = before, (before + row["last"])[-runs_per_side - 1 :]
        for row in reversed(ranges):
            row["after"], after = after, (row["first"] + after)[:runs_per_side]
        return ranges

    heads_type = f"array<struct<{', '.join(map(': '.join, _RUN_HEAD_SCHEMA.items()))}>>"
    heads_df = _map_partitions(
        partitioned_df,
        collect_boundary_heads,
        f"range int, first {heads_type}, last {heads_type}",
    )
    return _map_partitions(
        heads_df.repartition(1),
        propagate_heads,
        f"range int, before {heads_type}, after {heads_type}",
    )


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows, preserving their order."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = iter(func(row for batch in batches for row in batch.to_pylist()))
        while chunk := list(islice(output_rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def extract_main_text(
    pages: DataFrame, max_partners: int = 4, separator: str = " "
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, ``n_shared_lines`` and ``partner_ids``.

    Pages are sorted by host and path, and range-partitioned to spread large hosts across tasks.
    Each page is aligned with up to ``max_partners`` of its nearest non-duplicate pages (its
    partners), and the lines it shares with them are removed. A run of duplicates or near-duplicates
    counts as one page regardless of length. The remaining blocks are joined with ``separator``.

    Null or empty HTML produces empty text, and malformed or very long HTML is parsed as far as
    possible. If a page has no host or is its host's only page, extraction relies on markup alone.
    Pages with the same URL are ordered by ID, duplicate rows are preserved, and other columns are
    ignored.
    """

    def extract_articles(rows: Iterator[dict]) -> Iterator[dict]:
        decompressor = ZstdDecompressor()
        for _, range_rows in groupby(rows, itemgetter("range")):
            for page in _attach_neighbor_pages(range_rows, max_partners):
                content_indices, n_shared_lines, partner_ids = diff_page(
                    page, max_partners
                )
                lines = decompressor.decompress(page["text"]).decode().split("\n")
                yield {
                    "page_id": page["page_id"],
                    "url": page["url"],
                    "text": separator.join(lines[i] for i in content_indices),
                    "n_shared_lines": n_shared_lines,
                    "partner_ids": partner_ids,
                }

    host, path = (
        regexp_extract(text_or_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    parsed_df = pages.select(
        "page_id",
        col("url").cast("binary"),
        nullif(lower(host), lit("")).alias("host"),
        path.alias("path"),
        concat_ws("\t", lower(host), path, format_string("%020d", "page_id")).alias(
            "key"
        ),
        _parse_page(col("html")).alias("lines"),
    )
    # Break ties on a row hash so both reads below see the same order and reuse one shuffle.
    sort_columns = ["range", "key", "tie"]
    partitioned_df = (
        range_partition_with_overlap(parsed_df, "key", 1)
        .repartitionById(get_shuffle_partitions(pages.sparkSession), "range")
        .withColumn("tie", xxhash64("url", "lines"))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("range").orderBy("key", "tie"))
        )
        .select("*", "lines.*")
        .drop("lines")
    )
    heads_df = _find_boundary_run_heads(
        partitioned_df.sortWithinPartitions(sort_columns), max_partners
    ).withColumn("rank", lit(1))
    joined_df = partitioned_df.join(broadcast(heads_df), ["range", "rank"], "left")
    output_schema = (
        f"page_id {dict(parsed_df.dtypes)['page_id']}, url binary,"
        " text string, n_shared_lines int, partner_ids array<long>"
    )
    articles_df = _map_partitions(
        joined_df.sortWithinPartitions(sort_columns), extract_articles, output_schema
    )
    return articles_df.withColumn("url", col("url").cast("string"))
