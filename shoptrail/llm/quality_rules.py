"""Spark SQL quality rules that reject documents that are outliers for their language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from shoptrail.llm.covariance import RobustCovariance, chi_square_quantile
from shoptrail.llm.frames import bind_once, checkpoint_to_storage
from shoptrail.llm.text import WORD_PATTERN, text_or_empty, words
from shoptrail.operators.joins import lookup_join
from shoptrail.workspace import materialize, materialize_with_metrics

REPEAT_WINDOW = 8
_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Maps each feature, transformed to reduce skewness, to its minimum meaningful difference. Without
# this floor, a single symbol would be an outlier in a group where most texts have none.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "ln(n_distinct_words) / ln(n_words)": 0.03,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_repeat_words / n_words)": 0.2,
    # In a group without duplicate lines, a ratio of 1/2 exceeds the threshold and 1/3 does not.
    "sqrt(n_dup_lines / n_lines)": 0.125,
}


@dataclass(frozen=True)
class RuleSettings:
    """Base rule thresholds, minimum group size to fit a model, and outlier confidence level."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_group: int = 50
    confidence: float = 0.9999


def _hash_windows(tokens: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` tokens (a power of two) from the hashes of its halves."""
    if width == 1:
        return transform(tokens, lambda word: xxhash64(word))
    half_width = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        def combine_pair(right_hash: Column, i: Column) -> Column:
            high = shiftleft(half_hashes[i], half_width)
            low = shiftrightunsigned(half_hashes[i], 64 - half_width)
            return right_hash.bitwiseXOR(high).bitwiseXOR(low)

        return transform(
            F.slice(half_hashes, half_width + 1, F.size(half_hashes)), combine_pair
        )

    return bind_once(_hash_windows(tokens, half_width), combine_halves)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a window that occurs more than once, in O(n log n)."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
        )
        return when(F.size(array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bind_once(
                bind_once(sort_array(windows), find_duplicate_starts),
                count_covered_words,
            )
        )

    return bind_once(_hash_windows(tokens, REPEAT_WINDOW), count_from_hashes)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` and ``source`` with counts computed over its full text."""
    text = col("text")
    tokens = col("words")
    lines = col("lines")
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(concat_ws("", tokens)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(array_distinct(tokens)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return (
        docs.select("doc_id", "lang", "source", text_or_empty().alias("text"))
        .withColumns({"words": words(text), "lines": lines_with_words})
        .select(
            "doc_id",
            "lang",
            "source",
            *[n.cast("long").alias(name) for name, n in counts.items()],
        )
    )


def evaluate_documents(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return each row's statistics, ``base_failed`` flag, Mahalanobis ``distance`` and ``kept`` flag.

    Texts that are null, empty, too short or too repetitive fail the base rules and get a null
    distance. The rest are scored against the robust covariance of their language and source. If
    that group is too small, scoring falls back to the language and then to the whole corpus. If the
    corpus is also too small, they are kept with a null distance.

    A null language or source is a regular grouping value. Duplicate rows are each counted and
    returned, a group of identical texts is kept, and other columns are ignored.
    """
    too_repetitive = 100 * col("n_repeat_words") > settings.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < max(settings.min_words, 2)) | too_repetitive
    stats_df = checkpoint_to_storage(
        text_statistics(docs).withColumn("base_failed", base_failed), "text_statistics"
    )
    passed_df = stats_df.filter("NOT base_failed")
    feature_columns = [
        expr(feature).alias(f"x{i}") for i, feature in enumerate(FEATURES)
    ]

    peer_groups_df = materialize(_resolve_peer_groups(passed_df, settings.min_group))
    group_keys = array(_group_key("lang", "source"), _group_key("lang"), _group_key())
    candidates_df = passed_df.select(
        explode(group_keys).alias("group"), *feature_columns
    )
    model_groups_df = peer_groups_df.groupBy("group").agg(F.max("size").alias("size"))
    training_df = checkpoint_to_storage(
        lookup_join(candidates_df, model_groups_df, "group", "semi", weight="size"),
        "rule_points",
    )
    estimator = RobustCovariance(list(FEATURES.values()))
    models_df = lookup_join(
        peer_groups_df.drop("size"), estimator.fit(training_df), "group", weight="size"
    )

    feature_columns = [
        when(~col("base_failed"), x).alias(f"x{i}")
        for i, x in enumerate(feature_columns)
    ]
    features_df = stats_df.select(
        "*", _group_key("lang", "source").alias("own"), *feature_columns
    )
    squared_distance = when(
        expr("center IS NOT NULL AND NOT base_failed"), estimator.squared_distance()
    )
    max_distance = chi_square_quantile(settings.confidence, len(FEATURES)) ** 0.5
    return (
        lookup_join(features_df, models_df, "own", "left")
        .select(*stats_df.columns, F.round(sqrt(squared_distance), 6).alias("distance"))
        .withColumn(
            "kept", coalesce(col("distance") <= max_distance, ~col("base_failed"))
        )
    )


def _group_key(*columns: str) -> Column:
    """Hash ``columns`` into a null-safe grouping key."""
    return xxhash64(
        to_json(array(lit(""), *[col(name).cast("string") for name in columns]))
    )


def _resolve_peer_groups(passed_df: DataFrame, min_group_size: int) -> DataFrame:
    """Map each language/source group (``own``) to the most specific ``group`` large enough to model."""
    group_counts_df, metrics = materialize_with_metrics(
        passed_df.groupBy(
            _group_key("lang", "source").alias("own"),
            _group_key("lang").alias("language"),
        ).count(),
        docs=F.sum("count"),
    )
    language_counts_df = group_counts_df.groupBy("language").agg(
        F.sum("count").alias("language_docs")
    )
    candidates = [
        struct(group.alias("group"), size.cast("long").alias("size"))
        for group, size in (
            (col("own"), col("count")),
            (col("language"), col("language_docs")),
            (_group_key(), lit(metrics["docs"])),
        )
    ]
    eligible_groups = F.filter(
        array(*candidates), lambda candidate: candidate["size"] >= min_group_size
    )
    return lookup_join(group_counts_df, language_counts_df, "language").select(
        "own", inline(F.slice(eligible_groups, 1, 1))
    )
