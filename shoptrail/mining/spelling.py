"""Did-you-mean suggestions using an exact similarity join on edit distance."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    explode,
    expr,
    levenshtein,
    struct,
)

from shoptrail.operators.joins import lookup_join
from shoptrail.workspace import materialize

MAX_EDIT_DISTANCE = 2

# Minimum ratio of a suggestion's session count to the original keyword's.
POPULARITY_FACTOR = 5

_NUM_SEGMENTS = 6


def spelling_suggestions(actions: DataFrame) -> DataFrame:
    """Match each keyword to the closest much more popular keyword within two edits, if any.

    The edit distance must also be less than half the keyword's length. Two edits affect at most
    two of a popular keyword's six segments, so it is compared only with keywords that contain the
    other four at the corresponding positions.
    """
    keywords = materialize(
        actions.filter("search_keyword IS NOT NULL")
        .groupBy(col("search_keyword").alias("keyword"))
        .agg(count_distinct("session_id").alias("session_count"))
    )
    popular_keywords = keywords.filter(
        col("session_count") >= POPULARITY_FACTOR
    ).select(
        col("keyword").alias("suggestion"),
        col("session_count").alias("suggestion_sessions"),
        _generate_signatures([0]),
    )
    distance = levenshtein("keyword", "suggestion", MAX_EDIT_DISTANCE)
    best_match = F.min(
        struct(
            "distance", -col("suggestion_sessions"), "suggestion", "suggestion_sessions"
        )
    )
    return (
        lookup_join(
            keywords.select("*", _generate_signatures([-1, 0, 1])),
            popular_keywords,
            "signature",
        )
        .filter(col("suggestion_sessions") >= POPULARITY_FACTOR * col("session_count"))
        .withColumn("distance", distance)
        .filter("distance > 0 AND 2 * distance < length(keyword)")
        .groupBy("keyword", "session_count")
        .agg(best_match.alias("best"))
        .select(
            "keyword",
            "session_count",
            "best.suggestion",
            "best.distance",
            "best.suggestion_sessions",
        )
    )


def _generate_signatures(length_deltas: list[int]) -> Column:
    """Explode ``keyword`` into one blocking key per choice of two segments and their length deltas.

    Each choice assumes that editing those segments of a source string produced ``keyword``. The
    ``signature`` hashes the source length, the two segment indices and the unedited text.
    """
    edit_structs_sql = ", ".join(
        f"struct({i} AS i, {j} AS j, {delta_i} AS shift, {delta_i + delta_j} AS growth)"
        for i, j in combinations(range(_NUM_SEGMENTS), 2)
        for delta_i, delta_j in product(length_deltas, repeat=2)
    )
    source_length = "(length(keyword) - guess.growth)"

    def build_offset_sql(segment_index: str) -> str:
        return f"int(({segment_index}) * {source_length} div {_NUM_SEGMENTS})"

    first_edit_end = build_offset_sql("guess.i + 1")
    unedited_parts_sql = f"""
        left(keyword, {build_offset_sql("guess.i")}),
        substring(keyword, {first_edit_end} + guess.shift + 1, {build_offset_sql("guess.j")} - {first_edit_end}),
        right(keyword, {source_length} - {build_offset_sql("guess.j + 1")})"""
    hashes_sql = f"transform(array({edit_structs_sql}), guess -> xxhash64({source_length}, guess.i, guess.j, {unedited_parts_sql}))"
    return explode(array_distinct(expr(hashes_sql))).alias("signature")
