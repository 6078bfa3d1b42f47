"""Classification of search keywords into categories, learned from click-throughs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordering import first_within
from shoptrail.operators.searches import CLICK_THROUGH_WINDOW_SECONDS
from shoptrail.workspace import materialize

NGRAM_LENGTHS = (3, 4)

# Pseudo-count added to each n-gram's search total, so one seen once cannot outvote a common one.
_VOTE_SMOOTHING = 3

# Votes are scaled to integers so that their sum doesn't depend on the order of addition.
_VOTE_SCALE = 1_000_000


def labeled_searches(actions: DataFrame) -> DataFrame:
    """Return searches with a click-through, labeled with the click's time and ``category``.

    Each row represents ``copies`` duplicate searches.
    """
    events = (
        actions.filter("search_keyword IS NOT NULL OR click_category_id IS NOT NULL")
        .groupBy("session_id", "action_time", col("search_keyword").alias("keyword"))
        .agg(count("*").alias("copies"), F.min("click_category_id").alias("clicked"))
    )
    return (
        first_within(
            events,
            ["session_id"],
            "action_time",
            CLICK_THROUGH_WINDOW_SECONDS,
            answer=col("clicked"),
        )
        .filter("keyword IS NOT NULL AND answer IS NOT NULL")
        .selectExpr(
            "keyword",
            "copies",
            "action_time",
            "answer.time AS clicked_at",
            "answer.value AS category",
        )
    )


def predict_keyword_categories(actions: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict a category for each keyword searched from ``cutoff`` on with a click-through.

    Each character n-gram in a keyword votes for its most frequent category before the cutoff,
    weighted by how consistently it led there. This generalizes to unseen spellings, extra words
    and unsegmented Chinese text.
    """
    search_counts = materialize(
        labeled_searches(actions)
        .filter((col("clicked_at") < cutoff) | (col("action_time") >= cutoff))
        .groupBy((col("action_time") >= cutoff).alias("later"), "keyword", "category")
        .agg(F.sum("copies").alias("searches"))
    )
    total_searches = F.sum("searches").alias("searches")
    confidence = F.max("searches") / (F.sum("searches") + _VOTE_SMOOTHING)
    model = (
        search_counts.filter("NOT later")
        .select(explode(_char_ngrams("keyword")).alias("gram"), "category", "searches")
        .groupBy("gram", "category")
        .agg(total_searches)
        .groupBy("gram")
        .agg(
            _top_category_by("searches"),
            ceil(confidence * confidence * _VOTE_SCALE).alias("votes"),
        )
    )
    holdout_keywords = (
        search_counts.filter("later").groupBy("keyword").agg(total_searches)
    )
    # Shuffle a hash of the keyword; repeating the text per n-gram would be quadratic in its length.
    keyword_id = md5("keyword").alias("keyword_id")
    holdout_keywords = materialize(holdout_keywords.select("*", keyword_id))
    predictions = (
        lookup_join(
            holdout_keywords.select(
                "keyword_id", explode(_char_ngrams("keyword")).alias("gram")
            ),
            model,
            "gram",
        )
        .groupBy("keyword_id", "category")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("keyword_id")
        .agg(_top_category_by("votes"))
    )
    return holdout_keywords.join(predictions, "keyword_id", "left").select(
        "keyword", "searches", col("category").alias("predicted_category_id")
    )


def _char_ngrams(keyword_col: str) -> Column:
    """Return the text's distinct character n-grams, plus an empty n-gram shared by all texts."""
    normalized = regexp_replace(
        concat(lit(" "), lower(keyword_col), lit(" ")), r"(?U)\s+", " "
    )
    ngrams = [
        regexp_extract_all(normalized, lit(f"(?=(.{{{n}}}))"), 1) for n in NGRAM_LENGTHS
    ]
    return array_distinct(concat(*ngrams, array(lit(""))))


def _top_category_by(weight_col: str) -> Column:
    return F.min(struct(-col(weight_col), "category"))["category"].alias("category")
