"""Page navigation metrics. A session's actions are ordered by time, then by page id."""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    inline,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.functions.ratios import rounded_ratio, sum_if
from shoptrail.functions.times import MINUTE, period_index, seconds_between
from shoptrail.operators.cleaning import count_duplicates
from shoptrail.operators.joins import HOT_KEY_FRACTION, summarize_frequencies
from shoptrail.operators.ordering import SLICE_SECONDS, with_neighbors
from shoptrail.workspace import (
    ROWS_PER_TASK,
    fits_one_task,
    materialize,
    estimate_num_partitions,
)

VIEW_ORDER = ("action_time", "page_id")
LONGEST_DWELL = 30 * MINUTE

# Sessions with fewer actions than this cause little skew and need no time slicing.
LONG_SESSION = ROWS_PER_TASK // 10


def count_page_views(actions: DataFrame, dealt_by: str | None = None) -> DataFrame:
    """Deduplicate actions by session, second and page, storing the row count in ``copies``.

    These actions tie in the sort order, so they are collapsed before any lag or lead lookup.
    """
    return count_duplicates(actions, "session_id", *VIEW_ORDER, dealt_by=dealt_by)


def with_adjacent_views(
    views: DataFrame, tasks: int | None = None, whole: bool = False, **offsets: int
) -> DataFrame:
    """Add the time and page of the views at the named offsets within the session."""
    return with_neighbors(views, ["session_id"], VIEW_ORDER, tasks, whole, **offsets)


def compute_page_transitions(
    views: DataFrame,
    keys: Sequence[str] = ("session_id",),
    order: Sequence[str] = VIEW_ORDER,
    tasks: int | None = None,
    whole: bool = False,
) -> DataFrame:
    """Count transitions from ``from_page`` to ``to_page`` at each ``action_time`` as ``moves``.

    ``to_page`` is null for a session's last action, so ``moves`` sums to the total action count.
    """
    next_transition = struct(
        col("next.page_id").alias("to_page"), lit(1).cast("bigint").alias("moves")
    )
    self_loop = struct(
        col("page_id").alias("to_page"), (col("copies") - 1).alias("moves")
    )
    return (
        with_neighbors(views, keys, order, tasks, whole, next=1)
        .select(
            *keys,
            "action_time",
            col("page_id").alias("from_page"),
            inline(array(next_transition, self_loop)),
        )
        .filter("moves > 0")
    )


def count_flow_steps(moves: DataFrame, flow: Sequence[int], *by: str) -> DataFrame:
    """Count ``visits`` and ``transitions`` for each visited flow ``step``, grouped by ``by``."""
    return (
        moves.withColumnRenamed("to_page", "next_page")
        .join(broadcast(_build_flow_steps(moves.sparkSession, flow)), "from_page")
        .groupBy(*by, "step", "from_page", "to_page")
        .agg(
            F.sum("moves").alias("visits"),
            sum_if(col("next_page") == col("to_page"), col("moves")).alias(
                "transitions"
            ),
        )
    )


def _build_flow_steps(spark: SparkSession, flow: Sequence[int]) -> DataFrame:
    """Build a lookup table with one row per pair of consecutive pages in ``flow``."""
    pairs = enumerate(itertools.pairwise(flow), 1)
    rows = ", ".join(
        f"({step}, {source:d}L, {target:d}L)" for step, (source, target) in pairs
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS steps(step, from_page, to_page)")


def page_conversion(
    actions: DataFrame, sessions: DataFrame, flow: Sequence[int]
) -> DataFrame:
    """Compute the direct conversion rate between consecutive ``flow`` pages for ``sessions``.

    Each hour of a session is pre-aggregated to one row with its counts and first and last page.
    Only those rows go through the session-level window and the join to ``sessions``.
    """
    steps = list(enumerate(itertools.pairwise(flow), 1))
    hour_window = Window.partitionBy("session_id", "hour").orderBy(*VIEW_ORDER)
    hourly_aggs = [
        expr(agg_sql)
        for step, (source, target) in steps
        for agg_sql in (
            f"sum(if(page_id = {source:d}, copies, 0)) AS visits_{step}",
            f"sum(if(page_id = {source:d}, int(next_page <=> {target:d})"
            f" + if(page_id = {target:d}, copies - 1, 0), 0)) AS moves_{step}",
        )
    ]
    hourly_counts = (
        count_page_views(actions)
        .withColumn("hour", period_index("action_time", SLICE_SECONDS))
        .withColumns(
            {
                "next_page": lead("page_id").over(hour_window),
                "place": row_number().over(hour_window),
            }
        )
        .groupBy("session_id", "hour")
        .agg(
            expr("max(if(place = 1, page_id, NULL)) AS first_page"),
            expr("max_by(page_id, place) AS last_page"),
            *hourly_aggs,
        )
    )
    totals_sql = ", ".join(
        f"struct({step} AS step, {source:d}L AS from_page, {target:d}L AS to_page,"
        f" coalesce(sum(visits_{step}), 0) AS visits, coalesce(sum(moves_{step}), 0)"
        f" + count_if(last_page = {source:d} AND next_page = {target:d}) AS transitions)"
        for step, (source, target) in steps
    )
    session_window = Window.partitionBy("session_id").orderBy("hour")
    return (
        hourly_counts.withColumn("next_page", lead("first_page").over(session_window))
        .join(sessions.select("session_id").hint("merge"), "session_id", "left_semi")
        .selectExpr(f"array({totals_sql}) AS steps")
        .select(inline("steps"))
        .withColumn("rate", rounded_ratio("transitions", "visits"))
    )


def _count_in_sessions(
    actions: DataFrame,
    extract: Callable[[DataFrame, int | None, bool], DataFrame],
    *keys: str,
) -> DataFrame:
    """Aggregate the output of ``extract`` into ``session_count`` and ``occurrences`` per ``keys``.

    ``extract(views, tasks, whole)`` must return ``session_id``, ``keys`` and ``occurrences``
    columns and forward its last two arguments to :func:`with_neighbors`.

    Short sessions are shuffled once, by session, with no further shuffle until the final
    aggregation. A first pass detects long sessions, which are processed separately in time slices.
    """
    spark = actions.sparkSession
    actions = actions.select("session_id", *VIEW_ORDER)
    occurrences = F.sum("occurrences").alias("occurrences")

    def extract_unsliced(views: DataFrame) -> DataFrame:
        # Keep session_id on only one row per session and key, so each session is counted once.
        # Sorting buffers the task's rows once, whereas a groupBy would need two hash tables.
        is_first = (
            row_number().over(Window.partitionBy("session_id", *keys).orderBy(*keys))
            == 1
        )
        matches = extract(views, None, True)
        return matches.withColumn("session_id", when(is_first, col("session_id")))

    def aggregate_matches(matches: DataFrame) -> DataFrame:
        return matches.groupBy(*keys).agg(
            count("session_id").alias("session_count"), occurrences
        )

    session_hash = xxhash64("session_id")
    sessions = actions.select(session_hash.alias("session"))
    total_rows, hot_keys = summarize_frequencies(
        sessions, "session", HOT_KEY_FRACTION, LONG_SESSION
    ).first()
    if fits_one_task(total_rows):
        return aggregate_matches(extract_unsliced(count_page_views(actions)))
    long_sizes = {session: size for session, size in hot_keys if size >= LONG_SESSION}
    is_long = session_hash.isin(list(long_sizes))
    long_row_count = sum(long_sizes.values())

    # Use smaller partitions: these tasks sort twice and then aggregate, one step more than usual.
    num_partitions = estimate_num_partitions(
        spark, (total_rows - long_row_count) * 3 // 2
    )
    short_actions = actions.filter(~is_long).repartition(num_partitions, "session_id")
    short_matches = extract_unsliced(
        count_page_views(short_actions, dealt_by="session_id")
    )
    if not long_sizes:
        return aggregate_matches(short_matches)

    long_views = count_page_views(materialize(actions.filter(is_long)))
    long_matches = extract(
        long_views, estimate_num_partitions(spark, long_row_count), False
    )
    return aggregate_matches(
        short_matches.unionByName(
            long_matches.groupBy("session_id", *keys).agg(occurrences)
        )
    )


def page_transitions(actions: DataFrame) -> DataFrame:
    """Return each page pair's transition count, session count and share of outgoing transitions."""
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_page"))

    def extract_transitions(
        views: DataFrame, tasks: int | None, whole: bool
    ) -> DataFrame:
        return (
            compute_page_transitions(views, tasks=tasks, whole=whole)
            .filter("to_page IS NOT NULL")
            .selectExpr("session_id", "from_page", "to_page", "moves AS occurrences")
        )

    return (
        _count_in_sessions(actions, extract_transitions, "from_page", "to_page")
        .selectExpr(
            "from_page", "to_page", "occurrences AS transitions", "session_count"
        )
        .withColumn("share", col("transitions") / total_outgoing)
    )


def top_page_paths(actions: DataFrame, length: int, k: int) -> DataFrame:
    """Return the top ``k`` paths of ``length`` pages by session count.

    Consecutive views of the same page count as one.
    """
    lead_offsets = {f"ahead_{offset}": offset for offset in range(1, length)}
    page_columns = ["page_id", *[f"{name}.page_id" for name in lead_offsets]]
    path = concat_ws(",", *page_columns).alias("page_path")

    def extract_paths(views: DataFrame, tasks: int | None, whole: bool) -> DataFrame:
        deduplicated_views = (
            with_adjacent_views(views, tasks, whole, next=1)
            .filter("NOT next.page_id <=> page_id")
            .select("session_id", *VIEW_ORDER)
        )
        return (
            with_adjacent_views(deduplicated_views, tasks, whole, **lead_offsets)
            .filter(col(page_columns[-1]).isNotNull())
            .select("session_id", path, lit(1).alias("occurrences"))
        )

    return (
        _count_in_sessions(actions, extract_paths, "page_path")
        .orderBy(desc("session_count"), desc("occurrences"), "page_path")
        .limit(k)
    )


def compute_page_engagement(actions: DataFrame) -> DataFrame:
    """Compute views, entries, exits, bounces and mean dwell time for each page.

    Dwell time is the number of seconds until the next action. Gaps over 30 minutes are treated as
    abandoned tabs and excluded from the mean.
    """
    copies = col("copies")
    is_entry = col("previous").isNull()
    is_exit = col("next").isNull()
    dwell_seconds = seconds_between("action_time", "next.action_time")
    is_valid_dwell = dwell_seconds <= LONGEST_DWELL
    dwell_count = F.sum(copies - 1) + count_if(is_valid_dwell)
    return (
        with_adjacent_views(count_page_views(actions), previous=-1, next=1)
        .groupBy("page_id")
        .agg(
            F.sum(copies).alias("view_count"),
            count_if(is_entry).alias("entries"),
            count_if(is_exit).alias("exits"),
            count_if(is_entry & is_exit & (copies == 1)).alias("bounces"),
            try_divide(sum_if(is_valid_dwell, dwell_seconds), dwell_count).alias(
                "avg_dwell"
            ),
        )
    )
