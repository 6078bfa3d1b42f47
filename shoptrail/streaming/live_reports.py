"""Incremental reports over raw actions, which may arrive out of order and arbitrarily late.

A late action can change earlier counts, so each micro-batch computes the affected sessions'
contribution before and after the batch and applies the delta to the stored report. Session state
is stored by day, so a batch reads only the few days relevant to it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    arrays_overlap,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    lit,
    struct,
    when,
)

from shoptrail.functions.ratios import rounded_ratio
from shoptrail.functions.times import HOUR, period_index, period_start, to_utc_date
from shoptrail.operators import stats
from shoptrail.operators.cleaning import (
    ID_LIST_COLUMNS,
    count_duplicates,
    normalize_actions,
    rejected_actions,
    scan_actions,
)
from shoptrail.operators.filters import filter_sessions
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordering import top_k
from shoptrail.operators.pages import (
    VIEW_ORDER,
    count_flow_steps,
    compute_page_transitions,
)
from shoptrail.operators.rankings import (
    CATEGORY_COUNTS,
    category_counts,
    category_order,
)
from shoptrail.operators.sessions import (
    join_user_profile,
    merge_sessions,
    summarize_sessions,
)
from shoptrail.operators.tasks import Task
from shoptrail.sources.incremental import (
    IncrementalTable,
    keep_latest_by_key,
    sum_by_key,
)
from shoptrail.streaming.lookups import (
    union_with_fresh_flag,
    foreach_indexed_batch,
    filter_by_changed_keys,
)
from shoptrail.streaming.run import StreamRun, merge_into_table
from shoptrail.workspace import materialize


def _build_signed_deltas(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the pre-batch rows with ``sign`` -1 and the post-batch rows with ``sign`` 1."""
    signs = when(col("fresh"), lit([1])).otherwise(lit([-1, 1]))
    return union_with_fresh_flag(existing_df, new_df).withColumn("sign", explode(signs))


def _with_batch_days(
    index_df: DataFrame, batch_df: DataFrame, day_col: str
) -> DataFrame:
    """Add an ``arrived`` column to the index, listing each session's days in the current batch."""
    batch_days = batch_df.groupBy("session_id").agg(
        collect_set(day_col).alias("arrived")
    )
    return index_df.join(batch_days, "session_id")


class SessionReport:
    """Maintains a task's main report in the ``report`` table, with invalid rows in ``quarantine``.

    Each session's latest summary is clustered by the session's earliest ``date``.
    ``users`` must not change for the lifetime of the report.
    """

    def __init__(
        self, raw_actions: DataFrame, users: DataFrame, task: Task, run: StreamRun
    ):
        self._raw = raw_actions
        self._users = users
        self._task = task
        self._run = run
        actions_in_range = scan_actions(raw_actions, task.start_date, task.end_date)
        unused_cols = (*ID_LIST_COLUMNS, "page_id", "click_product_id", "city_id")
        self._actions = normalize_actions(actions_in_range).drop(*unused_cols)
        summaries = self._summarize(self._actions)
        report = self._with_ratios(stats.count_sessions_by_bucket(summaries))
        sessions_schema_df = summaries.withColumn("first_date", col("last_date"))
        self._sessions = IncrementalTable(
            run.path("sessions"),
            sessions_schema_df,
            keep_latest_by_key("session_id"),
            cluster_by="first_date",
        )
        self._report = IncrementalTable(run.path("report"), report)

    def execute(self) -> DataFrame:
        """Run the streaming queries and return the stored report (all zeros before any action)."""
        self._run.execute(
            report=foreach_indexed_batch(
                self._actions, "session_id", "date", self._update
            ),
            quarantine=self._run.appender(rejected_actions(self._raw), "quarantine"),
        )
        return stats.compute_bucket_ratios(
            sum_by_key()(self._report.read().select(*stats.COUNT_COLUMNS))
        )

    def _update(self, actions: DataFrame, index_df: DataFrame, batch_id: int) -> None:
        # The previous first_date is either a day in this batch or the earliest of the other days.
        candidate_days = concat(
            "arrived", F.slice(array_except("days", "arrived"), 1, 1)
        )
        days_to_read = _with_batch_days(index_df, actions, "date").select(
            explode(candidate_days).alias("first_date")
        )
        existing_df = self._sessions.read(
            before=batch_id,
            within=days_to_read,
            only=filter_by_changed_keys(index_df, "session_id"),
        )
        signed_summaries = _build_signed_deltas(
            existing_df.drop("first_date"), self._summarize(actions)
        )
        session_versions = materialize(merge_sessions(signed_summaries, by=["sign"]))
        first_dates = index_df.select(
            "session_id", array_min("days").alias("first_date")
        )
        self._sessions.apply(
            batch_id,
            session_versions.filter("sign = 1").join(first_dates, "session_id"),
        )

        filtered_sessions = filter_sessions(
            join_user_profile(session_versions, self._users), self._task
        )
        signed_count_exprs = [
            f"sign * {count_col}" for count_col in stats.COUNT_COLUMNS
        ]
        deltas = stats.count_sessions_by_bucket(
            filtered_sessions, by=["sign"]
        ).selectExpr(*signed_count_exprs)
        previous_counts = self._report.read(before=batch_id).select(
            *stats.COUNT_COLUMNS
        )
        self._report.replace(
            batch_id, self._with_ratios(sum_by_key()(previous_counts.union(deltas)))
        )

    def _summarize(self, actions: DataFrame) -> DataFrame:
        task = self._task
        return summarize_sessions(
            actions, keywords=task.keywords, category_ids=task.category_ids
        )

    @staticmethod
    def _with_ratios(counts: DataFrame) -> DataFrame:
        return stats.compute_bucket_ratios(
            counts, keep=[bucket.name for bucket in stats.BUCKETS]
        )


def update_hourly_top_categories(
    raw_actions: DataFrame, run: StreamRun, top_n: int
) -> DataFrame:
    """Maintain the ``top_n`` categories per hour in the ``hourly_rankings`` table.

    Counts never decrease, so only an hour's previous top categories and those updated by the batch
    need to be re-ranked.
    """
    actions = normalize_actions(raw_actions).withColumn(
        "hour_start", period_start("action_time", HOUR)
    )
    counts = category_counts(actions, "hour_start")
    schema_df = counts.select(
        "hour_start", lit(1).alias("rank_no"), "category_id", *CATEGORY_COUNTS
    )
    rankings_table = IncrementalTable(
        run.path("hourly_rankings"),
        schema_df,
        keep_latest_by_key("hour_start", "rank_no"),
    )

    def rank_categories(updated_counts: DataFrame) -> DataFrame:
        updated_counts = materialize(updated_counts)
        previous_top = rankings_table.read(
            only=filter_by_changed_keys(updated_counts, "hour_start")
        )
        candidates = (
            updated_counts.unionByName(previous_top.drop("rank_no"))
            .groupBy("hour_start", "category_id")
            .agg(*[F.max(count_col).alias(count_col) for count_col in CATEGORY_COUNTS])
        )
        return top_k(candidates, ["hour_start"], category_order(), top_n)

    run.execute(
        hourly_rankings=merge_into_table(counts, rankings_table, rank_categories)
    )
    return rankings_table.read()


class PageConversion:
    """Maintains a page flow's daily single-step conversion rates in the ``conversion`` table."""

    _RATES = (
        "action_day date, step int, from_page bigint, to_page bigint, "
        "visits bigint, transitions bigint, rate double"
    )

    def __init__(self, raw_actions: DataFrame, run: StreamRun, flow: Sequence[int]):
        self._run, self._flow = run, flow
        day = to_utc_date("action_time").alias("day")
        self._actions = actions = normalize_actions(raw_actions).select(
            "session_id", *VIEW_ORDER, day
        )
        self._views = IncrementalTable(
            run.path("views"),
            count_duplicates(actions),
            sum_by_key(*actions.columns),
            cluster_by="day",
        )
        schema_df = raw_actions.sparkSession.createDataFrame([], self._RATES)
        self._rates = IncrementalTable(run.path("conversion"), schema_df)

    def execute(self) -> DataFrame:
        """Run the streaming query and return the stored conversion rates."""
        writer = foreach_indexed_batch(self._actions, "session_id", "day", self._update)
        self._run.execute(conversion=writer)
        return self._rates.read().drop("step")

    def _update(self, actions: DataFrame, index_df: DataFrame, batch_id: int) -> None:
        new_views = self._views.apply(batch_id, count_duplicates(actions))
        # Adjacent page views fall on the same day, or on the session's previous or next active day.
        adjacent_days = F.filter(
            "days",
            lambda day, i: arrays_overlap(
                "arrived", array(get("days", i - 1), day, get("days", i + 1))
            ),
        )
        existing_views = self._views.read(
            before=batch_id,
            within=_with_batch_days(index_df, new_views, "day").select(
                explode(adjacent_days).alias("day")
            ),
            only=lambda stored_views: _get_neighboring_views(stored_views, new_views),
        )
        signed_views = _build_signed_deltas(existing_views, new_views)
        transitions = compute_page_transitions(
            signed_views, ["session_id", "sign"], [*VIEW_ORDER, "fresh"]
        ).withColumns(
            {
                "action_day": to_utc_date("action_time"),
                "moves": col("sign") * col("moves"),
            }
        )
        deltas = count_flow_steps(transitions, self._flow, "action_day")
        previous_counts = self._rates.read(before=batch_id).drop("rate")
        counts = sum_by_key("action_day", "step", "from_page", "to_page")(
            previous_counts.unionByName(deltas)
        )
        self._rates.replace(
            batch_id, counts.withColumn("rate", rounded_ratio("transitions", "visits"))
        )


def _get_neighboring_views(stored_views: DataFrame, new_views: DataFrame) -> DataFrame:
    """Return the stored page views that could be adjacent to a new view.

    For each session, these are all views in hours that have new views, plus the first and last
    view of each remaining hour. Omitting the rest affects the pre-batch and post-batch counts
    equally, and avoids re-sorting the full history of an unbounded session.
    """
    hour = period_index("action_time", HOUR)
    affected_hours = new_views.groupBy("session_id").agg(
        collect_set(hour).alias("hours")
    )
    view = struct(*VIEW_ORDER)
    return (
        lookup_join(stored_views, affected_hours, "session_id")
        .groupBy("session_id", "day", hour, when(array_contains("hours", hour), view))
        .agg(
            array_distinct(array(F.min(view), F.max(view))).alias("ends"),
            F.sum("copies").alias("copies"),
        )
        .select("session_id", inline("ends"), "day", "copies")
    )
