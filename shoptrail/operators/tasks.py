"""Parse and validate analysis task parameters: date range, audience filters and page flow."""

import logging
from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    size,
    when,
)

from shoptrail.functions.text import (
    parse_json_object,
    null_if,
    quote_json_numbers,
    parse_text_list,
)
from shoptrail.functions.times import parse_date
from shoptrail.operators.ordering import top_k

# The keys of a task's JSON object.
TASK_PARAM_KEYS = (
    "startDate",
    "endDate",
    "startAge",
    "endAge",
    "professionals",
    "cities",
    "sex",
    "keywords",
    "categoryIds",
    "targetPageFlow",
)
SINGLE_AGE_BOUND_WARNING = "only one age bound is set, so the age filter is ignored"

_NUMBER_PATTERN = r"\A\d{1,9}\z"
_MAX_LOGGED_TASKS = 20

log = logging.getLogger(__name__)


class InvalidTask(ValueError):
    """Raised when a task's parameters are invalid."""


@dataclass(frozen=True)
class Task:
    """An analysis request. Ranges are inclusive; a ``None`` or empty filter matches everything."""

    start_date: date
    end_date: date
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    sex: str | None = None
    keywords: tuple[str, ...] = ()
    category_ids: tuple[int, ...] = ()
    page_flow: tuple[int, ...] = ()

    def required_page_flow(self) -> tuple[int, ...]:
        """Return the page flow, or raise :class:`InvalidTask` if it has fewer than two pages."""
        if len(self.page_flow) < 2:
            raise InvalidTask("targetPageFlow must list at least two page ids")
        return self.page_flow


def parse_tasks(requests: DataFrame) -> DataFrame:
    """Parse ``(task_id, task_params)`` rows into the typed fields of :class:`Task`.

    Invalid tasks have null fields and a ``problem`` of ``bad_json``, ``bad_date`` or
    ``bad_number``. Missing, null or empty parameters are treated as unset. The age filter requires
    both bounds; ``lone_age`` flags tasks that set only one. A malformed page flow is treated as
    unset, because only the page reports need it.
    """
    schema = ", ".join(f"{key} string" for key in TASK_PARAM_KEYS)
    params = col("task_params")
    raw_params = requests.select(
        "task_id",
        parse_json_object(params, schema).isNotNull().alias("is_object"),
        from_json(quote_json_numbers(params), schema).alias("body"),
    ).select(
        "task_id",
        "is_object",
        *[null_if(col("body")[key], "").alias(key) for key in TASK_PARAM_KEYS],
    )

    start = parse_date(col("startDate"))
    end = parse_date(col("endDate"))
    age_bounds = array_compact(array("startAge", "endAge"))
    categories = parse_text_list(col("categoryIds"))
    pages = parse_text_list(col("targetPageFlow"))
    error_code = (
        when(~col("is_object"), "bad_json")
        .when(start.isNull() | end.isNull(), "bad_date")
        .when(~_all_numeric(concat(age_bounds, categories)), "bad_number")
    )
    field_exprs = {
        "start_date": start,
        "end_date": end,
        "start_age": when(size(age_bounds) == 2, col("startAge").try_cast("int")),
        "end_age": when(size(age_bounds) == 2, col("endAge").try_cast("int")),
        "professionals": parse_text_list(col("professionals")),
        "cities": parse_text_list(col("cities")),
        "sex": col("sex"),
        "keywords": parse_text_list(col("keywords")),
        "category_ids": categories.try_cast("array<bigint>"),
        "page_flow": when(_all_numeric(pages), pages.try_cast("array<bigint>")),
        "lone_age": size(age_bounds) == 1,
    }
    is_valid = col("problem").isNull()
    return raw_params.withColumn("problem", error_code).select(
        "task_id",
        "problem",
        *[when(is_valid, expr).alias(name) for name, expr in field_exprs.items()],
    )


def _all_numeric(values: Column) -> Column:
    return forall(values, lambda value: value.rlike(_NUMBER_PATTERN))


def parse_task(spark: SparkSession, params: str) -> Task:
    """Parse one task's JSON using :func:`parse_tasks`, raising :class:`InvalidTask` if invalid."""
    request = spark.sql(
        "SELECT 0 AS task_id, :params AS task_params", args={"params": params}
    )
    parsed = parse_tasks(request).first()
    if parsed.problem:
        raise InvalidTask(f"The task cannot run: {parsed.problem}")
    if parsed.lone_age:
        log.warning("In this task %s", SINGLE_AGE_BOUND_WARNING)
    field_values = {
        f.name: parsed[f.name] for f in fields(Task) if parsed[f.name] is not None
    }
    return Task(
        **{k: tuple(v) if isinstance(v, list) else v for k, v in field_values.items()}
    )


def find_task_issues(tasks: DataFrame) -> DataFrame:
    """The ``finding`` about each parsed task that cannot run or that sets only one age bound."""
    issue = coalesce("problem", when(col("lone_age"), SINGLE_AGE_BOUND_WARNING)).alias(
        "finding"
    )
    return tasks.select("task_id", issue).dropna(subset="finding")


def log_task_issues(issues: DataFrame) -> None:
    """Log warnings for the first tasks of each issue type, including the total number affected."""
    counts = dict(issues.groupBy("finding").count().collect())
    for task in sorted(
        top_k(issues, ["finding"], ["task_id"], _MAX_LOGGED_TASKS).collect()
    ):
        log.warning(
            "Task %s: %s (one of %d)", task.task_id, task.finding, counts[task.finding]
        )
