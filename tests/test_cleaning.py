"""Tests for casting and validating the raw tables. The corrupted values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from shoptrail.functions import times
from shoptrail.operators import cleaning
from tests.messy_shop import INVALID_DATES, INVALID_TIMES
from tests.support import (
    make_action,
    assert_rows,
    make_df,
    collect_rows,
    make_typed_actions,
)

NOON = "2019-09-10 12:00:00"


def test_raw_rows_are_normalized_or_rejected_with_first_failure_reason(spark):
    rows = [
        make_action("ok", NOON),
        make_action(None, "junk", date="junk"),
        make_action("", NOON),
    ]
    rows += [make_action("s", "junk", date=day) for day in INVALID_DATES]
    rows += [make_action("s", time, date="2019-09-10") for time in INVALID_TIMES]
    raw_df = make_df(spark, "user_visit_action", rows)

    assert_rows(cleaning.normalize_actions(raw_df).select("session_id"), [("ok",)])
    rejected_df = cleaning.rejected_actions(raw_df)
    assert_rows(
        rejected_df.groupBy("reason").count(),
        [
            ("no_session", 2),
            ("bad_date", len(INVALID_DATES)),
            ("bad_time", len(INVALID_TIMES)),
        ],
    )
    assert_rows(rejected_df.drop("reason"), collect_rows(raw_df)[1:])


@pytest.mark.parametrize(
    ("text", "ids"),
    [
        (",5,7,", (5, 7)),
        ("5", (5,)),
        ("", ()),
        (None, ()),
        (" 5 ,5,-1,x,007,1 2,5\n,٣", (5, 5, 7)),
        ("9" * 18 + "," + "9" * 19, (10**18 - 1,)),
    ],
)
def test_id_lists_preserve_order_and_duplicates_and_drop_invalid_ids(spark, text, ids):
    typed_df = make_typed_actions(spark, [make_action("s", NOON, pay_product_ids=text)])
    assert_rows(typed_df.select("pay_product_ids"), [(ids,)])


def test_sentinel_values_become_null_and_whitespace_is_preserved(spark):
    rows = [
        make_action("s ", NOON, user=-1, search_keyword=""),
        make_action("S", NOON, -1, -2, search_keyword=" "),
    ]
    typed_df = make_typed_actions(spark, rows).select(
        "session_id", "user_id", "page_id", "search_keyword", "city_id"
    )
    assert_rows(typed_df, [("s ", None, 1, None, None), ("S", -2, -1, " ", None)])


@pytest.mark.parametrize(
    ("text", "keys"),
    [
        (
            "2019-09-20 7:05:09",
            ("2019-09-20", "20190920", "2019-09-20_07", "201909200705"),
        ),
        (
            "2019-03-10 2:30:00",
            ("2019-03-10", "20190310", "2019-03-10_02", "201903100230"),
        ),
        (
            "1969-12-31 23:59:59",
            ("1969-12-31", "19691231", "1969-12-31_23", "196912312359"),
        ),
        (
            "0001-01-01 0:00:00",
            ("0001-01-01", "00010101", "0001-01-01_00", "000101010000"),
        ),
    ],
)
def test_time_keys_are_zero_padded_and_in_utc(spark, text, keys):
    formatters = (times.format_day, times.day_key, times.hour_key, times.minute_key)
    typed_df = make_typed_actions(spark, [make_action("s", text)])
    assert_rows(
        typed_df.select([formatter("action_time") for formatter in formatters]), [keys]
    )


def test_date_filter_selects_same_rows_before_and_after_normalization(spark):
    days = ["2019-08-31", "2019-09-01", "2019-09-30", "2019-10-01", "2019-09-1"]
    raw_df = make_df(
        spark, "user_visit_action", [make_action(day, NOON, date=day) for day in days]
    )
    date_range = date(2019, 9, 1), date(2019, 9, 30)
    for result in (
        cleaning.normalize_actions(cleaning.scan_actions(raw_df, *date_range)),
        cleaning.scan_actions(cleaning.normalize_actions(raw_df), *date_range),
    ):
        assert_rows(result.select("session_id"), [("2019-09-01",), ("2019-09-30",)])


def test_product_status_requires_integer_in_single_valid_json_object(spark):
    cases = {
        '{"product_status": 1}': 1,
        ' {"x": [1, {}], "product_status": -2147483648}\n': -(2**31),
        "{}": None,
        "junk": None,
        '{"product_status": 1} junk': None,
        '{"product_status": 1},{"_seal": 1}]': None,
        '{"product_status": "1"}': None,
        '{"product_status": 1.0}': None,
    }
    rows = [
        {"product_id": n, "product_name": text, "extend_info": text}
        for n, text in enumerate(cases)
    ]
    products = cleaning.normalize_products(make_df(spark, "product_info", rows))
    assert_rows(products.drop("product_id"), list(cases.items()))


def test_count_duplicates_distinguishes_null_from_empty_string(spark):
    rows = [make_action("s", NOON)] * 2 + [make_action("s", NOON, search_keyword="")]
    counts = cleaning.count_duplicates(make_df(spark, "user_visit_action", rows))
    assert_rows(counts.select("search_keyword", col("copies")), [(None, 2), ("", 1)])
