"""Tests for packing, parsing and updating delimited key=value records."""

import pytest
from pyspark.sql.functions import lit

from shoptrail.operators import packed, sessions
from shoptrail.plans import records
from tests.support import (
    make_action,
    assert_rows,
    make_df,
    collect_rows,
    make_typed_actions,
)


def make_packed_record(spark, text):
    return spark.range(1).select(lit(text).alias("packed"))


def test_unpack_uses_first_well_formed_pair_per_key(spark):
    fields = [packed.Field(key, key, "string") for key in "abcd"]
    result = packed.unpack_records(
        make_packed_record(spark, "xa=0;a=1;b=;c=x=y;a=2"), "packed", fields, ";"
    )
    assert_rows(result, [("1", None, None, None)])


def test_unpack_does_not_fall_back_to_later_value_on_type_mismatch(spark):
    result = packed.unpack_records(
        make_packed_record(spark, "n=x|n=2"), "packed", [packed.Field("n", "n", "int")]
    )
    assert_rows(result, [(None,)])


@pytest.mark.parametrize(
    ("before", "key", "value", "after"),
    [
        ("a=1;b=", "a", "9", "a=9;b="),
        ("a=1;b=", "z", "9", "a=1;b="),
        (";a;a=x=y;aa=1;b=a;A=1;", "a", "9", ";a=9;a=9;aa=1;b=a;A=1;"),
        ("a.=1;ab=2", "a.", r"$1\n", r"a.=$1\n;ab=2"),
    ],
)
def test_update_matches_exact_key_and_is_idempotent(spark, before, key, value, after):
    updated_df = packed.update_packed_records(
        make_packed_record(spark, before), "packed", key, value, ";"
    )
    assert_rows(updated_df, [(after,)])
    assert_rows(
        packed.update_packed_records(updated_df, "packed", key, value, ";"), [(after,)]
    )


def test_update_rejects_value_containing_delimiter(spark):
    with pytest.raises(ValueError):
        packed.update_packed_records(
            make_packed_record(spark, "a=1"), "packed", "a", "x|y"
        )


def test_pack_unpack_round_trip(spark):
    rows = [
        make_action(
            "s", "2019-09-01 7:00:00", search_keyword="岚壶", click_category_id=10
        ),
        make_action(
            "s", "2019-09-01 7:00:09", search_keyword="a b", click_category_id=9
        ),
    ]
    users = make_df(spark, "user_info", [dict(user_id=1, age=30, city="Varnoth ")])
    enriched_sessions = sessions.join_user_profile(
        sessions.summarize_sessions(make_typed_actions(spark, rows)), users
    )
    packed_df = packed.pack_sessions(enriched_sessions).select("packed")
    assert_rows(
        packed.unpack_records(packed_df, "packed", packed.SESSION_FIELDS),
        [
            (
                "s",
                "a b,岚壶",
                "9,10",
                9,
                2,
                "2019-09-01 07:00:00",
                30,
                None,
                None,
                "Varnoth ",
            )
        ],
    )


def test_export_overwrites_previous_output_with_one_line_per_session(
    spark, messy_shop, tmp_path
):
    for _ in range(2):
        exported_df = records.pack_sessions(
            spark, messy_shop, destination=str(tmp_path)
        )
    assert_rows(
        spark.read.text(str(tmp_path / "records")),
        collect_rows(exported_df.select("packed")),
    )
