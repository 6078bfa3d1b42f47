"""Tests for table storage: loads, overwrites, incremental updates and failure recovery."""

from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.plans import (
    reports,
    reports_sql,
    sessions,
    streams,
    warehouse,
    warehouse_sql,
)
from shoptrail.plans.inputs import DEFAULT_TASK
from shoptrail.sources.files import ManagedFolders
from shoptrail.sources.incremental import (
    IncrementalTable,
    keep_latest_by_key,
    sum_by_key,
)
from shoptrail.sources.reports import FolderReports
from shoptrail.sources.schemas import SchemaMismatch
from shoptrail.sources.tables import read_table
from tests.messy_shop import make_messy_tables
from tests.support import (
    make_action,
    append_rows,
    assert_matches_sql,
    assert_rows,
    executed_plan,
    collect_rows,
    run_sql,
    utc,
)


def make_amounts(spark, num_keys, amount):
    return spark.range(num_keys).selectExpr("id", f"bigint({amount}) AS amount")


def inject_failure(df):
    """Add a filter that raises an error at execution time to simulate a job failure."""
    return df.filter("raise_error('stopped') IS NULL")


def test_load_is_idempotent_and_reports_read_from_catalog(spark, messy_shop, tmp_path):
    for _ in range(2):
        totals = warehouse.load_warehouse_tables(
            spark, messy_shop, warehouse=str(tmp_path), schema="shop"
        )
    assert_matches_sql(totals, messy_shop, warehouse_sql.LOAD_WAREHOUSE_TABLES)
    report = reports.session_aggr_stat(spark, "catalog:shop", taskid="adhoc")
    assert_matches_sql(report, messy_shop, reports_sql.SESSION_AGGR_STAT)
    streaming_report = streams.stream_session_aggr_stat(spark, "catalog:shop")
    assert_rows(streaming_report, collect_rows(report.drop("taskid")))


def test_schema_mismatch_aborts_load_before_any_write(spark, tmp_path):
    shop = append_rows(tmp_path / "shop", user_visit_action=[], user_info=[])
    pq.write_table(
        pa.table({"product_id": ["1"], "price": [1]}), f"{shop}/product_info.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="product_id is string.*is missing.*price is not declared"
    ):
        warehouse.load_warehouse_tables(
            spark, shop, warehouse=str(tmp_path / "warehouse")
        )
    assert not (tmp_path / "warehouse").exists()


def test_reads_raw_log_partitioned_by_date(spark, tmp_path):
    unpartitioned_dir = append_rows(
        tmp_path / "flat", user_visit_action=[make_action("s", "2019-09-01 7:00:00")]
    )
    actions = read_table(spark, unpartitioned_dir, "user_visit_action")
    actions.write.partitionBy("date").parquet(
        str(tmp_path / "user_visit_action.parquet")
    )
    assert_rows(
        read_table(spark, str(tmp_path), "user_visit_action"), collect_rows(actions)
    )


def test_stored_and_quarantined_row_counts_sum_to_input(spark, messy_shop, tmp_path):
    for _ in range(2):
        stored_df = warehouse.normalize_actions(
            spark, messy_shop, destination=str(tmp_path)
        )
    quarantined_df = spark.read.parquet(str(tmp_path / "invalid_actions.parquet"))
    assert stored_df.count() + quarantined_df.count() == len(
        make_messy_tables()["user_visit_action"]
    )


def test_typed_source_prunes_date_partitions(spark, tmp_path):
    shop = append_rows(tmp_path, **make_messy_tables())
    warehouse.normalize_actions(spark, shop, destination=shop)
    september_df = warehouse.scan_actions(spark, f"typed:{shop}")
    assert "PartitionFilters: [isnotnull(date" in executed_plan(
        september_df.select("page_id")
    )
    assert_matches_sql(september_df, shop, warehouse_sql.SCAN_ACTIONS)
    top_categories = reports.top_categories(spark, f"typed:{shop}", taskid="adhoc")
    assert_matches_sql(top_categories, shop, reports_sql.TOP_CATEGORIES)


def test_stale_typed_table_does_not_shadow_raw_log(spark, tmp_path):
    shop = append_rows(
        tmp_path, user_visit_action=[make_action("old", "2019-09-01 7:00:00")]
    )
    warehouse.normalize_actions(spark, shop, destination=shop)
    append_rows(shop, user_visit_action=[make_action("new", "2019-09-02 7:00:00")])
    assert_rows(
        sessions.session_summary(spark, shop).select("session_id"), [("old",), ("new",)]
    )


def test_reports_append_without_taskid_and_overwrite_on_same_taskid(
    spark, messy_shop, tmp_path
):
    for taskid in (None, None, "again", "again"):
        reports.top_categories(
            spark, messy_shop, taskid=taskid, reports=FolderReports(str(tmp_path))
        )
    assert spark.read.parquet(str(tmp_path / "top_categories")).count() == 30


def test_catalog_reports_get_new_taskids_and_preserve_existing_reports(
    spark, messy_shop, tmp_path
):
    store = FolderReports(str(tmp_path))
    existing_report = reports.session_aggr_stat(
        spark, messy_shop, task=reports.OCTOBER_TASK, reports=store
    )
    first, second, third = sorted(
        collect_rows(reports.report_from_catalog(spark, messy_shop, reports=store))
    )
    (september_row,) = collect_rows(run_sql(messy_shop, reports_sql.SESSION_AGGR_STAT))
    assert (
        first[2:] == second[2:] == september_row[1:]
        and third[2:] == collect_rows(existing_report)[0][1:]
    )
    stored_taskids = {
        row.taskid
        for row in spark.read.parquet(f"{store.path}/session_aggr_stat").collect()
    }
    assert [len(taskid) for taskid in stored_taskids] == [36] * 4 and {
        first[1],
        second[1],
        third[1],
    } < stored_taskids


def test_deduplication_never_overwrites(spark, tmp_path):
    shop = append_rows(
        tmp_path, user_visit_action=[make_action("s", "2019-09-01 7:00:00")] * 2
    )
    with pytest.raises(Exception, match="already exists"):
        warehouse.deduplicate_actions(
            spark, shop, destination=f"{shop}/user_visit_action.parquet"
        )
    assert read_table(spark, shop, "user_visit_action").count() == 2


def test_backfill_overwrites_only_requested_dates(
    spark, messy_shop, empty_shop, tmp_path
):
    before = collect_rows(
        reports.backfill_daily_session_stat(
            spark, messy_shop, destination=str(tmp_path)
        )
    )
    day = date(2019, 9, 24)
    single_day_task = replace(DEFAULT_TASK, start_date=day, end_date=day)
    reports.backfill_daily_session_stat(
        spark, empty_shop, task=single_day_task, destination=str(tmp_path)
    )
    assert dict(row[:2] for row in before)[day] > 0
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("report_date", "session_count"),
        [(row[0], 0 if row[0] == day else row[1]) for row in before],
    )


def test_analysis_run_recovers_from_failure_without_affecting_other_runs(
    spark, messy_shop, tmp_path
):
    class FailingDetailStore(FolderReports):
        def save(self, table, taskid, df):
            return super().save(
                table, taskid, inject_failure(df) if table == "session_detail" else df
            )

    store = FolderReports(str(tmp_path / "reports"))
    reports.top_categories(spark, messy_shop, taskid="other", reports=store)
    with pytest.raises(Exception, match="stopped"):
        failing_store = FailingDetailStore(store.path)
        reports.session_analysis_run(
            spark, messy_shop, taskid="adhoc", reports=failing_store
        )
    counts = reports.session_analysis_run(
        spark, messy_shop, taskid="adhoc", reports=store, quarantine=str(tmp_path)
    )

    assert_matches_sql(counts, messy_shop, reports_sql.SESSION_ANALYSIS_RUN)
    stored_df = spark.read.parquet(f"{store.path}/top_categories")
    assert_rows(stored_df.groupBy("taskid").count(), [("other", 10), ("adhoc", 10)])
    quarantined_df = spark.read.parquet(str(tmp_path / "invalid_actions"))
    assert {row.reason for row in quarantined_df.collect()} == {
        "no_session",
        "bad_date",
        "bad_time",
    }


def test_rejects_path_traversal_in_taskid(spark, tmp_path):
    with pytest.raises(ValueError, match="taskid"):
        FolderReports(str(tmp_path)).save("report", "../other", spark.range(1))


def test_daily_merge_resumes_without_previously_merged_input(spark, tmp_path):
    def run_merge(dir_name, *rows):
        shop = append_rows(tmp_path / dir_name, user_visit_action=list(rows))
        merged_df = warehouse.merge_daily_sessions(
            spark, shop, destination=str(tmp_path / "sessions")
        )
        return merged_df.select(
            "session_id", "user_id", "visit_length", "step_length", "last_date"
        )

    october_action = make_action("s", "2019-10-01 0:00:10", user=5)
    late_action = make_action("s", "2019-09-30 23:59:00", user=2, date="2019-10-03")
    initial_df = run_merge(
        "a", make_action("s", "2019-09-30 23:59:50", user=-1), october_action
    )
    assert_rows(initial_df, [("s", 5, 20, 2, date(2019, 10, 1))])
    for dir_name in "bc":
        assert_rows(
            run_merge(dir_name, october_action, late_action),
            [("s", 2, 70, 3, date(2019, 10, 3))],
        )


def test_daily_merge_skips_no_dates_after_future_date_or_failure(
    spark, tmp_path, monkeypatch
):
    def run_merge(*days):
        rows = [make_action("s", "2019-10-01 0:00:00", date=day) for day in days]
        shop = append_rows(tmp_path / "shop", user_visit_action=rows)
        merged_df = warehouse.merge_daily_sessions(
            spark, shop, destination=str(tmp_path / "sessions")
        )
        return merged_df.first().step_length

    assert run_merge("2019-09-02", "2091-10-01") == 2
    original_apply = IncrementalTable.apply
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            IncrementalTable,
            "apply",
            lambda table, batch_id, df: original_apply(
                table, batch_id, inject_failure(df) if batch_id == 3 else df
            ),
        )
        run_merge("2019-10-02", "2019-10-03")
    assert run_merge("2019-09-01") == run_merge() == 5


def test_each_erasure_leaves_no_stale_copies(spark, tmp_path):
    rows = [
        make_action(f"s{user}", "2019-09-01 7:00:00", user=user) for user in (1, 2, 3)
    ]
    shop = append_rows(tmp_path / "shop", user_visit_action=rows)
    destination = str(tmp_path / "copy")
    for user, remaining_users in [(1, [(2,), (3,)]), (2, [(3,)])]:
        delete_event = dict(
            change_id=user, changed_at=utc("2019-09-02"), change_type="delete"
        )
        append_rows(shop, user_changes=[{**delete_event, "user_id": user}])
        warehouse.erase_deleted_users(spark, shop, destination=destination)
        assert_rows(
            spark.read.parquet(destination, recursiveFileLookup=True).select("user_id"),
            remaining_users,
        )


@pytest.mark.parametrize("stop", range(3))
def test_erasure_loses_no_data_on_write_failure(
    spark, messy_shop, tmp_path, monkeypatch, stop
):
    write_indices = iter(range(3))
    original_replace = warehouse.replace_folder
    original_write = ManagedFolders.write

    def fail_nth_write(df):
        return inject_failure(df) if next(write_indices) == stop else df

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            warehouse,
            "replace_folder",
            lambda df, path: original_replace(fail_nth_write(df), path),
        )
        patch.setattr(
            ManagedFolders,
            "write",
            lambda folders, df, path: original_write(folders, fail_nth_write(df), path),
        )
        warehouse.erase_deleted_users(spark, messy_shop, destination=str(tmp_path))
    for _ in range(2):
        remaining_df = warehouse.erase_deleted_users(
            spark, messy_shop, destination=str(tmp_path)
        )
        assert_matches_sql(remaining_df, messy_shop, warehouse_sql.ERASE_DELETED_USERS)
    assert [folder.name for folder in tmp_path.iterdir()] == ["log"]


@pytest.mark.parametrize("folder", ["log", "remaining"])
def test_erasure_recovers_from_partially_deleted_table(
    spark, messy_shop, tmp_path, monkeypatch, folder
):
    with monkeypatch.context() as patch:
        patch.setattr(ManagedFolders, "discard", lambda folders, path: False)
        warehouse.erase_deleted_users(spark, messy_shop, destination=str(tmp_path))
    max(
        (tmp_path / folder).glob("part-*"), key=lambda part: part.stat().st_size
    ).unlink()
    remaining_df = warehouse.erase_deleted_users(
        spark, messy_shop, destination=str(tmp_path)
    )
    assert_matches_sql(remaining_df, messy_shop, warehouse_sql.ERASE_DELETED_USERS)


@pytest.mark.parametrize(
    ("rule", "total"), [(sum_by_key("id"), sum), (keep_latest_by_key("id"), max)]
)
def test_batches_apply_exactly_once_across_compactions(spark, tmp_path, rule, total):
    table = IncrementalTable(
        str(tmp_path), make_amounts(spark, 0, 0), rule, "id", most_folders=3
    )
    assert_rows(table.read(), [])
    for batch_id in range(8):
        for _ in range(2):
            table.apply(batch_id, make_amounts(spark, 1, batch_id))
        assert_rows(table.read(), [(0, total(range(batch_id + 1)))])
    assert_rows(table.read(before=7), [(0, total(range(7)))])
    assert not (tmp_path / "batches_0_to_0").exists()


def test_compacting_small_batches_does_not_rewrite_large_history(spark, tmp_path):
    table = IncrementalTable(
        str(tmp_path), make_amounts(spark, 0, 0), sum_by_key("id"), most_folders=3
    )
    for batch_id, num_keys in enumerate([100_000, 1, 1, 1, 1, 1]):
        table.apply(batch_id, make_amounts(spark, num_keys, 1))
    table.purge()
    folder_names = sorted(folder.name for folder in tmp_path.iterdir())
    assert folder_names == ["batches_0_to_0", "batches_1_to_4", "batches_5_to_5"]
    assert_rows(table.read().filter("id < 2"), [(0, 6), (1, 1)])


def test_failed_batch_leaves_table_unchanged(spark, tmp_path):
    table = IncrementalTable(str(tmp_path), make_amounts(spark, 0, 0), sum_by_key("id"))
    table.apply(0, make_amounts(spark, 1, 1))
    with pytest.raises(Exception, match="stopped"):
        table.apply(1, inject_failure(make_amounts(spark, 2, 5)))
    assert_rows(table.read(), [(0, 1)])
    table.apply(1, make_amounts(spark, 2, 5))
    assert_rows(table.read(), [(0, 6), (1, 5)])


def test_table_rejects_stale_batch_id_after_checkpoint_loss(spark, tmp_path):
    table = IncrementalTable(str(tmp_path), make_amounts(spark, 0, 0))
    table.apply(4, make_amounts(spark, 1, 1))
    with pytest.raises(ValueError, match="ahead of batch 0"):
        table.apply(0, make_amounts(spark, 1, 1))
