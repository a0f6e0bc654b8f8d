"""Tests for table lifecycle, atomic writes, partition pruning and data layout."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    input_file_name,
    spark_partition_id,
    udf,
)

from playmart import scratch
from playmart.operators.numbering import assign_sequential_ids
from playmart.operators.sizing import fits_broadcast
from playmart.schema import Table, fields
from playmart.warehouse import Warehouse, catalog, layout
from playmart.warehouse.pruning import expand_dates, build_date_filter
from tests.support import (
    to_multiset,
    changed_settings,
    local_path,
    get_physical_plan,
    values,
)

NOTES = Table(
    "notes", fields(id="bigint", text="string"), sort_key="text", distribution_key="id"
)
DIARY = Table("diary", fields(at="timestamp_ntz", text="string"), clock="at")

# Settings that spread even small writes across all shuffle partitions.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.files.openCostInBytes": "1",
}


def notes(spark, *ids):
    return spark.createDataFrame(
        [(str(note_id), note_id) for note_id in ids], "text string, id bigint"
    )


def diary(spark, text, *days):
    rows = [(datetime(*day.timetuple()[:3]), text) for day in days]
    return spark.createDataFrame(rows, DIARY.ddl).coalesce(1)


def reopen_with_fresh_catalog(warehouse):
    """Reopen the warehouse location under a new database to simulate an empty catalog."""
    return Warehouse(warehouse.spark, warehouse.location, f"{warehouse.database}_later")


def test_append_matches_columns_by_name_and_is_idempotent_per_load(spark, warehouse):
    warehouse.create(NOTES)
    warehouse.append(NOTES, notes(spark, 1), "first")
    warehouse.create(NOTES)
    assert values(warehouse.append(NOTES, notes(spark, 2), "second"), "id") == [2]
    assert values(warehouse.append(NOTES, notes(spark, 3), "first"), "id") == [1]
    assert to_multiset(
        spark.sql(f"SELECT id, text FROM {warehouse.name_of(NOTES)}")
    ) == Counter([(1, "1"), (2, "2")])


def test_failed_write_has_no_effect_and_can_be_retried(spark, warehouse):
    warehouse.create(NOTES)
    failing_expr = "IF(id = 99, raise_error('stop'), 'a') AS text"
    failing_df = spark.range(100, numPartitions=4).selectExpr("id", failing_expr)
    with pytest.raises(PySparkException, match="stop"):
        warehouse.append(NOTES, failing_df, "load")
    reopened = reopen_with_fresh_catalog(warehouse)
    reopened.create(NOTES)
    assert warehouse.read(NOTES).isEmpty() and reopened.read(NOTES).isEmpty()
    assert values(warehouse.append(NOTES, notes(spark, 1), "load"), "id") == [1]


def test_split_write_populates_two_tables_only_on_commit(spark, warehouse):
    warehouse.create(DIARY, NOTES)
    df = diary(spark, "", *[date(2020, i, i) for i in (1, 2, 3)]).withColumn(
        "id", F.day("at")
    )
    diary_draft = warehouse.draft(DIARY, "load")
    notes_draft = warehouse.draft(NOTES, "load")
    diary_draft.write_split(df, notes_draft, "nullif(id, 1) > 0")
    assert warehouse.read(DIARY).isEmpty() and warehouse.read(NOTES).isEmpty()
    warehouse.commit(notes_draft, diary_draft)
    assert values(warehouse.read(DIARY), "at") == [datetime(2020, 1, 1)]
    warehouse.drop(DIARY)
    assert values(warehouse.read(NOTES), "id") == [2, 3]


def test_task_retries_write_rows_exactly_once_with_stable_ids(spark, warehouse):
    @udf("string")
    def fail_first_attempt(text):
        if TaskContext.get().attemptNumber() == 0 and text.endswith("99"):
            raise OSError("lost the executor")
        return text

    df = scratch.materialize(
        spark.range(1000, numPartitions=4).selectExpr("string(id) AS text")
    )
    numbered_df = assign_sequential_ids(df, "id")
    warehouse.create(NOTES)
    stored_df = warehouse.append(
        NOTES, numbered_df.withColumn("text", fail_first_attempt("text")), "load"
    )
    assert to_multiset(stored_df) == to_multiset(numbered_df)


def test_rejects_database_name_registered_at_another_location(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "with space+%20"))
    assert (
        Warehouse(spark, warehouse.location, warehouse.database).location
        == warehouse.location
    )
    with pytest.raises(ValueError, match="exists already"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_id_sequence_continues_after_empty_load(spark, warehouse):
    table = replace(NOTES, identity="id")
    warehouse.create(table)
    assert warehouse.next_id(table) == 0
    for load_id, ids in (("z", [3]), ("y", [7, 40]), ("x", [])):
        warehouse.append(table, notes(spark, *ids), load_id)
    assert warehouse.next_id(table) == 41


def test_planner_has_size_estimate_for_stored_table(spark, warehouse):
    warehouse.create(NOTES)
    warehouse.append(NOTES, notes(spark, 1), "load")
    assert fits_broadcast(warehouse.read(NOTES))


@pytest.mark.parametrize("load_id", ["", "../up", "a'b", "a*", "snapshot", "rewrite"])
def test_rejects_unsafe_load_ids(spark, warehouse, load_id):
    with pytest.raises(ValueError):
        warehouse.append(NOTES, spark.range(1), load_id)


def test_drop_removes_only_target_table_and_its_data(spark, warehouse):
    warehouse.create(NOTES, DIARY)
    warehouse.append(NOTES, notes(spark, 1), "load")
    warehouse.append(DIARY, diary(spark, "kept", date(2020, 1, 1)), "load")
    assert warehouse.drop(NOTES, NOTES) == []
    diary_files = set(map(local_path, warehouse.read(DIARY).inputFiles()))
    assert set(local_path(warehouse.location).rglob("*.parquet")) == diary_files
    assert warehouse.read(DIARY).count() == 1


def test_new_session_recovers_tables_and_drop_reports_orphaned_data(
    spark, warehouse, monkeypatch
):
    warehouse.create(NOTES)
    files = warehouse.append(NOTES, notes(spark, 1), "load").inputFiles()
    reopened = reopen_with_fresh_catalog(warehouse)
    reopened.create(NOTES)
    assert values(reopened.read(NOTES), "id") == [1]
    monkeypatch.setattr(catalog, "_own_folders", set())
    assert list(map(local_path, reopened.drop(NOTES))) == [local_path(files[0]).parent]
    reopened.create(NOTES)
    assert reopened.read(NOTES).isEmpty()
    assert values(reopened.append(NOTES, notes(spark, 2), "load"), "id") == [2]
    assert all(local_path(file).exists() for file in files)


def test_replace_overwrites_only_affected_month_partitions(spark, warehouse):
    warehouse.create(DIARY)
    warehouse.replace(DIARY, diary(spark, "old", date(2020, 12, 1), date(2021, 1, 1)))
    warehouse.replace(DIARY, diary(spark, "new", date(2021, 1, 2), date(2021, 12, 3)))
    reopened = reopen_with_fresh_catalog(warehouse)
    reopened.create(DIARY)
    for reader in (warehouse, reopened):
        assert to_multiset(reader.read(DIARY), F.day("at"), "text") == Counter(
            [(1, "old"), (2, "new"), (3, "new")]
        )


def test_date_filter_returns_all_rows_for_requested_days(spark, warehouse):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(400)]
    warehouse.create(DIARY)
    warehouse.append(DIARY, diary(spark, "", *days), "load")

    def read_dates(condition):
        return {
            timestamp.date()
            for timestamp in values(warehouse.read(DIARY, condition), "at")
        }

    assert read_dates(build_date_filter(DIARY, [])) == set()
    assert read_dates(build_date_filter(DIARY, [days[70], days[300], days[301]])) == {
        days[70],
        days[300],
        days[301],
    }
    assert read_dates(build_date_filter(DIARY, expand_dates([days[31]], 1))) == set(
        days[30:33]
    )
    assert set(days[::5]) <= read_dates(build_date_filter(DIARY, days[::5])) < set(days)


def test_bucketed_tables_join_without_shuffle_in_new_session(
    spark, tmp_path, no_broadcast
):
    warehouse = Warehouse(spark, str(tmp_path), slices=4)
    other = Table("other", NOTES.fields, distribution_key="id")
    warehouse.create(NOTES, other)
    for table in (NOTES, other):
        for i in range(2):
            warehouse.append(table, notes(spark, *range(i, 200, 2)), f"load{i}")
    reopened = reopen_with_fresh_catalog(warehouse)
    reopened.create(NOTES, other)
    joined_df = reopened.read(NOTES).join(reopened.read(other), "id")
    assert "Exchange" not in get_physical_plan(joined_df)
    assert joined_df.count() == 200
    with pytest.raises(ValueError, match="has 4 slices"):
        Warehouse(spark, warehouse.location, slices=5).writes(NOTES)


def test_skewed_slice_is_split_across_tasks_and_others_stay_bucketed(spark, warehouse):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", "md5(string(id)) AS text"
    )
    warehouse.create(NOTES)
    with changed_settings(spark, LARGE_DATA_CONF):
        warehouse.append(NOTES, df, "load")

    def aggregate_by_id(df):
        return (
            df.withColumn("task", spark_partition_id())
            .groupBy("id")
            .agg(count("*"), collect_set("task"))
        )

    result_df = layout.apply_per_slice(warehouse, [NOTES], aggregate_by_id)
    assert [
        get_physical_plan(result_df).count(fragment)
        for fragment in ("Bucketed: true", "Exchange")
    ] == [1, 1]
    assert to_multiset(result_df, "id", "count(1)") == to_multiset(
        df.groupBy("id").count()
    )
    assert len(result_df.filter("id = 0").first()[2]) >= 3


def test_check_sort_order_detects_out_of_order_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), slices=1)
    df = spark.createDataFrame(
        [(1, "b"), (2, "a"), (3, None), (4, "c")], NOTES.ddl
    ).coalesce(1)
    unsorted = Table("unsorted", NOTES.fields)
    warehouse.create(NOTES, unsorted)
    warehouse.append(unsorted, df, "load")
    warehouse.append(NOTES, df, "load")
    assert (
        layout.check_sort_order(warehouse, replace(unsorted, sort_key="text"))
        .first()
        .rows_out_of_order
        == 2
    )
    assert tuple(layout.check_sort_order(warehouse, NOTES).first()) == (
        "notes",
        "text",
        4,
        1,
        "a",
        "c",
        0,
        1,
    )


def test_sorted_write_splits_hot_key_across_files_without_overlapping_ranges(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), slices=1)
    warehouse.create(NOTES)
    df = spark.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, '8', md5(string(id))) AS text"
    )
    with changed_settings(spark, LARGE_DATA_CONF):
        stored_df = warehouse.append(NOTES, df, "load").withColumn(
            "file", input_file_name()
        )
    file_stats_df = (
        stored_df.groupBy("file")
        .agg(F.min("text"), F.max("text"), count("*"))
        .drop("file")
    )
    min_keys, max_keys, row_counts = zip(*sorted(file_stats_df.collect()))
    assert all(
        prev_max <= next_min for prev_max, next_min in zip(max_keys, min_keys[1:])
    )
    assert sum(row_counts) == 9000 and max(row_counts) < 2000


def test_temporary_folder_is_created_in_checkpoint_dir_and_removed_on_exit(spark):
    with scratch.temporary_folder(spark) as folder:
        assert scratch.materialize(spark.range(3), folder).count() == 3
        assert local_path(folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not local_path(folder).exists()


def test_tidy_removes_intermediate_data_and_keeps_result(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    materialize_twice = scratch.tidy(
        lambda df: scratch.materialize(scratch.materialize(df))
    )
    existing_folders = set(root.glob("playmart-*"))
    result_df = scratch.tidy(lambda df: materialize_twice(materialize_twice(df)))(
        spark.range(3)
    )
    assert (
        len(set(root.glob("playmart-*")) - existing_folders) == 1
        and result_df.count() == 3
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
