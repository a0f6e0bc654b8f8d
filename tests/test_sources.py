"""Tests for reading files and parsing records. The invalid records are synthetic."""

import json
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from playmart.audits.deliveries import profile_json_keys as audit_json_keys
from playmart.schema import STAGING_SONGS
from playmart.sources import file_names, files, listing
from playmart.sources.dataset import Dataset
from playmart.sources.field_map import json_keys, read_field_map
from playmart.sources.file_names import unpack_archive
from playmart.sources.files import JsonFolder, extract_archived_records
from playmart.sources.records import parse_events, parse_songs
from tests.support import (
    FIELD_MAP,
    EDGE_CASE_FILES,
    make_archive_df,
    to_multiset,
    changed_settings,
    get_physical_plan,
    write_files,
)

MALFORMED_RECORDS = [
    '{"song": "torn',
    '{"song": "torn\n}',
    '{"status": 1},',
    '{"status": 1} and more',
    '{"status": 1}{"status": 2}',
    '{"status": 1}, {"status": 2}',
    '{"status": 1}]}',
    '{"status": 1,}',
    "{'status': 1}",
    '{"length": NaN}',
    '{"status": 01}',
    '{"song": 01}',
    '{"song": 1.}',
    '{"ignored": "bad \\q escape"}',
    "[{}]",
    "null",
    "17",
]

SCHEMA_VIOLATION_CASES = {
    '{"userId": "guest"}': ("bad_type", "user_id"),
    '{"userId": " 7"}': ("bad_type", "user_id"),
    '{"userId": 9223372036854775808}': ("bad_type", "user_id"),
    '{"status": 2147483648}': ("bad_type", "status"),
    '{"status": 1.5}': ("bad_type", "status"),
    '{"status": true}': ("bad_type", "status"),
    '{"status": [1]}': ("bad_type", "status"),
    '{"length": "NaN"}': ("bad_type", "length"),
    '{"length": "1.5d"}': ("bad_type", "length"),
    '{"length": 1e999}': ("bad_type", "length"),
    '{"length": "1e999"}': ("bad_type", "length"),
    '{"song": {"song": 1}}': ("bad_type", "song"),
    '{"level": [], "song": []}': ("bad_type", "level"),
    '{"song": [], "gender": 10}': ("too_wide", "gender"),
    '{"gender": "é"}': ("too_wide", "gender"),
    '{"status": "none", "level": "premium"}': ("too_wide", "level"),
}

EXPECTED_PARSED_VALUES = {
    '{"userId": "39"}': ("user_id", 39),
    '{"userId": ""}': ("user_id", None),
    '{"userid": "39"}': ("user_id", None),
    '{"userId": 9223372036854775807}': ("user_id", 2**63 - 1),
    '{"status": "none", "status": -2147483648}': ("status", -(2**31)),
    '{"registration": 1600000000123.0}': ("registration", 1600000000123.0),
    '{"length": "2.5e1"}': ("length", 25.0),
    '{"song": " a } { b\\/\\u00e9\\ud83d\\ude00\\n"}': ("song", " a } { b/é😀\n"),
    '{"song": ""}': ("song", ""),
    '{"song": 1999}': ("song", "1999"),
    '{"song" : 1.50}': ("song", "1.50"),
    '{"song" \n\t:\n 2.50}': ("song", "2.50"),
    '{"song":-1e3}': ("song", "-1e3"),
    '{"song": true}': ("song", "true"),
    '{"song": "[\\"song\\": 1]", "more": {"song": []}}': ("song", '["song": 1]'),
    '{"level": "éé", "more": {"level": "nested"}}': ("level", "éé"),
    "{}": ("ts", None),
}


def records_of(spark, raw_texts):
    return spark.createDataFrame(
        [(text, text) for text in raw_texts], "path string, raw_text string"
    )


def parse_events_by_path(spark, raw_texts, field_map=FIELD_MAP):
    return {
        row.path: row
        for row in parse_events(records_of(spark, raw_texts), field_map).collect()
    }


def test_record_is_malformed_unless_single_json_object(spark):
    rows = parse_events_by_path(spark, MALFORMED_RECORDS)
    actual = {
        text: (row.reason, row.column_name, row.raw_text) for text, row in rows.items()
    }
    assert actual == {text: ("malformed", None, text) for text in MALFORMED_RECORDS}


def test_schema_violation_reports_first_invalid_column(spark):
    assert {
        text: (row.reason, row.column_name)
        for text, row in parse_events_by_path(spark, SCHEMA_VIOLATION_CASES).items()
    } == SCHEMA_VIOLATION_CASES


def test_values_are_cast_to_schema_types_and_otherwise_unchanged(spark):
    rows = parse_events_by_path(spark, EXPECTED_PARSED_VALUES)
    assert {row.reason for row in rows.values()} == {None}
    assert {
        text: (column, rows[text][column])
        for text, (column, _) in EXPECTED_PARSED_VALUES.items()
    } == EXPECTED_PARSED_VALUES


def test_field_map_assigns_keys_to_columns_by_position(spark):
    field_map = ["a.b", "Key", "key", "key", *FIELD_MAP[4:]]
    (row,) = parse_events_by_path(
        spark, ['{"key": "x", "Key": "y", "a.b": "z", "artist": "no"}'], field_map
    ).values()
    assert (row.artist, row.auth, row.first_name, row.gender) == ("z", "y", "x", "x")


def test_song_keys_match_by_name_in_any_order(spark):
    (row,) = parse_songs(
        records_of(spark, ['{"year": 0, "Title": "x", "song_id": "S"}'])
    ).collect()
    assert (row.year, row.title, row.song_id, row.reason) == (0, None, "S", None)


def test_key_audit_reports_json_type_of_last_value_per_key(spark):
    text = (
        '{"a": 1, "a": "1", "": null, "q\\"": {"x": 1, "x": 2}, '
        '"b": [], "c": "true", "d": false, "e": -1e999}'
    )
    audit_df = audit_json_keys(
        records_of(spark, [text, *MALFORMED_RECORDS]), "log", ["a"]
    )
    expected_types = {"a": "string", "": "null", 'q"': "object", "b": "array"}
    expected_types |= {"c": "string", "d": "boolean", "e": "number"}
    expected = [
        (key, json_type, 1, key == "a") for key, json_type in expected_types.items()
    ]
    assert to_multiset(
        audit_df, "json_key", "json_type", "records", "mapped"
    ) == Counter(expected)


def test_field_maps_are_read_from_tables_and_files(spark, awkward_dir, tmp_path):
    jsonpath_templates = ["$['{}']", '$["{}"]', "$.{}"] * 6
    paths = [
        template.format(key) for template, key in zip(jsonpath_templates, FIELD_MAP)
    ]
    write_files(tmp_path, {"map.json": json.dumps({"jsonpaths": paths}, indent=1)})
    assert read_field_map(spark, str(tmp_path / "map.json")) == FIELD_MAP
    assert Dataset(spark, awkward_dir).field_map == FIELD_MAP


@pytest.mark.parametrize(
    "paths", [["$.a"] * 17, ["$.a"] * 19, ["$.a.b"] * 18, ["a"] * 18]
)
def test_invalid_field_map_is_rejected(paths):
    with pytest.raises(ValueError):
        json_keys(paths)


def collect_trimmed_records(records_df):
    return to_multiset(
        records_df.selectExpr("path", "record_no", r"btrim(raw_text, ' \t\r\n')")
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 10, 10_000])
def test_files_are_split_at_lines_starting_a_json_object(
    spark, tmp_path, whole_file_bytes
):
    file_contents = {
        "a/b=1/c/deep.json": '\n  {\r\n "x": "} {"\r\n\r\n}\r\n\t{"torn\n{}',
        "[x]*.json": "so\n{}",
        "0": "",
    }
    folder = JsonFolder(
        spark, write_files(tmp_path / "a {root}", file_contents), whole_file_bytes
    )
    nested_file_records = enumerate(['{\r\n "x": "} {"\r\n\r\n}', '{"torn', "{}"], 1)
    expected = [("a/b=1/c/deep.json", *record) for record in nested_file_records]
    expected += [("[x]*.json", 1, "so"), ("[x]*.json", 2, "{}")]
    assert collect_trimmed_records(folder.records()) == Counter(expected)


@pytest.mark.parametrize("whole_file_bytes", [1000, 10_000_000])
def test_unpacking_archive_preserves_records(
    spark, awkward_dir, tmp_path, whole_file_bytes
):
    archive_df = Dataset(spark, awkward_dir).log_files
    root = unpack_archive(archive_df, str(tmp_path / "with space"))
    for file in archive_df.collect():
        assert (
            Path(tmp_path, "with space", file.path).read_bytes() == file.body.encode()
        )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        records_df = JsonFolder(spark, root, whole_file_bytes).records()
        assert collect_trimmed_records(records_df) == collect_trimmed_records(
            extract_archived_records(archive_df)
        )


def test_archived_files_with_any_name_load_without_path_traversal(spark, tmp_path):
    paths = [
        "../outside.json",
        "/outside.json",
        "a/_hidden.json",
        "a//b:c",
        "~~%41",
        "text.gz",
        "x.tmp",
    ]
    paths += ["", "é." * 200]
    archive_df = make_archive_df(
        spark, *[{"path": path, "body": "{}"} for path in paths]
    )
    records_df = JsonFolder(
        spark, unpack_archive(archive_df, str(tmp_path / "root"))
    ).records()
    assert collect_trimmed_records(records_df) == Counter(
        (path, 1, "{}") for path in paths
    )
    assert [path.name for path in tmp_path.iterdir()] == ["root"]


@pytest.mark.parametrize(("whole_file_bytes", "listing_seconds"), [(1, 9), (1000, 0)])
def test_records_are_independent_of_file_size_and_name(
    spark, tmp_path, monkeypatch, whole_file_bytes, listing_seconds
):
    monkeypatch.setattr(file_names, "_LISTING_SECONDS", listing_seconds)
    ignored_files = dict.fromkeys(
        ["_temporary/0/part", ".other.json.crc", ".upload.tmp", "_SUCCESS"], "{}"
    )
    records_df = JsonFolder(
        spark, write_files(tmp_path, EDGE_CASE_FILES | ignored_files), whole_file_bytes
    ).records()
    assert collect_trimmed_records(records_df) == Counter(
        (path, i, f'{{"ts": {i}}}') for path in EDGE_CASE_FILES for i in (1, 2)
    )


def test_large_json_lines_files_get_record_numbers_without_shuffle(spark, tmp_path):
    lines = [json.dumps({"no": i}) for i in range(1, 400)]
    root = write_files(
        tmp_path,
        {"a.json": "\n".join(lines), "b.json": "\r\n".join(lines[:150]) + "\r\n"},
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records_df = JsonFolder(spark, root, whole_file_bytes=100).records()
    lines_by_path = {"a.json": lines, "b.json": lines[:150]}
    expected = [
        (path, *record)
        for path, file_lines in lines_by_path.items()
        for record in enumerate(file_lines, 1)
    ]
    assert collect_trimmed_records(records_df) == Counter(expected)
    assert "hashpartitioning" not in get_physical_plan(records_df)


def test_records_from_skewed_files_are_balanced_across_partitions(spark, tmp_path):
    file_contents = {f"{i}.json": "{}\n" * (3000 if i == 0 else 10) for i in range(50)}
    rows_per_partition = to_multiset(
        JsonFolder(spark, write_files(tmp_path, file_contents)).records(),
        spark_partition_id(),
    )
    assert (
        max(rows_per_partition.values())
        < 2 * rows_per_partition.total() / spark.sparkContext.defaultParallelism
    )


def test_archive_with_enough_input_splits_is_parsed_without_shuffle(spark, awkward_dir):
    archive_df = Dataset(spark, awkward_dir).log_files
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1"}):
        records_df = extract_archived_records(archive_df)
    assert "Exchange" not in get_physical_plan(records_df)
    assert to_multiset(records_df) == to_multiset(extract_archived_records(archive_df))


def test_archive_with_one_part_file_per_core_is_parsed_without_shuffle(
    spark, awkward_dir, tmp_path
):
    archive_df = Dataset(spark, awkward_dir).log_files
    archive_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "parts")
    )
    with changed_settings(spark, {"spark.sql.files.openCostInBytes": "100"}):
        records_df = extract_archived_records(
            spark.read.parquet(str(tmp_path / "parts"))
        )
    assert "Exchange" not in get_physical_plan(records_df)
    assert to_multiset(records_df) == to_multiset(extract_archived_records(archive_df))


def test_parsing_codegen_stays_below_jit_method_size_limit(spark, awkward_dir):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_physical_plan(
            Dataset(spark, awkward_dir).log_records, "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_parsing_validates_each_numeric_field_once(spark):
    plan = get_physical_plan(parse_songs(records_of(spark, ["{}"])), "formatted")
    assert plan.count("RLIKE(_values") == sum(
        field.type != "string" for field in STAGING_SONGS.value_fields
    )


def test_files_per_task_are_capped_to_avoid_stack_overflow(spark, tmp_path):
    file_count = 1100 * spark.sparkContext.defaultParallelism
    root = write_files(tmp_path, {f"{i % 5}/{i}.json": "{}" for i in range(file_count)})
    files_per_task = to_multiset(
        JsonFolder(spark, root).records(), spark_partition_id()
    )
    assert files_per_task.total() == file_count and max(files_per_task.values()) <= 1000


def test_file_scan_includes_only_files_read_line_by_line(spark, tmp_path):
    small_files = {f"{i % 20}/{i}.json": "{}" for i in range(6000)}
    root = write_files(tmp_path, small_files | {"0/large.json": '{"ts": 1}'})
    records_df = JsonFolder(spark, root, whole_file_bytes=5).records()
    assert [
        Path(file).name for file in records_df.inputFiles() if file.endswith(".json")
    ] == ["large.json"]
    assert collect_trimmed_records(records_df) == Counter(
        [("0/large.json", 1, '{"ts": 1}'), *[(path, 1, "{}") for path in small_files]]
    )


def test_multi_pass_directory_listing_returns_each_file_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "_ENTRIES_PER_TASK", 2)
    file_contents = {"/".join(f"{i:b}") + ".json": "{}" * i for i in range(1, 16)}
    root = write_files(
        tmp_path,
        file_contents
        | {"1/empty.json": "", "1/half.json._COPYING_": "{", "1/_SUCCESS": "{}"},
    )
    expected = Counter((path, path, len(body)) for path, body in file_contents.items())
    assert to_multiset(listing.list_files(spark, root)) == expected


@pytest.mark.parametrize(
    ("whole_file_bytes", "files_named"), [(1000, 0), (1000, 99), (1, 99)]
)
def test_spark_file_listing_returns_same_records(
    spark, tmp_path, monkeypatch, whole_file_bytes, files_named
):
    paths = [
        "~~a/_b.json",
        "plain.tmp",
        "c._COPYING_",
        "_temporary/0",
        "a/b=1/[x]*.json",
        "é %41.json",
    ]
    root = write_files(
        tmp_path / "a {root}", EDGE_CASE_FILES | dict.fromkeys(paths, "{}")
    )
    expected = collect_trimmed_records(
        JsonFolder(spark, root, whole_file_bytes).records()
    )
    monkeypatch.setattr(listing, "_FEW_FILES", 0)
    monkeypatch.setattr(files, "_FILES_NAMED", files_named)
    assert (
        collect_trimmed_records(JsonFolder(spark, root, whole_file_bytes).records())
        == expected
    )


def test_missing_folder_raises_and_empty_folder_returns_no_records(spark, tmp_path):
    assert JsonFolder(spark, str(tmp_path)).records().isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        JsonFolder(spark, str(tmp_path / "missing")).records()
