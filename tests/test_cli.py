"""End-to-end CLI tests, from argument parsing to stored tables."""

import json
from collections import Counter
from dataclasses import asdict
from pathlib import Path

import pytest

from playmart import cli
from playmart.named_queries import QUERIES, supports_warehouse
from playmart.schema import SONGPLAYS
from playmart.sources.dataset import REPAIRS_DDL
from playmart.streaming.activity import HOURLY_ACTIVITY
from playmart.warehouse import Warehouse, catalog
from tests.support import (
    to_multiset,
    make_events_df,
    log_line,
    make_play_event,
    song,
    values,
    write_delivery,
    write_files,
)
from tests.test_jobs import (
    LOG_LINES,
    EXPECTED_ROW_AND_REJECT_COUNTS,
    get_row_and_reject_counts,
)


@pytest.fixture
def config(tmp_path):
    return write_delivery(tmp_path, LOG_LINES, [song()])


@pytest.fixture
def file(config, tmp_path):
    lines = [
        f"{key} = {json.dumps(value)}\n"
        for key, value in asdict(config).items()
        if value
    ]
    (tmp_path / "etl.toml").write_text("".join(lines))
    return str(tmp_path / "etl.toml")


@pytest.fixture
def warehouse(spark, config):
    return Warehouse(spark, config.warehouse)


def test_rerun_after_reset_repopulates_warehouse(warehouse, file, capsys):
    cli.main(["run", file, "--run-id", "nightly"])
    cli.main(["reset", file])
    assert get_row_and_reject_counts(warehouse) == [(0, 0)] * 7
    cli.main(["run", file, "--run-id", "nightly"])
    assert get_row_and_reject_counts(warehouse) == EXPECTED_ROW_AND_REJECT_COUNTS
    assert "songplays" in capsys.readouterr().out


def test_load_and_build_populate_warehouse_for_sql_and_reports(
    spark, warehouse, file, tmp_path
):
    cli.main(["load", file])
    with pytest.raises(SystemExit, match="stopped at users: 1 bad"):
        cli.main(["build", file, "--strict", "--run-id", "nightly"])
    cli.main(["build", file, "--run-id", "nightly"])
    assert get_row_and_reject_counts(warehouse) == EXPECTED_ROW_AND_REJECT_COUNTS

    statement = "SELECT year, month, count(*) n FROM songplays JOIN time USING (start_time) GROUP BY ALL"
    cli.main(["sql", file, statement, "--out", str(tmp_path / "months")])
    assert to_multiset(spark.read.parquet(str(tmp_path / "months"))) == Counter(
        [(2020, "11", 2)]
    )
    cli.main(["query", "top_songs", file, "--out", str(tmp_path / "top")])
    assert to_multiset(spark.read.parquet(str(tmp_path / "top"))) == Counter(
        [(1, "S1", "Tune", 2, 1)]
    )


def test_watch_ingests_only_new_data(warehouse, file, tmp_path):
    command = ["watch", file, "star", "--checkpoint", str(tmp_path / "checkpoint")]
    cli.main(command)
    assert get_row_and_reject_counts(warehouse) == EXPECTED_ROW_AND_REJECT_COUNTS
    write_files(tmp_path / "logs", {"2020/12/again.json": log_line(make_play_event())})
    write_files(
        tmp_path / "songs",
        {"D/E/F/late.json": json.dumps(song(title="Later", song_id="S2"))},
    )
    for _ in range(2):
        cli.main(command)
        assert values(warehouse.read(SONGPLAYS), "song_id") == ["S1", "S1", "S2"]


def test_maintenance_commands(spark, warehouse, file, tmp_path, monkeypatch, capsys):
    cli.main(["run", file, "--run-id", "nightly"])
    repair = (
        1,
        "log",
        "2020/11/events.json",
        4,
        log_line(make_play_event(user_id=9, ts=0)),
    )
    spark.createDataFrame([repair], REPAIRS_DDL).write.parquet(
        str(tmp_path / "repairs")
    )
    cli.main(["repair", file, str(tmp_path / "repairs")])
    cli.main(["compact", file])
    assert values(warehouse.read(SONGPLAYS), "user_id") == [None, 1, 9]
    cli.main(["erase", file, "--retention-days", "30"])
    assert values(warehouse.read(SONGPLAYS), "user_id") == [None, None, 1]
    cli.main(["withdraw", file, "--songs", "A/B/C/0.json"])
    assert (
        warehouse.read(SONGPLAYS).isEmpty()
        and "obsolete" not in capsys.readouterr().out
    )

    # Simulate another process, which owns none of the warehouse directories.
    monkeypatch.setattr(catalog, "_own_folders", set())
    with pytest.raises(SystemExit, match="incomplete"):
        cli.main(["reset", file])
    assert "obsolete: " in capsys.readouterr().out


def test_hourly_job_requires_events_dir(spark, warehouse, file, tmp_path):
    command = ["watch", file, "hourly", "--checkpoint", str(tmp_path / "checkpoint")]
    with pytest.raises(SystemExit, match="--events"):
        cli.main(command)
    make_events_df(
        spark, make_play_event(), make_play_event(), make_play_event(page="Home")
    ).write.parquet(str(tmp_path / "events" / "first"))
    cli.main([*command, "--events", str(tmp_path / "events")])
    assert to_multiset(warehouse.read(HOURLY_ACTIVITY), "events", "plays") == Counter(
        [(2, 1)]
    )


def test_lists_queries_and_writes_query_output(spark, sample_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    cli.main(["query", "top_songs", sample_dir, "--out", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 100


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}`" not in readme] == []


def test_raw_file_query_rejects_warehouse_source(file):
    assert not supports_warehouse("audit_json_keys")
    with pytest.raises(SystemExit, match="needs a data folder"):
        cli.main(["query", "audit_json_keys", file])


def test_missing_config_file_is_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", str(tmp_path / "absent.toml")])
    assert "absent.toml" in capsys.readouterr().err
