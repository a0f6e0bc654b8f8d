"""Compare every deterministic query with its reference SQL on sample, edge-case and empty datasets.

Queries that support a warehouse source are also run as they would be on large data: against stored
tables, with size-based broadcast joins disabled.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from playmart.named_queries import QUERIES, supports_warehouse
from playmart.plans import etl
from playmart.schema import STAGING_EVENTS, STAGING_SONGS, STAGING_TABLES
from playmart.session import with_settings
from playmart.sources.dataset import Dataset
from playmart.warehouse import Warehouse
from tests.support import arrow_to_multiset, run_sql

# Maps each query input fixture to the fixture that provides the same rows to the reference SQL.
SOURCES = {
    "sample_dir": "sample_dir",
    "awkward_dir": "awkward_dir",
    "empty_dir": "empty_dir",
    "large_warehouse": "awkward_dir",
}

SURROGATE_IDS = {
    "build_songplays": "songplay_id",
    "load_event_logs": "staging_event_id",
    "load_song_files": "staging_song_id",
}
NONDETERMINISTIC_COLUMNS = {
    **SURROGATE_IDS,
    "layout_sorted_tables": "file_count",
    "compact_star_tables": ["files_before", "files_after"],
}


def get_reference_sql(name):
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), f"{name.upper()}_SQL", None)


CASES = [
    (name, source)
    for name in QUERIES
    for source in SOURCES
    if get_reference_sql(name)
    and (source != "large_warehouse" or supports_warehouse(name))
]


@pytest.fixture(scope="module")
def large_warehouse(spark, awkward_dir):
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    data = Dataset(session, awkward_dir)
    warehouse = Warehouse.in_scratch(session, *STAGING_TABLES)
    warehouse.append(STAGING_EVENTS, data.events, "load")
    warehouse.append(STAGING_SONGS, data.catalog, "load")
    etl.build(warehouse, etl.star_from_staging(warehouse), "load")
    return warehouse


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single query on tiny data leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    inputs = {case["source"]: request.getfixturevalue(case["source"]) for case in cases}

    def run_query(name, source):
        return QUERIES[name](spark, inputs[source]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["source"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "source"), CASES)
def test_query_matches_reference_sql(request, results, name, source):
    actual = results[name, source].result()
    expected = run_sql(
        get_reference_sql(name), request.getfixturevalue(SOURCES[source])
    )
    if name in SURROGATE_IDS:
        assert sorted(actual[SURROGATE_IDS[name]].to_pylist()) == list(
            range(actual.num_rows)
        )
    if name in NONDETERMINISTIC_COLUMNS:
        actual = actual.drop_columns(NONDETERMINISTIC_COLUMNS[name])
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert arrow_to_multiset(actual) == arrow_to_multiset(expected)
