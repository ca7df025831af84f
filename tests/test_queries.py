"""Tests for every deterministic query against its reference SQL.

Each query runs on the sample tables, and on the edge-case tables using the large-table plans.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from spanwise.catalog import QUERIES
from spanwise.plans import ingest, ingest_sql, sessions, snapshots
from spanwise.plans.shared_sql import EVENT_FIELDS, HASHED_EVENTS
from tests.support import LARGE_TABLE_CONF, assert_rows, assert_same_table, rows


def get_sql_statement(query):
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def keeps_every_distinct_event(log, tables):
    assert_same_table(log.drop("event_hash"), tables.sql(ingest_sql.DISTINCT_EVENTS))
    hashes = [bytes.fromhex(digest) for (digest,) in rows(log.select("event_hash"))]
    assert len(set(hashes)) == len(hashes)


def has_each_hash_once(log, tables):
    log_rows = rows(log)
    staged = tables.sql(
        f"WITH {HASHED_EVENTS} SELECT event_hash, {EVENT_FIELDS}, polled_at FROM hashed"
    )
    candidates = {
        tuple(row.values()) for row in staged.to_pylist() if row["event_hash"]
    }
    assert set(log_rows) <= candidates
    assert sorted(row[0] for row in log_rows) == sorted({row[0] for row in candidates})


# Invariants for event logs whose exact rows are unspecified.
PROPERTY_CHECKS = {
    ingest.ingest_concurrent_loaders: has_each_hash_once,
    ingest.ingest_with_json_hash: keeps_every_distinct_event,
}


def compare(query, spark, tables, options):
    result = query(spark, tables.path, **options)
    if query in PROPERTY_CHECKS:
        PROPERTY_CHECKS[query](result, tables)
    else:
        expected = tables.sql(get_sql_statement(query))
        assert expected.num_rows > 0
        assert_same_table(result, expected)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward):
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""
    large_table_session = spark.newSession()
    for name, value in LARGE_TABLE_CONF.items():
        large_table_session.conf.set(name, value)
    scenarios = {
        "sample": (spark, sample, {}),
        "awkward": (large_table_session, awkward, {}),
        "one_by_one": (large_table_session, awkward, {"batch_size": 1}),
    }
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=8) as pool:
        yield {
            (query, name): pool.submit(compare, query, *scenarios[name])
            for query, name in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("query", PROPERTY_CHECKS)
def test_concurrent_and_json_hash_loads_ingest_events_exactly_once(
    comparisons, query, tables
):
    comparisons[query, tables].result()


@pytest.mark.parametrize("tables", ["one_by_one"])
@pytest.mark.parametrize(
    "query",
    [
        ingest.upsert_latest_events,
        sessions.update_sessions_from_polls,
        ingest.ingest_event_polls,
        ingest.ingest_with_json_hash,
        snapshots.upsert_snapshot_deliveries,
        snapshots.bill_deliveries_with_corrections,
    ],
)
def test_backlog_result_is_unchanged_with_batch_size_one(comparisons, query, tables):
    comparisons[query, tables].result()


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(
    "query",
    [query for query in QUERIES if get_sql_statement(query)],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()


def test_only_queries_not_expressible_in_sql_lack_reference_sql():
    assert {query.__name__ for query in QUERIES if not get_sql_statement(query)} == {
        "ingest_with_json_hash",
        "ingest_concurrent_loaders",
        "latest_event_properties",
        "approx_active_users",
        "approx_session_duration_quantiles",
        "approx_heavy_users",
        "fit_login_gap_mixture",
        "forecast_region_revenue",
        "predict_login_lapse",
    }


def parse_payload_properties(payload):
    try:
        parsed = json.loads(payload)
    except ValueError:
        return {}
    to_compact_json = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
    members = parsed.items() if isinstance(parsed, dict) else ()
    return {
        key: value if isinstance(value, str | None) else to_compact_json(value)
        for key, value in members
    }


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_latest_event_properties_match_python_json_parser(spark, request, folder):
    tables = request.getfixturevalue(folder)
    latest_events = [
        row.values()
        for row in tables.sql(ingest_sql.LATEST_EVENT_OF_EACH_TYPE).to_pylist()
    ]
    assert_rows(
        ingest.latest_event_properties(spark, tables.path),
        [
            (*event, *member)
            for *event, payload in latest_events
            for member in parse_payload_properties(payload).items() or [(None, None)]
        ],
    )
