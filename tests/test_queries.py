"""Compare each named query that has an exactly specified result with its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spreadscan.operators.nearest import SKEW_THRESHOLD_CONF
from spreadscan.plans import named_queries
from spreadscan.plans.sql import list_statement_names
from spreadscan.session import temporary_settings
from spreadscan.sources.schemas import INPUT_TABLES
from tests.support import assert_same_rows, run_sql, tick, write_table

QUERIES = named_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_statement_names())

# One query per input table and parser; ``--thorough`` runs every query on the sample data.
CORE_QUERIES = {
    "analyze_captures",
    "backfill_daily_stats",
    "delivery_stats",
    "detect_spreads",
    "read_tick_records",
    "refresh_rate_cache",
    "ticks_in_universe",
    "upsert_daily_stats",
}
QUERY_PARAMS = [
    pytest.param(name, marks=() if name in CORE_QUERIES else pytest.mark.thorough)
    for name in QUERIES_WITH_SQL
]


def check(spark, name, data_dir):
    expected = run_sql(name, data_dir)
    actual = QUERIES[name](spark, str(data_dir)).toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    return actual


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_table(data_dir, table, [])
    return data_dir


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_data):
    """Check the selected queries concurrently, since one query on so little data leaves the cores mostly idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "awkward_checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, name, awkward_data) for name in names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(awkward_checks, name):
    assert awkward_checks[name].result().num_rows > 0


@pytest.mark.parametrize("name", QUERY_PARAMS)
def test_matches_sql_on_sample_data(spark, data_root, name):
    check(spark, name, data_root / "sf0.01")


@pytest.mark.parametrize("name", QUERY_PARAMS)
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    check(spark, name, empty_data)


@pytest.mark.parametrize("name", ["detect_spreads", "interval_join"])
def test_matches_sql_with_many_exchange_pairs(spark, tmp_path, name):
    write_table(
        tmp_path,
        "ticks",
        [
            tick(seq, f"venue{seq % 11}", 100.0 + seq % 7, seq // 9)
            for seq in range(200)
        ],
    )
    assert check(spark, name, tmp_path).num_rows > 0


@pytest.mark.parametrize(
    "name", ["detect_spreads", "tolerance_sweep", "analyze_captures", "stream_spreads"]
)
def test_matches_sql_with_skew_handling_forced(spark, awkward_data, name):
    with temporary_settings(spark, {SKEW_THRESHOLD_CONF: "0"}):
        check(spark, name, awkward_data)
