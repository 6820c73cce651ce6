"""Check that every named query expressible in SQL matches its reference SQL."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from paycanon.operators.tokenization import SECRET_ENV_VAR
from paycanon.queries import feeds, inputs, loads, monitoring, streams
from paycanon.queries.catalog import QUERIES
from paycanon.schema import JSON_COLUMNS
from tests.awkward_tables import write_edge_case_tables, write_fuzzed_feeds
from tests.builders import collect_rows
from tests.comparison import assert_same_rows, run_duckdb_query

# Reference SQL that omits columns whose exact wording or whitespace is unspecified.
PARTIAL_REFERENCE_SQL = {
    "ingest_squad_feeds": (loads.INGESTED_EVENTS_SQL, JSON_COLUMNS),
    "quarantine_feed_rows": (feeds.FEED_ROW_FAULTS_SQL, ("error_text", "raw_json")),
    "health_status": (monitoring.HEALTH_LEVELS_SQL, ("message",)),
}

REFERENCE_SQL = PARTIAL_REFERENCE_SQL | {
    name: (statement, ())
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

ORDERED_QUERIES = {
    "daily_volume_by_payment_type",
    "failure_breakdown_by_squad",
    "customer_360_top",
    "remittance_corridors_weekly",
}


@pytest.fixture(scope="module")
def data_dirs(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward"), rows=300),
        "empty": write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected cases concurrently, since a single query on such small tables leaves most cores idle."""

    def run_query(tables: str, name: str) -> list[dict]:
        return collect_rows(
            QUERIES[name](spark, data_dirs[tables]).drop(*REFERENCE_SQL[name][1])
        )

    selected_items = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_its_sql(results, data_dirs, name, tables):
    expected = run_duckdb_query(data_dirs[tables], REFERENCE_SQL[name][0])
    assert_same_rows(
        results[tables, name].result(), expected, in_order=name in ORDERED_QUERIES
    )


@pytest.mark.parametrize(
    "name", ["adapt_cards", "adapt_transfers", "adapt_bills", "quarantine_feed_rows"]
)
def test_fuzzed_feed_parsing_matches_reference_sql(spark, tmp_path, name):
    statement, excluded_columns = REFERENCE_SQL[name]
    data_dir = write_fuzzed_feeds(tmp_path, rows=15_000)
    assert_same_rows(
        collect_rows(QUERIES[name](spark, data_dir).drop(*excluded_columns)),
        run_duckdb_query(data_dir, statement),
    )


@pytest.mark.parametrize(
    "name",
    ["revalidate_store", "customer_360_top", "open_card_auths", "stream_daily_volume"],
)
def test_partitioned_store_matches_single_file_results(
    spark, data_dirs, tmp_path, name
):
    inputs.store(spark, str(tmp_path)).replace(
        inputs.events(spark, data_dirs["awkward"])
    )
    assert_same_rows(
        collect_rows(QUERIES[name](spark, str(tmp_path))),
        run_duckdb_query(data_dirs["awkward"], REFERENCE_SQL[name][0]),
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_streaming_ingest_stores_one_version_per_event(spark, data_dirs, tables):
    stored_rows = collect_rows(streams.stream_ingest_feeds(spark, data_dirs[tables]))
    versions = run_duckdb_query(data_dirs[tables], streams.EVENT_VERSIONS_SQL)
    assert sorted(row["event_id"] for row in stored_rows) == sorted(
        {row["event_id"] for row in versions}
    )
    assert all(row in versions for row in stored_rows)


@pytest.mark.parametrize("rows", [0, 4])
@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - set(REFERENCE_SQL) - {"stream_ingest_feeds"})
)
def test_approx_ml_and_tokenization_queries_handle_empty_and_small_inputs(
    spark, tmp_path, monkeypatch, name, rows
):
    # Dummy secret for testing only.
    monkeypatch.setenv(SECRET_ENV_VAR, "not-a-real-secret")
    result = collect_rows(
        QUERIES[name](spark, write_edge_case_tables(tmp_path, rows, seed=11))
    )
    assert bool(result) == bool(rows)


def test_only_expected_queries_lack_reference_sql():
    assert set(QUERIES) - set(REFERENCE_SQL) == {
        "approx_active_customers",
        "approx_heavy_counterparties",
        "approx_latency_percentiles",
        "card_decline_model",
        "customer_segments",
        "stream_ingest_feeds",
        "tokenized_event_export",
    }
