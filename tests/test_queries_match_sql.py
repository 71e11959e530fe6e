"""Queries with a plain SQL equivalent return the same rows as that SQL does in DuckDB."""

from __future__ import annotations

import pytest

from perdiem.plain_sql import list_statement_names
from perdiem.reports import QUERY_MODULES, discover_queries
from tests.support import assert_same_rows, sql_result

QUERIES = discover_queries(*QUERY_MODULES)
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]


@pytest.mark.parametrize(
    "name",
    ["quality_parse_report", "duplicate_payments_by_agency", "trip_version_history"],
)
def test_raw_data_report_rejects_silver_input(spark, odd_silver_dir, name):
    with pytest.raises(ValueError, match="raw rows are needed"):
        QUERIES[name](spark, odd_silver_dir)


def test_ingested_trips_match_the_archived_lines(spark, data_dir):
    trips = QUERIES["bronze_ingest_trips"](spark, data_dir)
    assert_same_rows(trips.drop("ingested_at"), sql_result("loaded_trips", data_dir))
    assert trips.select("ingested_at").distinct().count() == min(1, trips.count())
