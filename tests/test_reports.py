"""Test that reports built from the published marts match the reference SQL over raw searches."""

import pytest

from farelake.plans.marts import refresh_marts
from farelake.plans.reports import REPORT_NAMES, report
from farelake.queries.definitions import list_sql_query_names
from farelake.queries.inputs import InputTables
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    connect_duckdb,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def published(spark, awkward_tables):
    warehouse = InputTables(spark, awkward_tables).warehouse_with_history()
    refresh_marts(warehouse)
    return warehouse


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_matches_reference_sql_without_reading_payloads(
    published, awkward_tables, name
):
    report_df = report(published, name)
    assert "raw_payload" not in get_physical_plan(report_df)
    if name in list_sql_query_names():
        assert_same_rows(
            report_df.toArrow(), run_reference_sql(connect_duckdb(awkward_tables), name)
        )
