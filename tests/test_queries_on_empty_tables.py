"""Every query must handle empty input tables, since a new installation has no data yet."""

import pytest

from farelake.queries import get_all_queries
from tests.awkward_tables import write_tables

EMPTY_INPUT_ROW_COUNTS = {
    "quality_report": 23,
    "check_not_null": 6,
    "dashboard_refresh": 4,
    "new_low_count": 1,
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", get_all_queries())
def test_query_runs_on_empty_tables(results, name):
    assert results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
