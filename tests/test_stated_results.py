"""Compare query results with DuckDB for every query that has reference SQL."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.catalogue import QUERIES
from tests.comparing import assert_same_rows, run_reference_query
from tranchebook import statements
from tranchebook.operators import joins, ordered

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if statements.exists(name)]

# Expected row counts on empty input for queries without reference SQL.
FIXED_ROW_COUNTS = {
    "all_views_report": 4 * 9,
    "per_account_reports": 3 * 12,
    "replace_detail_tables": 6,
    "report_csv_export": 12,
    "report_from_feeds": 9,
    "run_jobs_by_name": 13,
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_on_sample_tables(spark, small_dir, name):
    assert_same_rows(
        QUERIES[name](spark, small_dir), run_reference_query(name, small_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_on_edge_case_tables(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(ordered, "MAX_UNCUT_ROWS", 5)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 2)
    expected = run_reference_query(name, awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir).toArrow()
    if name in QUERIES_WITH_REFERENCE_SQL:
        assert_same_rows(result, run_reference_query(name, empty_dir))
    else:
        assert result.num_rows == FIXED_ROW_COUNTS.get(name, 0)
