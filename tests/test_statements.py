"""Test that every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barlake.queries.catalog import get_all_queries
from barlake.queries.statements import load_statement, list_statement_names
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, data_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    dataset_dirs = {"awkward": awkward_dir, "sample": data_dir / "sf0.01"}

    def compare(name, tables):
        result_df = get_all_queries()[name](spark, str(dataset_dirs[tables]))
        return assert_matches_sql(result_df, dataset_dirs[tables], load_statement(name))

    pool = ThreadPoolExecutor(4)
    yield {
        test.nodeid: pool.submit(compare, **test.callspec.params)
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(request, comparisons, name, tables):
    rows_compared = comparisons[request.node.nodeid].result()
    assert rows_compared > 0


@pytest.mark.parametrize(
    "other",
    [
        [("a", 1.0)],
        [("a", 1.0), ("b", 1.0)],
        [("a", 1.0), ("a", None)],
        [("a", 1.001)] * 2,
    ],
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0), ("a", 1.0)], other)
