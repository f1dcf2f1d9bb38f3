"""Compare each plan with its DuckDB reference query on sample, edge-case (non-default session) and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import (
    PLANS,
    assert_rows_equal,
    run_duckdb_query,
    get_physical_plan,
    get_sample_data_dir,
    get_reference_sql,
)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def shop(request, spark, harsh_spark, odd_data, empty_data):
    """Yield a data directory and a future for each selected plan. Plans run ahead of the tests in a thread pool."""
    session, folder = {
        "sample": (spark, get_sample_data_dir("sf0.01")),
        "odd": (harsh_spark, odd_data),
        "empty": (spark, empty_data),
    }[request.param]
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    plan_names = dict.fromkeys(
        case["name"] for case in cases if case["shop"] == request.param
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield folder, {
            name: pool.submit(run, session, name, folder) for name in plan_names
        }
        pool.shutdown(cancel_futures=True)


def run(session, name, folder):
    result_df = PLANS[name](session, folder)
    return result_df.toArrow(), get_physical_plan(result_df)


@pytest.mark.parametrize("name", [name for name in PLANS if get_reference_sql(name)])
def test_plan_matches_reference_sql(shop, name, empty_data):
    folder, futures = shop
    actual, physical_plan = futures[name].result()
    assert_rows_equal(actual, run_duckdb_query(folder, get_reference_sql(name)))
    assert actual.num_rows or folder == empty_data
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan
    )
