"""Compare each plan with its reference SQL, if it has any, on sample, edge-case and empty datasets."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from pulsekeep.plans.index import PLANS
from tests.builders import LARGE_DATA_CONF, settings
from tests.compare import assert_matches_sql

SQL_BY_PLAN_NAME = {
    name: getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None)
    for name, plan in PLANS.items()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data, odd_data, empty_data):
    """Yield futures for the selected comparisons, run concurrently because each alone leaves most cores idle."""
    data_dirs = {"sample": small_data, "odd": odd_data, "empty": empty_data}

    def compare(name, tables):
        session = spark.newSession()
        with settings(session, LARGE_DATA_CONF if tables == "odd" else {}):
            assert_matches_sql(
                PLANS[name](session, data_dirs[tables]),
                SQL_BY_PLAN_NAME[name],
                data_dirs[tables],
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name, query in SQL_BY_PLAN_NAME.items() if query]
)
def test_plan_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", [name for name, query in SQL_BY_PLAN_NAME.items() if not query]
)
def test_plan_without_reference_sql_handles_empty_tables(spark, empty_data, name):
    rows = PLANS[name](spark, empty_data).collect()
    if name == "risk_model_experiments":
        assert {(row.training_cases, row.test_auc) for row in rows} == {(0, None)}
    else:
        assert rows == []
