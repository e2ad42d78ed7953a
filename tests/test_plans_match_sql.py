"""Every plan with a DuckDB reference query must return exactly the same rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from rolebook.plans.index import get_all_plans
from rolebook.session import INDEX_FILE_ROWS, MAX_GROUP_ROWS, overridden
from tests.awkward import generate_edge_case_tables
from tests.support import to_multiset, run_sql, write_extracts


def get_reference_sql(plan):
    module_name = f"{plan.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), plan.__name__.upper(), None
    )


PLANS = {
    name: plan for name, plan in get_all_plans().items() if get_reference_sql(plan)
}

# Force small inputs through the large-data code paths: shuffle joins, sliced groups and many buckets.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 3,
    MAX_GROUP_ROWS: 4,
    INDEX_FILE_ROWS: 16,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, data_dir, tmp_path_factory):
    """Yield an extracts folder and a result future for each selected plan. Plans run concurrently to save time."""
    if request.param == "sample":
        folder, conf_overrides = str(data_dir / "sf0.001"), {}
    elif request.param == "awkward":
        folder, conf_overrides = (
            write_extracts(
                tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
            ),
            LARGE_DATA_CONF,
        )
    else:
        folder, conf_overrides = (
            write_extracts(tmp_path_factory.mktemp("empty"), {}),
            {},
        )

    def run_plan(name):
        result_df = PLANS[name](spark, folder)
        return result_df.columns, result_df.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    plan_names = [
        params["name"] for params in selected_params if params["runs"] == request.param
    ]
    with overridden(spark, conf_overrides), ThreadPoolExecutor(6) as pool:
        yield folder, {name: pool.submit(run_plan, name) for name in plan_names}


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_sql(runs, name):
    folder, futures = runs
    columns, rows = futures[name].result()
    expected_columns, expected_rows = run_sql(folder, get_reference_sql(PLANS[name]))
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)
