"""Test each named query against its SQL definition, or a brute-force check if it has none."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.brute_force import CHECKS
from tests.builders import physical_plan
from tests.comparison import assert_same_rows, run_sql
from yearline.catalog import named_queries
from yearline.definitions import sql_definition
from yearline.operators.skew import HOT_ROWS_SETTING

QUERIES = named_queries()

# The edge-case dataset also exercises the large-data code paths: splitting skewed groups and shuffle joins.
SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {
        HOT_ROWS_SETTING: "60",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty_dir": {},
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def _run_query(spark, name: str, data_dir: str, settings: dict[str, str]):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = QUERIES[name](session, data_dir)
    return result_df, result_df.toArrow()


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected cases concurrently, since a single query on small tables underutilises Spark."""
    selected_items = request.session.items
    cases = [
        item.callspec.params for item in selected_items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["tables"]): pool.submit(
            _run_query,
            spark,
            case["name"],
            request.getfixturevalue(case["tables"]),
            SETTINGS[case["tables"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_result(request, runs, name, tables):
    data_dir = request.getfixturevalue(tables)
    result_df, arrow_table = runs[name, tables].result()
    plan = physical_plan(result_df)

    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if statement := sql_definition(QUERIES[name]):
        assert_same_rows(arrow_table, run_sql(data_dir, statement))
    else:
        CHECKS[name](arrow_table, data_dir, tables == "sample_dir")
    if "position" in arrow_table.column_names:
        assert arrow_table["position"].to_pylist() == list(
            range(1, arrow_table.num_rows + 1)
        )
