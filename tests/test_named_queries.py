"""Check that each named query with a SQL equivalent matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import (
    assert_same_table,
    get_executed_plan,
    run_sql,
    sample_dataset_path,
)
from wattledger.cli import NAMED_QUERIES

AREAS = ("loads", "streams", "pages", "raw", "model", "views", "analytics")
STATEMENTS = {
    name.lower(): statement
    for area in AREAS
    for name, statement in vars(import_module(f"wattledger.plans.{area}_sql")).items()
    if name.lower() in NAMED_QUERIES
}
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    result_df = NAMED_QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, STATEMENTS[name])
    assert expected.num_rows, "the dataset does not exercise this query"
    assert_same_table(result_df.toArrow(), expected)
    plan_lines = [
        line
        for line in get_executed_plan(result_df).splitlines()
        if "ArrowEvalPython [read_unusual_bodies(" not in line
    ]
    assert not [
        operator
        for operator in SLOW_OPERATORS
        for line in plan_lines
        if operator in line
    ]


@pytest.mark.parametrize("dataset", ["awkward", "sample"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(
    spark, awkward_dir, with_other_cases, name, dataset
):
    data_dirs = {"awkward": awkward_dir, "sample": sample_dataset_path("sf0.01")}
    with_other_cases(
        lambda name, dataset: assert_query_matches_sql(spark, name, data_dirs[dataset])
    )


def test_large_data_code_paths_match_reference_sql(spark, awkward_dir, as_if_huge):
    query_names = [
        "refresh",
        "query_data",
        "page_slice",
        "revision_history",
        "ignored_revisions",
        "storage_order",
    ]
    with ThreadPoolExecutor(len(query_names)) as pool:
        list(
            pool.map(
                lambda name: assert_query_matches_sql(spark, name, awkward_dir),
                query_names,
            )
        )
