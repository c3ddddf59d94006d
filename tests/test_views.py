"""Tests for single view requests: validation, pagination and query plans."""

import re
from datetime import date

import pytest

from tests.support import (
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    sample_dataset_path,
)
from wattledger import Model, ViewRequest, fetch_page, query_page, read_model
from wattledger.errors import BadRequestError, BadSortError
from wattledger.operators import ranking, staging
from wattledger.schemas import (
    FACILITY_SCHEMA,
    GENERATOR_SCHEMA,
    OUTAGE_SCHEMA,
    VIEW_REQUEST_SCHEMA,
)
from wattledger.sources.dataset import read_table
from wattledger.views import pages, saved
from wattledger.views.requests import check_requests

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture(scope="module")
def model(spark) -> Model:
    facilities = [("46", "Birch Point"), ("204", "Cedar Bay"), ("805", "Alder Ridge")]
    generators = [
        ("46_1", "46", "1"),
        ("204_1", "204", "1"),
        ("805_1", "805", "1"),
        ("805x1", "805", "2"),
    ]
    outages = [
        (TUESDAY, "805_1", 600, 0, 0),
        (TUESDAY, "805x1", 1000, 400, 40),
        (TUESDAY, "46_1", 1200, 600, 50),
        (TUESDAY, "204_1", 0, 0, 0),
        (TUESDAY, "orphan", 10, 10, 100),
        (MONDAY, "805_1", 600, 600, 100),
        (MONDAY, "46_1", 1200, 0, 0),
    ]
    tables = zip(
        (FACILITY_SCHEMA, GENERATOR_SCHEMA, OUTAGE_SCHEMA),
        (facilities, generators, outages),
    )
    return Model(*(make_df(spark, schema, rows) for schema, rows in tables))


@pytest.fixture(scope="module")
def sample_model(spark) -> Model:
    return read_model(spark, sample_dataset_path("sf0.01"))


@pytest.mark.parametrize(
    "values",
    [
        {"view": "Facility"},
        {"date": "2025-03-03"},
        {"page": 0},
        {"page_size": 101},
        {"sort_order": "DESC"},
    ],
)
def test_rejects_invalid_request_parameters(values):
    with pytest.raises(BadRequestError, match=next(iter(values))):
        ViewRequest(**values)


def test_sort_column_must_belong_to_view():
    assert ViewRequest(sort_by="").sort_column == "period_date"
    with pytest.raises(BadSortError):
        ViewRequest(view="facility", sort_by="outage_mw")


def test_facility_percentage_is_ratio_of_sums(model):
    page = fetch_page(
        model, ViewRequest(view="facility", sort_by="percent_outage", sort_order="desc")
    )
    assert [
        (item["facility_id"], item["percent_outage"]) for item in page["items"]
    ] == [
        ("805", 100),
        ("46", 50),
        ("805", 25),
        ("46", 0),
        ("204", 0),
    ]


@pytest.mark.parametrize(
    ("view", "search", "matches"),
    [
        ("generator", "  ALDER\xa0", 3),
        ("generator", "5_1", 2),
        ("facility", "5_1", 0),
        ("generator", " \x1f", 6),
    ],
)
def test_search_is_trimmed_literal_and_case_insensitive(model, view, search, matches):
    page = fetch_page(model, ViewRequest(view=view, search=search))
    assert (len(page["items"]), page["total_items"], page["total_pages"]) == (
        matches,
        matches,
        1,
    )


def test_concatenated_pages_match_full_export(model):
    requests = [
        ViewRequest(sort_by="outage_mw", page=page, page_size=4) for page in (1, 2, 3)
    ]
    paged_rows = [
        row
        for request in requests
        for row in collect_sorted_rows(pages.get_page_items(model, request))
    ]
    assert paged_rows == collect_sorted_rows(
        pages.get_all_pages(model, requests[0]).drop("page_no")
    )


def test_out_of_range_page_is_empty_but_has_totals(model):
    page = fetch_page(model, ViewRequest(page=3_000_000_000, page_size=4))
    assert (page["items"], page["total_items"], page["total_pages"]) == ([], 6, 2)


def test_formats_facility_totals_for_display(model):
    formatted = pages.with_display_text(
        pages.get_matching_rows(model, ViewRequest("facility", TUESDAY, "alder"))
    )
    assert collect_sorted_rows(
        formatted, "capacity_text", "percent_text", "in_outage"
    ) == [("1600.0", "25.0%", True)]


def test_model_supports_sql_queries(spark, model):
    model.create_temp_views()
    assert (
        spark.sql("SELECT sum(total_outage_mw) FROM facility_view").first()[0] == 1600
    )


def test_single_requests_match_saved_requests(spark, sample_model):
    requests = read_table(spark, sample_dataset_path("sf0.01"), "view_requests").filter(
        "request_id <= 12"
    )
    saved_results = saved.execute_requests(sample_model, requests).filter("row_no > 0")
    compared_columns = (
        "row_no",
        "total_items",
        "total_pages",
        "period_date",
        "facility_id",
    )
    single_results = [
        (request_id, *row)
        for request_id, _, *values in collect_sorted_rows(
            check_requests(requests).filter("verdict = 'ok'")
        )
        for row in collect_sorted_rows(
            query_page(sample_model, ViewRequest(*values)), *compared_columns
        )
    ]
    assert single_results and single_results == collect_sorted_rows(
        saved_results, "request_id", *compared_columns
    )


def test_page_query_pushes_down_date_filter_and_uses_top_k(sample_model):
    plan = get_executed_plan(
        pages.get_page_items(
            sample_model, ViewRequest("facility", date(2024, 10, 15), page=3)
        )
    )
    assert "EqualTo(period_date,2024-10-15)" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_search_filters_dimensions_before_broadcast(sample_model):
    plan = get_executed_plan(
        pages.get_matching_rows(sample_model, ViewRequest(search="ridge"))
    )
    join_plan, broadcast_plan = plan.split("BroadcastExchange", 1)
    assert "BuildLeft" in join_plan and "hashpartitioning" not in plan
    assert "Contains" in broadcast_plan and "Contains" not in join_plan


def test_result_count_prunes_measure_columns(sample_model):
    assert "_mw" not in get_executed_plan(
        pages.get_result_size(sample_model, ViewRequest("facility"))
    )


@pytest.fixture
def staged_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame staged during the test."""
    plans, original_write = [], staging.write_and_read
    monkeypatch.setattr(
        staging,
        "write_and_read",
        lambda df, path: plans.append(get_executed_plan(df))
        or original_write(df, path),
    )
    return plans


def test_facility_page_and_count_reuse_shuffle_without_staging(
    spark, sample_model, tmp_path, staged_plans
):
    extra_facilities = spark.range(50_000).selectExpr(
        "concat('more', id)", "sha2(string(id), 512)"
    )
    sample_model.facilities.union(extra_facilities).write.parquet(
        str(tmp_path / "facilities")
    )
    large_model = Model(
        spark.read.parquet(str(tmp_path / "facilities")),
        sample_model.generators,
        sample_model.outages,
    )
    for tables in (sample_model, large_model):
        page = query_page(tables, ViewRequest("facility", sort_by="total_outage_mw"))
        page.collect()
        assert (
            re.search(
                r"ReusedExchange .*, Exchange hashpartitioning", get_executed_plan(page)
            )
            and not staged_plans
        )


def test_saved_unit_requests_push_down_dates_and_skip_facility_view(
    spark, sample_model, staged_plans
):
    rows = [
        (n, None, day, None, None, None, None, None)
        for n, day in enumerate(["2024-10-15", "2024-10-17"])
    ]
    results = saved.execute_requests(
        sample_model, make_df(spark, VIEW_REQUEST_SCHEMA, rows)
    )
    plans = "\n".join([*staged_plans, get_executed_plan(results)])
    scans = [line for line in plans.splitlines() if "outages.parquet" in line]
    assert scans and all(
        "In(period_date, [2024-10-15,2024-10-17])" in scan for scan in scans
    )
    assert "sum(capacity_mw" not in plans


def test_result_counts_do_not_duplicate_readings_per_request(spark, model):
    rows = [
        (n, None, None, ["", "r", "_1"][n % 3], n + 1, 2, None, None)
        for n in range(300)
    ]
    requests = make_df(spark, VIEW_REQUEST_SCHEMA, rows)
    assert (
        saved._get_listing_rows(
            model, saved._get_valid_requests(requests), with_sums=False
        )[0].count()
        == 6
    )
    assert collect_sorted_rows(saved.count_results(model, requests)) == [
        (n, [6, 6, 5][n % 3], 3) for n in range(300)
    ]
    assert saved.execute_requests(model, requests.limit(0)).isEmpty()


def test_only_deep_pagination_uses_distributed_sort(spark, model, monkeypatch):
    sorted_groups = []
    original_number_rows = ranking.number_rows

    def spy_number_rows(df, *args):
        sorted_groups.extend(collect_sorted_rows(df.select("request_id").distinct()))
        return original_number_rows(df, *args)

    for name, value in {
        "number_rows": spy_number_rows,
        "GROUP_ROW_LIMIT": 1,
        "GROUP_TOP_K_LIMIT": 2,
    }.items():
        monkeypatch.setattr(ranking, name, value)
    rows = [
        (page, None, None, None, page, 1, "generator_code", None) for page in (1, 5)
    ]
    results = saved.execute_requests(model, make_df(spark, VIEW_REQUEST_SCHEMA, rows))
    assert collect_sorted_rows(results, "row_no", "generator_id") == [
        (1, "805_1"),
        (5, "204_1"),
    ] and sorted_groups == [(5,)]
