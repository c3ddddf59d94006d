"""Queries over the generator and facility views of the stored model, including pagination."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions import measures
from wattledger.schemas import READING_KEY
from wattledger.sources.dataset import read_model, read_outages, read_table
from wattledger.views import pages, saved
from wattledger.views.requests import ViewRequest, check_requests


def generator_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily readings per generator, joined to their facility."""
    return read_model(spark, data_dir).generator_view()


def facility_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily capacity, outage and outage percentage per facility."""
    return read_model(spark, data_dir).facility_view()


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved request and fill in its defaults."""
    return check_requests(read_table(spark, data_dir, "view_requests"))


def query_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page for each valid saved request, with total row and page counts."""
    return saved.execute_requests(
        read_model(spark, data_dir), read_table(spark, data_dir, "view_requests")
    )


def page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row and page counts for each valid saved request."""
    return saved.count_results(
        read_model(spark, data_dir), read_table(spark, data_dir, "view_requests")
    )


def date_filter(
    spark: SparkSession, data_dir: str, day: datetime.date = datetime.date(2024, 10, 15)
) -> DataFrame:
    """Return each facility's totals for the given day."""
    return pages.get_matching_rows(
        read_model(spark, data_dir), ViewRequest(view="facility", date=day)
    )


def text_search(
    spark: SparkSession, data_dir: str, searches: tuple[str, ...] = (" RIDGE ", "7_1")
) -> DataFrame:
    """Return readings whose facility name or IDs contain each search term (literal, case-insensitive match)."""
    return pages.search_readings(read_model(spark, data_dir), searches)


def view_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full generator view for export, sorted by outage descending and numbered in pages of 100."""
    request = ViewRequest(sort_by="outage_mw", sort_order="desc", page_size=100)
    return pages.get_all_pages(read_model(spark, data_dir), request)


def page_slice(spark: SparkSession, data_dir: str, page: int = 15) -> DataFrame:
    """Return one 100-row page of the facility view, sorted by total outage descending."""
    request = ViewRequest(
        view="facility",
        sort_by="total_outage_mw",
        sort_order="desc",
        page=page,
        page_size=100,
    )
    return pages.query_page(read_model(spark, data_dir), request)


def dashboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first dashboard page: the ten latest generator readings, with total row and page counts."""
    return pages.query_page(
        read_model(spark, data_dir), ViewRequest(sort_order="desc", page_size=10)
    )


def top_facility_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten daily facility rows with the highest outage percentage."""
    request = ViewRequest(
        view="facility", sort_by="percent_outage", sort_order="desc", page_size=10
    )
    return pages.get_page_items(read_model(spark, data_dir), request)


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all generator readings formatted for display, with an outage flag."""
    formatted_df = pages.with_display_text(read_model(spark, data_dir).generator_view())
    return formatted_df.select(
        *READING_KEY,
        "facility_name",
        "generator_code",
        "capacity_text",
        "outage_text",
        "percent_text",
        "in_outage"
    )


def guarded_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's reported percentage and the one computed from megawatts (0 if there is no capacity)."""
    implied_percent = measures.safe_percent("outage_mw", "capacity_mw").alias(
        "implied_percent"
    )
    return read_outages(spark, data_dir).select(
        *READING_KEY, "percent_outage", implied_percent
    )
