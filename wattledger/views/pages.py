"""Answering one request. Its date reaches the scan, its search the dimensions, and its page is a top-k."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column
from wattledger.functions.measures import SUM_DECIMALS, in_outage, one_decimal
from wattledger.functions.text import clean_text, contains_ignoring_case
from wattledger.model.tables import Model
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.ranking import number_rows
from wattledger.operators.slices import sort_bucket, paginate_rows
from wattledger.schemas import GENERATOR_VIEW_COLUMNS
from wattledger.views.requests import VIEWS, ViewRequest


def get_matching_rows(model: Model, request: ViewRequest) -> DataFrame:
    """All rows of the request's view on its date that match its search, in no order."""
    if request.date is not None:
        model = model.on_day(request.date)
    rows = (
        model.generator_view() if request.view == "generator" else model.facility_view()
    )
    if request.search_text is not None:
        rows = rows.filter(
            contains_ignoring_case(
                VIEWS[request.view].searched, F.lit(request.search_text)
            )
        )
    return rows


def page_number(row_no: ColumnOrName, page_size: Column | int) -> Column:
    """The page on which a row falls. For a row count it is the number of pages; an empty result has one."""
    return F.greatest(F.ceil(as_column(row_no) / page_size), F.lit(1))


def get_page_items(model: Model, request: ViewRequest) -> DataFrame:
    """The rows of the requested page with their ``row_no`` in the whole result; none past the end."""
    rows, order = _prepare_sort(model, request)
    band = sort_bucket(F.col("sort_key"), dict(rows.dtypes)["sort_key"]) * (
        -1 if request.sort_order == "desc" else 1
    )
    page = paginate_rows(
        rows,
        order,
        band,
        skip=(request.page - 1) * request.page_size,
        take=request.page_size,
    )
    return page.select("row_no", *model.scope, *VIEWS[request.view].columns)


def get_result_size(model: Model, request: ViewRequest) -> DataFrame:
    """One row with ``total_items`` and ``total_pages``, counted without sorting or reading any measure."""
    counted = get_matching_rows(model, request).agg(F.count("*").alias("total_items"))
    return counted.withColumn(
        "total_pages", page_number("total_items", request.page_size)
    )


def query_page(model: Model, request: ViewRequest) -> DataFrame:
    """The rows of the requested page, each with the size of the whole result."""
    items = get_page_items(model, request)
    # Counting the percentage, which needs both sums, lets the count reuse the page's scan and shuffle.
    counted = "percent_outage" if VIEWS[request.view].sums else "*"
    total_items = get_matching_rows(model, request).select(F.count(counted)).scalar()
    return items.withColumn("total_items", total_items).select(
        "row_no",
        "total_items",
        page_number("total_items", request.page_size).alias("total_pages"),
        *items.columns[1:],
    )


def fetch_page(model: Model, request: ViewRequest) -> dict:
    """The requested page as plain values for a client. Its totals are there even when it has no items."""
    return {
        "view": request.view,
        "page": request.page,
        "page_size": request.page_size,
        **get_result_size(model, request).first().asDict(),
        "items": [
            row.asDict()
            for row in get_page_items(model, request).drop("row_no").collect()
        ],
    }


def get_all_pages(model: Model, request: ViewRequest) -> DataFrame:
    """Every row of the sorted result with its ``row_no`` and ``page_no``, for a complete export."""
    numbered = number_rows(*_prepare_sort(model, request)).withColumn(
        "page_no", page_number("row_no", request.page_size)
    )
    return numbered.select(
        "row_no", "page_no", *model.scope, *VIEWS[request.view].columns
    )


def search_readings(model: Model, searches: Sequence[str]) -> DataFrame:
    """The unit view's rows once for each search that they match, with its trimmed, lower-case ``term``.

    Terms are matched once per unit rather than per reading, and all searches share one scan of the readings.
    """
    terms = (F.lower(clean_text(F.lit(search))) for search in searches)
    matches = F.array(
        *(
            F.when(contains_ignoring_case(VIEWS["generator"].searched, term), term)
            for term in terms
        )
    )
    units = (
        model.units()
        .withColumn("terms", F.array_distinct(F.array_compact(matches)))
        .filter(F.size("terms") > 0)
    )
    readings = model.outages.join(
        broadcast_if_small(units), [*model.scope, "generator_id"]
    )
    return readings.select(
        F.explode("terms").alias("term"), *model.scope, *GENERATOR_VIEW_COLUMNS
    )


def with_display_text(rows: DataFrame) -> DataFrame:
    """Add to rows of either view their measures as display text, and ``in_outage`` from the unrounded value."""
    prefix = "total_" if "total_capacity_mw" in rows.columns else ""
    return rows.withColumns(
        {
            "capacity_text": one_decimal(f"{prefix}capacity_mw"),
            "outage_text": one_decimal(f"{prefix}outage_mw"),
            "percent_text": F.concat(one_decimal("percent_outage"), F.lit("%")),
            "in_outage": in_outage(),
        }
    )


def _prepare_sort(
    model: Model, request: ViewRequest
) -> tuple[DataFrame, list[ColumnOrName]]:
    """The matching rows and their order: the request's column, then tie-breakers that always ascend.

    The key is a column of its own, because a sort evaluates an expression anew for every comparison.
    """
    view = VIEWS[request.view]
    name = request.sort_column
    key = F.round(name, SUM_DECIMALS) if name in view.sums else F.col(name)
    first = F.desc("sort_key") if request.sort_order == "desc" else F.asc("sort_key")
    tie_breakers = (other for other in view.tie_breakers if other != name)
    return get_matching_rows(model, request).withColumn("sort_key", key), [
        first,
        *tie_breakers,
        *model.scope,
    ]
