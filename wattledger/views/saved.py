"""Batch execution of saved requests in one job, at a cost that does not grow with the number of requests.

Each distinct search is matched once per entity (unit or facility). Entities that match the same searches form a
match group, identified by the ``audience`` hash. Readings are counted per match group rather than per request, and
each request sums the counts of its groups. Only readings near a request's page are joined to that request. Views are
built only when requested, and requests with a date filter read only their dates.
"""

import datetime
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.measures import SUM_DECIMALS
from wattledger.model.tables import Model
from wattledger.operators.joins import broadcast_if_small, lookup_join, substring_join
from wattledger.operators.sizes import select_with_size_bound
from wattledger.operators.slices import sort_bucket, paginate_groups
from wattledger.operators.staging import run_concurrently, stage
from wattledger.operators.task_sizes import with_scaled_shuffle_partitions
from wattledger.reporting import log_problem_counts
from wattledger.schemas import (
    FACILITY_COLUMNS,
    FACILITY_MEASURES,
    GENERATOR_VIEW_COLUMNS,
    MEASURES,
)
from wattledger.views.pages import page_number
from wattledger.views.requests import MAX_PAGE_SIZE, VIEWS, check_requests

ANY_DAY = -(2**31)
# Cap the page number so row numbers cannot overflow 64 bits. No result has this many pages.
LAST_POSSIBLE_PAGE = 2**62 // MAX_PAGE_SIZE

TEXT_COLUMNS = ("generator_id", "generator_code", *FACILITY_COLUMNS)
# One list works for both views: facility rows have no generator_id, and generator_id determines facility_id.
TIE_BREAKERS = ("facility_name", "generator_id", "period_date", "facility_id")
# Requests with the same listing key share one copy of each reading that their searches match.
_LISTING_KEY = ("is_unit", "is_dated", "sort_column")
_BUCKET_KEY = ("audience", "day", "key_band", "tie_band")


def execute_requests(model: Model, saved_requests_df: DataFrame) -> DataFrame:
    """Return the page and totals for every valid request, and log counts of rejected requests.

    Facility rows have null generator columns and use the generator view's measure names for their sums. An empty
    page is returned as one row with ``row_no`` 0 to preserve its totals.
    """
    requests_df = _get_valid_requests(saved_requests_df)
    rows_df, request_map_df = _get_listing_rows(model, requests_df, with_sums=True)
    rows_df = _with_sort_keys(rows_df)
    direction = F.col("direction")
    text_key = F.col("text_key")
    buckets_df = (
        rows_df.groupBy(*_BUCKET_KEY).count().join(request_map_df, ["audience", "day"])
    )
    buckets_df = buckets_df.withColumn(
        "band", F.struct((F.col("key_band") * direction).alias("key"), "tie_band")
    )

    bounds_df = requests_df.select("request_id", "first_row", "last_row")
    sort_keys = [
        F.col("number_key") * direction,
        F.when(direction > 0, text_key),
        F.when(direction < 0, text_key).desc(),
    ]
    pages_df, totals_df = paginate_groups(
        rows_df,
        buckets_df,
        _BUCKET_KEY,
        bounds_df,
        "request_id",
        [*sort_keys, *TIE_BREAKERS, *model.scope],
    )
    result_df = (
        _with_totals(requests_df, totals_df)
        .join(pages_df, "request_id", "left")
        .fillna({"row_no": 0})
    )
    return result_df.select(
        "request_id",
        "row_no",
        "total_items",
        "total_pages",
        *model.scope,
        *GENERATOR_VIEW_COLUMNS,
    )


def count_results(model: Model, saved_requests_df: DataFrame) -> DataFrame:
    """Return ``total_items`` and ``total_pages`` per valid request, without sorting or duplicating readings."""
    requests_df = _get_valid_requests(saved_requests_df).withColumn(
        "sort_column", F.lit(0)
    )
    rows_df, request_map_df = _get_listing_rows(model, requests_df, with_sums=False)
    counts_df = (
        rows_df.groupBy("audience", "day")
        .count()
        .join(request_map_df, ["audience", "day"])
    )
    return _with_totals(
        requests_df,
        counts_df.groupBy("request_id").agg(F.sum("count").alias("total_rows")),
    )


def _get_valid_requests(saved_requests_df: DataFrame) -> DataFrame:
    checked_df = stage(check_requests(saved_requests_df), "requests")
    log_problem_counts(
        checked_df.filter(F.col("verdict") != "ok"),
        "verdict",
        "Saved requests refused by check_requests",
    )

    last_row = F.least("page_no", F.lit(LAST_POSSIBLE_PAGE)) * F.col("page_size")
    sort_name = F.regexp_replace("sort_by", "^total_", "")
    return checked_df.filter(F.col("verdict") == "ok").select(
        "request_id",
        "on_date",
        (F.col("view_name") == "generator").alias("is_unit"),
        F.col("on_date").isNotNull().alias("is_dated"),
        F.coalesce(F.lower("search_text"), F.lit("")).alias("term"),
        F.coalesce(F.unix_date("on_date"), F.lit(ANY_DAY)).alias("day"),
        (F.array_position(F.lit(list(GENERATOR_VIEW_COLUMNS)), sort_name) - 1).alias(
            "sort_column"
        ),
        F.when(F.col("sort_order") == "desc", -1).otherwise(1).alias("direction"),
        "page_size",
        (last_row - F.col("page_size") + 1).alias("first_row"),
        last_row.alias("last_row"),
    )


def _with_totals(requests_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    total_items = F.coalesce("total_rows", F.lit(0))
    total_pages = page_number(total_items, F.col("page_size"))
    joined_df = requests_df.join(totals_df, "request_id", "left")
    return joined_df.select(
        "request_id", total_items.alias("total_items"), total_pages.alias("total_pages")
    )


def _get_listing_rows(
    model: Model, requests_df: DataFrame, with_sums: bool
) -> tuple[DataFrame, DataFrame]:
    """Return rows matching any request, once per sort column, and a mapping from match groups to requests."""
    entities_df, measures_df = run_concurrently(
        requests_df.sparkSession,
        lambda: stage(_get_matching_entities(model, requests_df), "entities"),
        lambda: reduce(
            DataFrame.union, _get_daily_measures(model, requests_df, with_sums)
        ),
    )
    entity_lookup_df, listings_df = _build_profiles(entities_df, model.scope)
    rows_df = measures_df.join(
        broadcast_if_small(entity_lookup_df), [*model.scope, "is_unit", "entity_id"]
    )
    rows_df = lookup_join(
        rows_df, listings_df, ["profile", "is_dated"], ["entity_id", "period_date"]
    ).drop("profile")
    searches_df = entities_df.select(
        "audience", *_LISTING_KEY, F.explode("terms").alias("term")
    ).distinct()
    return rows_df, searches_df.join(requests_df, [*_LISTING_KEY, "term"]).select(
        "audience", "day", "request_id", "direction"
    )


def _get_matching_entities(model: Model, requests_df: DataFrame) -> DataFrame:
    """Return one row per entity and listing key with its matching ``terms``. An empty term matches every entity."""

    def match_search_terms(view_name: str, dimension_df: DataFrame) -> DataFrame:
        view_searches_df = select_with_size_bound(
            searches_df,
            *searches_df.columns,
            where=F.col("is_unit") == (view_name == "generator"),
        )
        return substring_join(
            dimension_df,
            F.array(*map(F.lower, VIEWS[view_name].searched)),
            view_searches_df,
            "term",
        )

    searches_df = stage(
        requests_df.select(*_LISTING_KEY, "term").distinct(), "searches"
    )
    matches_df = match_search_terms("generator", model.units()).unionByName(
        match_search_terms("facility", model.facilities), True
    )
    terms = F.sort_array(F.collect_list("term")).alias("terms")
    entities_df = matches_df.groupBy(*model.scope, *TEXT_COLUMNS, *_LISTING_KEY).agg(
        terms
    )
    return entities_df.withColumn("audience", F.xxhash64(*_LISTING_KEY, "terms"))


def _build_profiles(entities_df: DataFrame, scope: tuple[str, ...]) -> list[DataFrame]:
    """Normalize entities into two lookup tables: one row per entity, and the listings for each ``profile``.

    ``profile`` is a hash of an entity's listings and their match groups. Names are not repeated per listing, so
    both tables can still be broadcast when ``entities_df`` is far too large.
    """
    listings = F.sort_array(
        F.collect_list(F.struct("is_dated", "sort_column", "audience"))
    )
    profiles_df = (
        entities_df.groupBy(*scope, "is_unit", *TEXT_COLUMNS)
        .agg(listings.alias("listings"))
        .withColumns(
            {
                "profile": F.xxhash64("listings"),
                "entity_id": F.coalesce("generator_id", "facility_id"),
                "name_band": sort_bucket(F.col("facility_name"), "string"),
            }
        )
    )
    return run_concurrently(
        entities_df.sparkSession,
        lambda: stage(profiles_df.drop("listings"), "described"),
        lambda: stage(
            profiles_df.select("profile", F.inline("listings")).distinct(), "listings"
        ),
    )


def _get_daily_measures(
    model: Model, requests_df: DataFrame, with_sums: bool
) -> Iterator[DataFrame]:
    """Return unit and facility measures for the requested dates, and for all dates if a request has no date filter."""

    def select_measures(is_unit: bool, dates: list[datetime.date] | None) -> DataFrame:
        source = model if dates is None else model.on_days(dates)
        df = source.outages if is_unit else source.facility_view()
        if with_sums and not is_unit:
            # Materialize the floating-point sums so that every pass reads bit-identical values.
            df = stage(with_scaled_shuffle_partitions(df), "facility-days")
        measures = dict(
            zip(MEASURES, map(F.col, MEASURES if is_unit else FACILITY_MEASURES))
        )
        sort_keys = {
            name: value if is_unit else F.round(value, SUM_DECIMALS)
            for name, value in measures.items()
        }
        return df.select(
            *model.scope,
            F.lit(is_unit).alias("is_unit"),
            F.lit(dates is not None).alias("is_dated"),
            F.col("generator_id" if is_unit else "facility_id").alias("entity_id"),
            (F.lit(ANY_DAY) if dates is None else F.unix_date("period_date")).alias(
                "day"
            ),
            "period_date",
            *(value.alias(name) for name, value in measures.items()),
            *(key.alias(f"{name}_key") for name, key in sort_keys.items()),
        )

    # Safe to collect: the size is bounded by the number of distinct dates, not the number of requests.
    requested_dates = requests_df.groupBy("is_unit", "is_dated").agg(
        F.collect_set("on_date")
    ).collect() or [(True, True, [])]
    return (
        select_measures(is_unit, dates if is_dated else None)
        for is_unit, is_dated, dates in requested_dates
    )


def _with_sort_keys(df: DataFrame) -> DataFrame:
    """Add the sort keys ``number_key`` (measure or date) and ``text_key``, and their coarse bucket ``key_band``.

    Most measures are 0, so ``tie_band`` splits that skewed bucket by the first tie-breaker.
    """
    measure = _sort_value({name: F.col(f"{name}_key") for name in MEASURES})
    day = _sort_value({"period_date": F.unix_date("period_date")})
    text = _sort_value({name: F.col(name) for name in TEXT_COLUMNS})
    return df.withColumns(
        {"number_key": F.coalesce(measure, day), "text_key": text}
    ).withColumns(
        {
            "key_band": F.coalesce(
                sort_bucket(F.col("text_key"), "string"),
                day,
                sort_bucket(F.col("number_key"), "double"),
            ),
            "tie_band": F.when(F.col("number_key") == 0, F.col("name_band")).otherwise(
                0
            ),
        }
    )


def _sort_value(candidates: Mapping[str, Column]) -> Column:
    """Return the candidate named by the request's sort column, or null if none matches."""
    sort_index = F.col("sort_column")
    return F.coalesce(
        *(
            F.when(sort_index == GENERATOR_VIEW_COLUMNS.index(name), value)
            for name, value in candidates.items()
        )
    )
