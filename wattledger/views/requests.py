"""View definitions and request validation, for a single request or a table of saved requests."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.errors import BadRequestError, BadSortError
from wattledger.functions.casts import iso_date
from wattledger.functions.columns import any_of
from wattledger.functions.text import (
    BLANK_CHARACTERS,
    WHITE_SPACE,
    clean_text,
    is_present,
)
from wattledger.schemas import (
    FACILITY_MEASURES,
    FACILITY_VIEW_COLUMNS,
    GENERATOR_VIEW_COLUMNS,
)

# Request defaults and limits.
DEFAULT_VIEW = "generator"
DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100
DEFAULT_SORT = "period_date"
SORT_ORDERS = ("asc", "desc")


@dataclass(frozen=True)
class ViewSpec:
    """A view's output columns, searchable columns, ascending tie-breakers and aggregated columns.

    The tie-breakers include the view's key, so every row falls on exactly one page.
    """

    columns: tuple[str, ...]
    searched: tuple[str, ...]
    tie_breakers: tuple[str, ...]
    sums: tuple[str, ...] = ()


VIEWS = {
    "generator": ViewSpec(
        GENERATOR_VIEW_COLUMNS,
        searched=("facility_name", "facility_id", "generator_id", "generator_code"),
        tie_breakers=("facility_name", "generator_id", "period_date"),
    ),
    "facility": ViewSpec(
        FACILITY_VIEW_COLUMNS,
        searched=("facility_name", "facility_id"),
        tie_breakers=("facility_name", "period_date", "facility_id"),
        sums=FACILITY_MEASURES,
    ),
}


@dataclass(frozen=True)
class ViewRequest:
    """A request for one page of a view. Invalid values raise an error on construction."""

    view: str = DEFAULT_VIEW
    date: datetime.date | None = None
    search: str | None = None
    page: int = 1
    page_size: int = DEFAULT_PAGE_SIZE
    sort_by: str | None = None
    sort_order: str = SORT_ORDERS[0]

    def __post_init__(self) -> None:
        rules = {
            f"view must be one of {', '.join(VIEWS)}": self.view in VIEWS,
            "date must be a day without a time": self.date is None
            or type(self.date) is datetime.date,
            "page must be at least 1": self.page >= 1,
            f"page_size must be from 1 to {MAX_PAGE_SIZE}": 1
            <= self.page_size
            <= MAX_PAGE_SIZE,
            f"sort_order must be one of {', '.join(SORT_ORDERS)}": self.sort_order
            in SORT_ORDERS,
        }
        errors = [message for message, is_valid in rules.items() if not is_valid]
        if errors:
            raise BadRequestError("; ".join(errors))
        if self.sort_column not in VIEWS[self.view].columns:
            raise BadSortError(
                f"The {self.view} view has no column {self.sort_by!r} to sort by"
            )

    @property
    def sort_column(self) -> str:
        return self.sort_by or DEFAULT_SORT

    @property
    def search_text(self) -> str | None:
        """The trimmed search text, or ``None`` if it is blank."""
        return (
            self.search.strip(WHITE_SPACE)
            if (self.search or "").strip(BLANK_CHARACTERS)
            else None
        )


def check_requests(requests_df: DataFrame) -> DataFrame:
    """Validate saved requests, setting ``verdict`` to ``ok``, ``bad_parameter`` or ``bad_sort``.

    Parameters are returned normalized and with defaults applied for valid requests, and as null otherwise.
    """
    params = {
        "view_name": F.coalesce("view_name", F.lit(DEFAULT_VIEW)),
        "on_date": iso_date("on_date"),
        "search_text": F.when(is_present("search_text"), clean_text("search_text")),
        "page_no": F.coalesce("page_no", F.lit(1)),
        "page_size": F.coalesce("page_size", F.lit(DEFAULT_PAGE_SIZE)),
        "sort_by": F.coalesce(F.nullif("sort_by", F.lit("")), F.lit(DEFAULT_SORT)),
        "sort_order": F.coalesce("sort_order", F.lit(SORT_ORDERS[0])),
    }
    has_valid_params = (
        params["view_name"].isin(*VIEWS)
        & (F.col("on_date").isNull() | params["on_date"].isNotNull())
        & (params["page_no"] >= 1)
        & params["page_size"].between(1, MAX_PAGE_SIZE)
        & params["sort_order"].isin(*SORT_ORDERS)
    )
    has_valid_sort = any_of(
        (params["view_name"] == name) & params["sort_by"].isin(*view.columns)
        for name, view in VIEWS.items()
    )
    verdict = (
        F.when(~has_valid_params, "bad_parameter")
        .when(~has_valid_sort, "bad_sort")
        .otherwise("ok")
    )
    return requests_df.withColumn("verdict", verdict).select(
        "request_id",
        "verdict",
        *(
            F.when(F.col("verdict") == "ok", value).alias(name)
            for name, value in params.items()
        ),
    )
