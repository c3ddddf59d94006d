"""Column names, keys and explicit schemas shared across jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from wattledger.errors import MissingColumnsError, WattledgerError

# Required fields for every reading, named and ordered as in the source.
SOURCE_FIELDS = (
    "period",
    "facility",
    "facilityName",
    "generator",
    "capacity",
    "outage",
    "percentOutage",
)

RAW_FIELDS = tuple(name.lower() for name in SOURCE_FIELDS)
RAW_COLUMNS = ("feed_id", *RAW_FIELDS)
RAW_KEY = ("feed_id", "period", "facility", "generator")
RAW_DIGEST = "raw_digest"

PULL_KEY = ("feed_id", "pull_no")
PAGE_KEY = (*PULL_KEY, "page_offset")
REQUEST_KEY = (*PULL_KEY, "kind", "page_offset")
ATTEMPT_KEY = (*REQUEST_KEY, "attempt")
DELIVERY_KEY = (*PULL_KEY, "row_seq")

# Sort keys within a feed: rows with higher values arrived later.
PULL_ORDER = ("pull_no", "row_seq")
ARRIVAL_ORDER = ("pull_no", "page_offset", "attempt", "row_seq")

MEASURES = ("capacity_mw", "outage_mw", "percent_outage")
FACILITY_MEASURES = ("total_capacity_mw", "total_outage_mw", "percent_outage")
READING_KEY = ("period_date", "generator_id")

FACILITY_COLUMNS = ("facility_id", "facility_name")
GENERATOR_COLUMNS = ("generator_id", "facility_id", "generator_code")
OUTAGE_COLUMNS = (*READING_KEY, *MEASURES)
GENERATOR_VIEW_COLUMNS = (*READING_KEY, "generator_code", *FACILITY_COLUMNS, *MEASURES)
FACILITY_VIEW_COLUMNS = ("period_date", *FACILITY_COLUMNS, *FACILITY_MEASURES)

RAW_FIELDS_DDL = ", ".join(f"{name} STRING" for name in RAW_FIELDS)
MEASURES_DDL = ", ".join(f"{name} DOUBLE" for name in MEASURES)

LANDED_ROW_SCHEMA = f"feed_id BIGINT, pull_no INT, row_seq BIGINT, landed_at TIMESTAMP, {RAW_FIELDS_DDL}"
ATTEMPT_SCHEMA = (
    "feed_id BIGINT, pull_no INT, kind STRING, page_offset BIGINT, attempt INT, "
    "fetched_at TIMESTAMP, status INT, body STRING, error_text STRING"
)
FEED_SCHEMA = "feed_id BIGINT, endpoint STRING, page_size INT, requested_mode STRING, state_json STRING"
FACILITY_SCHEMA = "facility_id STRING, facility_name STRING"
GENERATOR_SCHEMA = "generator_id STRING, facility_id STRING, generator_code STRING"
OUTAGE_SCHEMA = f"period_date DATE, generator_id STRING, {MEASURES_DDL}"
VIEW_REQUEST_SCHEMA = (
    "request_id BIGINT, view_name STRING, on_date STRING, search_text STRING, page_no BIGINT, page_size INT, "
    "sort_by STRING, sort_order STRING"
)
LOG_LINE_SCHEMA = "line_id BIGINT, logged_at TIMESTAMP, feed_id BIGINT, severity STRING, logger STRING, message STRING"

# Metadata columns that loads and the raw table store alongside the source fields.
_RESERVED_COLUMNS = (
    *ATTEMPT_KEY,
    *"page_size cutoff failure row_index row_seq is_valid is_recent end_offset last_change changed_by".split(),
    *("period_month", "period_day", "feed_shard"),
)


def validate_extra_fields(names: Sequence[str]) -> Sequence[str]:
    """Return the extra field names, or raise an error if any of them collides with another column name."""
    all_names = [*RAW_FIELDS, *_RESERVED_COLUMNS, *(name.lower() for name in names)]
    if conflicts := [name for name in names if all_names.count(name.lower()) > 1]:
        raise WattledgerError(
            f"These names cannot be used for extra fields: {', '.join(conflicts)}"
        )
    return names


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` listing all missing required columns."""
    existing_columns = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in existing_columns]
    if missing:
        raise MissingColumnsError(table, missing)
    return df
