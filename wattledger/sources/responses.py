"""Process recorded HTTP attempts: select the final attempt per request, classify it and extract its rows.

Attempts follow ``ATTEMPT_SCHEMA``. A ``count`` request fetches a pull's total row count and a ``page`` request
fetches its rows; both return ``{"response": {"total": n, "data": [row, ...]}}``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wattledger.functions import documents
from wattledger.functions.columns import built_once, pushdown_barrier, quoted
from wattledger.functions.text import clean_text, is_present, redact_keys
from wattledger.operators.ranking import keep_first
from wattledger.schemas import PULL_KEY, RAW_FIELDS, REQUEST_KEY, SOURCE_FIELDS
from wattledger.shipping import ship_library
from wattledger.sources.bodies import VERDICT_OK, read_body

# Retry policy: network failures and server errors are retried after 1.5, 3 and 4.5 seconds.
MAX_RETRIES = 3
BACKOFF_SECONDS = 1.5
SERVER_ERRORS = range(500, 600)
DENIED_STATUSES = (401, 403)
FIRST_ERROR_STATUS = 400

DENIED = "auth"
NO_DETAIL = "without additional details"

TOTAL_PATTERN = r"\A\d{1,18}\z"
PAGES_PER_BLOCK = 1_000


def is_retryable() -> Column:
    status = F.col("status")
    return status.isNull() | status.between(SERVER_ERRORS[0], SERVER_ERRORS[-1])


def is_within_retry_limit() -> Column:
    return F.col("attempt").between(0, MAX_RETRIES)


def is_access_denied() -> Column:
    return F.col("status").isin(*DENIED_STATUSES)


def is_http_success() -> Column:
    """Return whether the HTTP status indicates success, regardless of the body. Never null."""
    return F.coalesce(F.col("status") < FIRST_ERROR_STATUS, F.lit(False))


def is_good() -> Column:
    return F.col("verdict").eqNullSafe(VERDICT_OK)


def waited_seconds() -> Column:
    """Return the cumulative backoff, in seconds, that the retry policy requires before an attempt."""
    attempt = F.col("attempt")
    return attempt * (attempt + 1) / 2 * BACKOFF_SECONDS


def answers(attempts_df: DataFrame) -> DataFrame:
    """Return one attempt per request: the first non-retryable one, or else the last within the retry limit."""
    attempt_order = F.when(is_retryable(), -F.col("attempt")).otherwise(
        F.col("attempt")
    )
    return keep_first(
        attempts_df.where(is_within_retry_limit()),
        REQUEST_KEY,
        [is_retryable(), attempt_order],
    )


def http_failure_verdict() -> Column:
    """Return the verdict for a network or HTTP failure, or null on HTTP success."""
    return (
        F.when(F.col("status").isNull(), "network")
        .when(is_access_denied(), DENIED)
        .when(is_retryable(), "server")
        .when(~is_http_success(), "http_error")
    )


def classify_attempts(
    attempts_df: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Add each attempt's ``verdict``, plus ``entries`` for valid pages and ``total`` for valid count responses.

    Entries are parsed with an explicit schema that keeps the seven source fields and any ``extra_fields`` as strings;
    non-object entries become null. Regular bodies are parsed once, in the JVM. Only bodies that are malformed, have
    an unexpected structure or exceed the JVM parser's limits fall back to Python.
    """
    ship_library(attempts_df.sparkSession.sparkContext)
    parsed_df = attempts_df
    for step in _build_classification_steps((*SOURCE_FIELDS, *extra_fields)):
        parsed_df = parsed_df.select("*", *step)
    return parsed_df.select(*attempts_df.columns, "verdict", "entries", "total")


@built_once
def error_detail() -> Column:
    """Return the most informative error message for a failed attempt, with API keys redacted for safe storage."""
    document = documents.parse_document("body")
    message = F.coalesce(
        *(
            documents.get_strict_json_field(document, key, "string")
            for key in (".error", ".message")
        )
    )
    body_detail = F.coalesce(
        F.when(documents.is_valid_json(document, "body"), message),
        F.when(is_present("body"), clean_text("body")),
    )
    detail = F.when(F.col("status").isNull(), F.col("error_text")).otherwise(
        body_detail
    )
    return redact_keys(F.coalesce(detail, F.lit(NO_DETAIL)))


@built_once
def failure() -> Column:
    """Return a struct of ``verdict``, ``status`` and optional ``detail`` if a classified attempt failed, else null."""
    return F.when(
        ~is_good(),
        F.struct(
            "verdict",
            "status",
            F.when(~is_http_success(), error_detail()).alias("detail"),
        ),
    )


def describe_failure(failure: Column) -> Column:
    """Format a ``failure`` struct as a message for reports."""
    parts = failure.verdict, failure.status.cast("string"), failure.detail
    return F.when(failure.isNotNull(), F.concat_ws(": ", *parts))


def get_count_responses(attempts_df: DataFrame) -> DataFrame:
    """Return the classified response to each pull's count request."""
    return classify_attempts(
        answers(
            attempts_df.where((F.col("kind") == "count") & (F.col("page_offset") == 0))
        )
    )


def get_pull_totals(attempts_df: DataFrame) -> DataFrame:
    """Return the ``total`` for each pull whose count request succeeded."""
    return get_count_responses(attempts_df).where(is_good()).select(*PULL_KEY, "total")


def page_attempts(attempts_df: DataFrame) -> DataFrame:
    return attempts_df.where(F.col("kind") == "page")


def explode_page_entries(
    pages: DataFrame, *passthrough_cols: Column | str, keep_empty: bool = False
) -> DataFrame:
    """Explode classified pages to one row per entry: ``passthrough_cols``, ``row_index``, ``row_seq`` and its fields.

    ``passthrough_cols`` must include ``page_offset``. With ``keep_empty``, a failed or empty page produces one row
    with a null ``row_index``.
    """
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    pages = pages.select(*passthrough_cols, "entries")
    passthrough_names = pages.columns[:-1]
    entry_fields = pages.schema["entries"].dataType.elementType.names
    column_mapping = dict(zip(entry_fields, entry_fields)) | dict(
        zip(SOURCE_FIELDS, RAW_FIELDS)
    )
    return pages.select(
        *passthrough_names, explode_fn("entries").alias("row_index", "entry")
    ).select(
        *passthrough_names,
        "row_index",
        (F.col("page_offset") + F.col("row_index")).alias("row_seq"),
        *(F.col("entry")[key].alias(name) for key, name in column_mapping.items()),
    )


def is_page_aligned() -> Column:
    """Return whether a scan from ``start_offset`` to ``total`` in steps of ``page_size`` requests ``page_offset``."""
    offset = F.col("page_offset")
    start = F.col("start_offset")
    return F.when(
        (offset >= start) & (offset < F.col("total")),
        (offset - start) % F.col("page_size") == 0,
    )


def explode_page_offsets(scans_df: DataFrame) -> DataFrame:
    """Explode each scan to one row per ``page_offset`` it requests.

    Offsets are generated in blocks that are repartitioned first, so a large feed is not handled by a single task.
    """

    def explode_range(start: Column, stop: Column, step: Column) -> Column:
        return F.explode(F.when(start < stop, F.sequence(start, stop - 1, step)))

    page_size = F.col("page_size").cast("long")
    total = F.col("total")
    block_start = F.col("_block")
    block_size = page_size * PAGES_PER_BLOCK
    blocks_df = scans_df.withColumn(
        "_block", explode_range(F.col("start_offset"), total, block_size)
    )
    blocks_df = blocks_df.repartition(*PULL_KEY, "_block")
    return blocks_df.withColumn(
        "page_offset",
        explode_range(block_start, F.least(block_start + block_size, total), page_size),
    ).drop("_block")


@built_once
def _build_classification_steps(fields: tuple[str, ...]) -> list[list[Column]]:
    """Build the columns that ``classify_attempts`` adds, grouped into steps that each depend on earlier ones."""
    entries_ddl = (
        f"array<struct<{', '.join(f'{quoted(name)}: string' for name in fields)}>>"
    )
    use_jvm_parser = is_http_success() & ~documents.may_be_reformatted(
        "body", ["total", *fields]
    )
    jvm_parsed = F.when(
        use_jvm_parser,
        documents.parse_with_schema(
            "body", f"response STRUCT<total STRING, data {entries_ddl}>"
        ),
    )
    total = F.col("_plain.response.total")
    jvm_columns = {
        "_entries": F.when(F.col("kind") == "page", F.col("_plain.response.data")),
        "_total": F.when(
            (F.col("kind") == "count") & total.rlike(TOTAL_PATTERN), total.cast("long")
        ),
    }
    needs_fallback = (
        is_http_success() & F.col("_entries").isNull() & F.col("_total").isNull()
    )
    fallback_body = F.when(needs_fallback, F.coalesce("body", F.lit("")).cast("binary"))
    return [
        [pushdown_barrier(_plain=jvm_parsed)],
        [column.alias(name) for name, column in jvm_columns.items()],
        [
            pushdown_barrier(
                _unusual=_build_fallback_parser_udf(fields, entries_ddl)(
                    fallback_body, "kind"
                )
            )
        ],
        [
            F.coalesce(
                http_failure_verdict(), "_unusual.verdict", F.lit(VERDICT_OK)
            ).alias("verdict"),
            F.coalesce("_entries", "_unusual.entries").alias("entries"),
            F.coalesce("_total", "_unusual.total").alias("total"),
        ],
    ]


def _build_fallback_parser_udf(fields: Sequence[str], entries_ddl: str):
    """Wrap ``read_body`` in an Arrow UDF over the body and kind columns. A null body means no fallback is needed."""
    schema = StructType.fromDDL(f"verdict string, entries {entries_ddl}, total bigint")
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def parse_fallback_bodies(bodies: pa.Array, kinds: pa.Array) -> pa.Array:
        texts = (
            body if body is None else body.decode(errors="replace")
            for body in bodies.to_pylist()
        )
        parsed = (
            text if text is None else read_body(text, kind, fields)
            for text, kind in zip(texts, kinds.to_pylist())
        )
        return pa.array(list(parsed), arrow_type)

    return parse_fallback_bodies
