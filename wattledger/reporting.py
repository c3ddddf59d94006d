"""Short summaries for the application log. Row-level details are in the warehouse logs."""

import logging
import sys

from pyspark.sql import DataFrame

from wattledger.functions.text import redact_text

# All modules share this logger because a logger's filters do not apply to its children.
logger = logging.getLogger("wattledger")


def _mask_api_keys(record: logging.LogRecord) -> bool:
    """Redact API keys from each record the library logs, including tracebacks."""
    record.msg = redact_text(logging.Formatter().format(record))
    record.args, record.exc_info, record.exc_text, record.stack_info = (
        (),
        None,
        None,
        None,
    )
    return True


logger.addFilter(_mask_api_keys)
logger.setLevel(logger.level or logging.INFO)


def log_result(message: str) -> None:
    """Log a user-requested result, falling back to stderr if logging is not configured."""
    if logger.hasHandlers():
        logger.info("%s", message)
    else:
        print(redact_text(message), file=sys.stderr)


def count_by(df: DataFrame, group_col: str) -> dict[str, int]:
    """Count rows per value of ``group_col``, which should be a low-cardinality column such as a verdict."""
    return dict(sorted(df.groupBy(group_col).count().collect()))


def log_problem_counts(
    problems_df: DataFrame, group_col: str, description: str
) -> None:
    """Log a single warning with problem counts by ``group_col``, unless ``problems_df`` is empty."""
    counts = count_by(problems_df, group_col)
    if counts:
        logger.warning(
            "%s: %s",
            description,
            ", ".join(f"{count} {value}" for value, count in counts.items()),
        )
