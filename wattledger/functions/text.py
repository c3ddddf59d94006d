"""String trimming, blank checks, substring search and API key redaction."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, any_of, as_column

# Characters with the Unicode White_Space property. By default, Spark's trim removes only spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The four ASCII separator control characters also count as blank.
BLANK_CHARACTERS = WHITE_SPACE + "\x1c\x1d\x1e\x1f"

# The replacement for API keys, and the three formats in which keys appear. Each pattern is a tuple of
# (prefix, characters that terminate the value, required suffix).
KEY_MASK = "***REDACTED***"
API_KEY_PATTERNS = (
    ("(?i:api_key)=", f"&{WHITE_SPACE}", ""),
    (f"'(?i:api_key)':[{WHITE_SPACE}]*'", "'", "'"),
    (f'"(?i:api_key)":[{WHITE_SPACE}]*"', '"', '"'),
)


def clean_text(value: ColumnOrName) -> Column:
    """Cast the value to a string and trim leading and trailing Unicode whitespace."""
    text = as_column(value).cast("string")
    last_byte = F.substring(text.cast("binary"), -1, 1).cast("string")
    is_trimmed = _starts_with_non_blank(text) & _starts_with_non_blank(last_byte)
    return F.when(is_trimmed, text).otherwise(F.trim(text, F.lit(WHITE_SPACE)))


def is_present(value: ColumnOrName) -> Column:
    """Check whether the value is neither null nor blank. Never null; zero counts as present."""
    text = as_column(value).cast("string")
    return text.isNotNull() & (
        _starts_with_non_blank(text) | (F.ltrim(text, F.lit(BLANK_CHARACTERS)) != "")
    )


def composite_key(facility_id: ColumnOrName, generator_code: ColumnOrName) -> Column:
    """Build a globally unique unit ID, since unit codes repeat across facilities. Null if either part is null."""
    return F.concat(facility_id, F.lit("_"), generator_code)


def contains_ignoring_case(columns: Iterable[ColumnOrName], term: Column) -> Column:
    """Check whether any column contains ``term``, ignoring case. ``_`` and ``%`` are not treated as wildcards."""
    return any_of(F.lower(column).contains(F.lower(term)) for column in columns)


def redact_keys(text: ColumnOrName) -> Column:
    """Redact API keys in URLs, single-quoted values and double-quoted values, in that order."""
    for prefix, terminators, suffix in API_KEY_PATTERNS:
        text = F.regexp_replace(
            text, f"({prefix})[^{terminators}]*+{suffix}", f"$1{KEY_MASK}{suffix}"
        )
    return text


def redact_json_keys(text: ColumnOrName) -> Column:
    """Like ``redact_keys``, but never redact past the end of a JSON string, so the document stays parseable."""
    for prefix, terminators, suffix in API_KEY_PATTERNS:
        text = F.regexp_replace(
            text,
            rf'({prefix})(?:[^{terminators}"\\]++|\\.)*+{suffix}',
            f"$1{KEY_MASK}{suffix}",
        )
    return text


def redact_text(text: str) -> str:
    """Like ``redact_keys``, but for a Python string such as a log message."""
    for prefix, terminators, suffix in API_KEY_PATTERNS:
        text = re.sub(
            f"({prefix})[^{terminators}]*{suffix}", rf"\g<1>{KEY_MASK}{suffix}", text
        )
    return text


def _starts_with_non_blank(text: Column) -> Column:
    """Fast-path check for a leading visible ASCII character, letting most values skip the much slower trim."""
    return text.between("!", "~")
