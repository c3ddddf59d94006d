"""Strict JSON parsing.

``from_json`` alone cannot classify a response: it accepts an array in place of an object, ignores trailing content,
conflates ``null`` with a missing key, and drops a whole array if one element is malformed. ``parse_with_schema``
therefore only accepts documents that match their schema. ``parse_document`` parses a small document as a variant,
which is slower but preserves these distinctions.

Both Spark parsers stop after the first value. The input is therefore wrapped in an array with its hash as a
sentinel second element, which the parser only reaches when the input is exactly one JSON value.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Numbers that round-trip through from_json unchanged: integers other than -0, and short decimals from 0.001 to ten
# million with no redundant trailing zero.
_CANONICAL_NUMBER = (
    r"(?:-?+(?!0\.000)\d{1,7}+\.(?:\d{1,7}+(?<!0)|0)|(?!-0)-?+\d{1,18}+)[\s,}]"
)


def parse_with_schema(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse JSON into a struct. Return null unless the input is a single object matching ``fields_ddl``."""
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"parts":['), text, F.lit(',{"seal":'), sentinel, F.lit("}]}")
    )
    schema = f"parts ARRAY<STRUCT<{fields_ddl}, seal BIGINT>>, misfit STRING"
    parsed = F.from_json(
        wrapped, schema, {"columnNameOfCorruptRecord": "misfit", **_STRICT_JSON_OPTIONS}
    )

    def unwrap_if_valid(result: Column) -> Column:
        return F.when(
            result.misfit.isNull() & (F.get(result.parts, 1).seal == sentinel),
            F.get(result.parts, 0),
        )

    # Bind the result to a lambda variable so the JSON is parsed once despite being referenced three times.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def parse_document(text: ColumnOrName) -> Column:
    """Parse any string into a variant for ``is_valid_json``, ``get_json_field`` and ``get_strict_json_field``."""
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text), F.lit("]"))
    )


def is_valid_json(document: ColumnOrName, text: ColumnOrName) -> Column:
    """Check whether ``text``, from which ``document`` was parsed, is exactly one JSON value. Never null."""
    return F.try_variant_get(document, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def get_json_field(document: ColumnOrName, path: str, ddl: str = "variant") -> Column:
    """Return the value at ``path`` (such as ``.a.b``) cast to ``ddl``, or null if it is missing or the cast fails."""
    return F.try_variant_get(document, f"$[0]{path}", ddl)


def get_strict_json_field(document: ColumnOrName, path: str, ddl: str) -> Column:
    """Like ``get_json_field``, but without type coercion: the string ``"5"`` is not a ``BIGINT``."""
    return F.when(
        F.schema_of_variant(get_json_field(document, path)) == ddl.upper(),
        get_json_field(document, path, ddl),
    )


def may_be_reformatted(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Check whether ``parse_with_schema`` might reformat the value of any of ``keys``.

    It normalizes ``1.50`` to ``1.5`` and minifies arrays and objects. Keys containing escape sequences are also
    flagged, since they could decode to any of ``keys``.
    """
    text = as_column(text)
    key_pattern = "|".join(f'"{re.escape(name)}"' for name in keys)
    has_noncanonical_value = text.rlike(
        rf":(?=\s*+(?=[-\d\[{{])(?!{_CANONICAL_NUMBER}))(?<=(?:{key_pattern}|\s):)"
    )
    return has_noncanonical_value | (
        text.contains("\\") & text.rlike(r'\\[^"\\]*+"\s*+:')
    )
