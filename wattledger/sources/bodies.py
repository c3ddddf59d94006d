"""Python fallback parser for response bodies that Spark's JSON parser rejects or would reformat."""

import json
import re
from collections.abc import Sequence
from typing import Any, NamedTuple

VERDICT_OK = "ok"
# Entry fields are nested four levels deep: body, response, data and entry.
_FIELD_DEPTH = 4
_TOTAL_PATTERN = re.compile("[0-9]{1,18}")
_STRING_OR_BRACKET_PATTERN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[\[\]{}]')


class ParsedBody(NamedTuple):
    verdict: str
    entries: list[tuple | None] | None = None
    total: int | None = None


class _NestedFieldError(Exception):
    """Raised when a field contains an array or object, whose original text the parser does not preserve."""


def read_body(text: str, kind: str, fields: Sequence[str]) -> ParsedBody:
    """Parse a response body into a verdict, plus each entry's ``fields`` for a page or the total for a count."""
    try:
        try:
            return _classify_document(_decode_json(text), kind, fields, is_flat=False)
        except (_NestedFieldError, RecursionError):
            return _classify_document(
                _decode_json(_flatten_nested_fields(text)), kind, fields, is_flat=True
            )
    except ValueError:
        return ParsedBody("bad_json")


def _classify_document(
    document: Any, kind: str, fields: Sequence[str], is_flat: bool
) -> ParsedBody:
    if not isinstance(document, dict):
        return ParsedBody("not_object")
    if not isinstance(response := document.get("response"), dict):
        return ParsedBody("no_response")
    if kind == "count":
        total = response.get("total", "0")
        return (
            ParsedBody(VERDICT_OK, total=int(total))
            if isinstance(total, str) and _TOTAL_PATTERN.fullmatch(total)
            else ParsedBody("bad_total")
        )
    if kind != "page":
        return ParsedBody(VERDICT_OK)
    if not isinstance(data := response.get("data", []), list):
        return ParsedBody("bad_data")

    def extract_fields(entry: dict) -> tuple:
        return tuple(_as_text(entry.get(name), is_flat) for name in fields)

    return ParsedBody(
        VERDICT_OK,
        [extract_fields(entry) if isinstance(entry, dict) else None for entry in data],
    )


def _as_text(value: Any, is_flat: bool) -> str | None:
    if isinstance(value, str):
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        return value if value.isascii() else value.encode(errors="replace").decode()
    if isinstance(value, bool):
        return json.dumps(value)
    if value is None:
        return None
    if not is_flat:
        raise _NestedFieldError
    return value[0]


def _flatten_nested_fields(text: str) -> str:
    """Replace each array or object at field depth with a single-element array containing its raw JSON text.

    Deeper containers are validated individually, innermost first, so any nesting depth is supported.
    """
    fragment_stack = [[]]
    start_offsets = []
    cursor = 0
    for token in _STRING_OR_BRACKET_PATTERN.finditer(text):
        if token[0] in ("[", "{"):
            fragment_stack[-1].append(text[cursor : token.start()])
            fragment_stack.append([])
            start_offsets.append(cursor := token.start())
        elif token[0] in ("]", "}") and start_offsets:
            container = "".join(fragment_stack.pop()) + text[cursor : token.end()]
            start = start_offsets.pop()
            cursor = token.end()
            if len(start_offsets) >= _FIELD_DEPTH:
                _decode_json(container)
                container = json.dumps(
                    [text[start:cursor]] if len(start_offsets) == _FIELD_DEPTH else []
                )
            fragment_stack[-1].append(container)
    if start_offsets:
        raise ValueError("a list or object is not closed")
    return "".join(fragment_stack[0]) + text[cursor:]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_decode_json = json.JSONDecoder(
    parse_int=str, parse_float=str, parse_constant=_reject_json_constant
).decode
