"""Small helpers for composing column expressions."""

import json
import operator
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Built = TypeVar("Built")


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots or other special characters."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with ``existing_names``, ignoring case as Spark does."""
    existing_names = {existing.lower() for existing in existing_names}
    while name.lower() in existing_names:
        name += "_"
    return name


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def nested_literal(value: list | dict, ddl: str) -> Column:
    """Build a nested literal, sending it to the JVM in one Py4J call. ``F.lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def pushdown_barrier(**columns: Column) -> Column:
    """Select expensive columns and block predicate pushdown, so downstream filters reuse their values.

    Spark pushes a filter below a projection by inlining the projected expression, which would parse the
    same string once per reference. It cannot push the filter below a generator, even a single-row one.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache a large expression per SparkContext, since building each node costs a Py4J call."""
    cached_build = lru_cache(maxsize=4)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
