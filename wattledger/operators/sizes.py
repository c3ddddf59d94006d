"""Row counts and in-memory sizes of DataFrames, measured rather than estimated from file sizes."""

import time
from collections.abc import Callable
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wattledger.functions.columns import quoted

_METRICS_TIMEOUT_SECONDS = 60
_UNKNOWN_BYTES = 2**63 - 1


class TableSize(NamedTuple):
    rows: int = 0
    bytes: int = 0
    widest_row: int = 0


_size_cache: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()
_size_upper_bounds: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_table_size(df: DataFrame) -> TableSize:
    """Return the DataFrame's size. Requires a full scan unless it was staged or has already been measured."""
    if df not in _size_cache:
        observed_size = observe_size(
            df,
            lambda observed_df: observed_df.write.format("noop").mode("append").save(),
        )
        cache_size(
            df,
            observed_size or TableSize(*df.select(*_size_metrics(df.schema)).first()),
        )
    return _size_cache[df]


def fits_within(df: DataFrame, limit_bytes: int) -> bool:
    return (
        _size_upper_bounds.get(df, limit_bytes + 1) <= limit_bytes
        or get_table_size(df).bytes <= limit_bytes
    )


def observe_size(
    df: DataFrame, action: Callable[[DataFrame], object]
) -> TableSize | None:
    """Run an action that reads every row once, and collect size metrics while it runs.

    Metrics arrive through Spark's listener bus, which drops events when overloaded. Returns None if they time out.
    """
    observation = Observation()
    action(df.observe(observation, *_size_metrics(df.schema)))
    deadline = time.monotonic() + _METRICS_TIMEOUT_SECONDS
    while not observation._jo.future().isCompleted():
        if time.monotonic() > deadline:
            return None
        time.sleep(0.002)
    return TableSize(**observation.get)


def cache_size(df: DataFrame, size: TableSize) -> DataFrame:
    _size_cache[df] = size
    return set_size_bound(df, size.bytes)


def set_size_bound(df: DataFrame, max_bytes: int) -> DataFrame:
    """Record an upper bound on the DataFrame's size, derived from the measured sizes of its inputs."""
    _size_upper_bounds[df] = max_bytes
    return df


def select_with_size_bound(
    df: DataFrame, *columns: str, where: Column | str | None = None
) -> DataFrame:
    """Filter and project a DataFrame, propagating any known size bound to avoid measuring the result."""
    selected_df = (df if where is None else df.filter(where)).select(*columns)
    return (
        set_size_bound(selected_df, _size_upper_bounds[df])
        if df in _size_upper_bounds
        else selected_df
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of the DataFrame's inputs from available plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    # Other source types have no size statistics until the query is optimized.
    sources_with_stats = (
        source
        for source in sources
        if source.nodeName() in ("LogicalRelation", "LogicalRDD")
    )
    return sum(
        size
        for source in sources_with_stats
        if (size := int(source.stats().sizeInBytes())) < _UNKNOWN_BYTES
    )


def get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(conf_key)
    )


def _size_metrics(schema: StructType) -> list[Column]:
    row_bytes = _row_bytes_sql(schema)
    metrics = (
        "count(*) AS rows",
        f"coalesce(sum({row_bytes}), 0) AS bytes",
        f"coalesce(max({row_bytes}), 0) AS widest_row",
    )
    return [F.expr(metric) for metric in metrics]


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL for a row's UnsafeRow size: 8 bytes for the null bitmap and each field, plus variable-length data."""
    variable_sizes = (
        _variable_bytes_sql(prefix + quoted(field.name), field.dataType)
        for field in schema
    )
    return " + ".join(
        [
            f"{8 * (len(schema) + 1)}L",
            *(f"coalesce({size}, 0)" for size in variable_sizes if size),
        ]
    )


def _variable_bytes_sql(expr: str, data_type: DataType) -> str | None:
    if isinstance(data_type, StringType | BinaryType):
        return f"octet_length({expr})"
    if isinstance(data_type, StructType):
        return _row_bytes_sql(data_type, f"{expr}.")
    if isinstance(data_type, MapType):
        keys = ArrayType(data_type.keyType)
        values = ArrayType(data_type.valueType)
        return f"{_variable_bytes_sql(f'map_keys({expr})', keys)} + {_variable_bytes_sql(f'map_values({expr})', values)}"
    if isinstance(data_type, ArrayType):
        if element_bytes := _variable_bytes_sql("item", data_type.elementType):
            return f"aggregate({expr}, 0L, (total, item) -> total + 8 + coalesce({element_bytes}, 0))"
        return f"8L * array_size({expr})"
    return None
