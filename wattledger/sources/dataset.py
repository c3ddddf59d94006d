"""Readers for a dataset directory, which stores each input table as a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from wattledger import files, schemas
from wattledger.errors import MissingTableError, ModelNotBuiltError
from wattledger.model.tables import Model
from wattledger.operators.task_sizes import read_in_small_splits

DECLARED_SCHEMAS = {
    "feeds": schemas.FEED_SCHEMA,
    "feed_pages": schemas.ATTEMPT_SCHEMA,
    "facilities": schemas.FACILITY_SCHEMA,
    "generators": schemas.GENERATOR_SCHEMA,
    "outages": schemas.OUTAGE_SCHEMA,
    "view_requests": schemas.VIEW_REQUEST_SCHEMA,
    "app_logs": schemas.LOG_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise MissingTableError(f"There is no table {name} at {path}")
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(path)


def read_readings(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a readings table in small input splits, since readings are much larger in memory than on disk."""
    return read_in_small_splits(
        spark, lambda session: read_table(session, data_dir, name)
    )


def read_raw(
    spark: SparkSession, data_dir: str, name: str = "raw_readings"
) -> DataFrame:
    """Read the feed ID and the seven source fields from a raw table.

    Upstream sources define these tables, so required columns are validated against the file schema. An explicit
    schema would silently read a missing column as null.
    """
    df = schemas.require_columns(
        read_readings(spark, data_dir, name), schemas.RAW_COLUMNS, f"Table {name}"
    )
    return df.select(*schemas.RAW_COLUMNS)


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated rows landed by daily pulls, including any extra fields."""
    df = read_readings(spark, data_dir, "landed_rows")
    return schemas.require_columns(
        df, [*schemas.DELIVERY_KEY, *schemas.RAW_FIELDS], "Table landed_rows"
    )


def read_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored model's daily readings, including orphaned rows."""
    return read_table(spark, data_dir, "outages")


def read_model(spark: SparkSession, data_dir: str) -> Model:
    """Read the stored model. Raises ``ModelNotBuiltError`` if a table is missing, meaning a refresh is needed."""
    try:
        return Model(
            *(
                read_table(spark, data_dir, name)
                for name in ("facilities", "generators", "outages")
            )
        )
    except MissingTableError as error:
        raise ModelNotBuiltError(f"The model has not been built. {error}") from error
