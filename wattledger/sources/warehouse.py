"""The warehouse: one directory containing the raw table, load progress, model tables and logs for all feeds."""

import json
from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger import files
from wattledger.errors import ModelNotBuiltError, WattledgerError
from wattledger.functions.casts import strict_date
from wattledger.model.tables import Model
from wattledger.operators.joins import lookup_join
from wattledger.operators.merge import CHANGE_COLUMNS
from wattledger.operators.sizes import select_with_size_bound
from wattledger.schemas import (
    FACILITY_SCHEMA,
    GENERATOR_SCHEMA,
    OUTAGE_SCHEMA,
    RAW_DIGEST,
    RAW_FIELDS_DDL,
    RAW_KEY,
    READING_KEY,
)
from wattledger.sources.partitioning import MONTH, SHARD, Partitioning
from wattledger.sources.store import AppendOnlyTable, KeyedTable, TableSpec, RunLog

PARTITIONING_FILE = "partitioning.json"


def reading_date() -> Column:
    return F.col("period_date")


def storage_order() -> list[Column | str]:
    """Return the sort order of a feed's raw rows: latest period first, all columns compared as untrimmed strings."""
    return [F.desc("period"), "facility", "generator"]


RAW = TableSpec(
    "raw_readings",
    f"feed_id BIGINT, {RAW_FIELDS_DDL}",
    RAW_KEY,
    day=lambda: strict_date("period"),
    optional=f"pull_no INT, page_offset BIGINT, attempt INT, row_seq BIGINT, {CHANGE_COLUMNS}",
    file_order=lambda: ["feed_id", *storage_order()],
    keeps_extra_columns=True,
    group=("feed_id", "period", "facility"),
)
PROGRESS = TableSpec(
    "progress",
    "feed_id BIGINT, full_extract_completed BOOLEAN, next_offset BIGINT, last_successful_period STRING, "
    "unread_since STRING, last_run_at TIMESTAMP",
    ("feed_id",),
)
FACILITIES = TableSpec(
    "facilities", f"feed_id BIGINT, {FACILITY_SCHEMA}", ("feed_id", "facility_id")
)
GENERATORS = TableSpec(
    "generators",
    f"feed_id BIGINT, {GENERATOR_SCHEMA}",
    ("feed_id", "generator_id"),
    file_order=lambda: ["feed_id", "facility_id", "generator_code"],
)
OUTAGES = TableSpec(
    "outages",
    f"feed_id BIGINT, {OUTAGE_SCHEMA}",
    ("feed_id", *READING_KEY),
    day=reading_date,
    optional=f"{RAW_DIGEST} BIGINT",
)
ARCHIVE = TableSpec(
    "outage_archive",
    OUTAGE_SCHEMA,
    READING_KEY,
    day=reading_date,
    optional=CHANGE_COLUMNS,
)


class Warehouse:
    """The tables under ``root``. Each is created on first write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.partitioning = self._stored_partitioning()

        self.raw = self.table(RAW)
        self.progress = self.table(PROGRESS)
        self.facilities = self.table(FACILITIES)
        self.generators = self.table(GENERATORS)
        self.outages = self.table(OUTAGES)
        self.archive = self.table(ARCHIVE)

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, partitioning: Partitioning
    ) -> "Warehouse":
        """Create a warehouse with custom partitioning, which is saved and used by all later runs."""
        if any(files.glob_paths(spark, root, "*")):
            raise WattledgerError(
                f"{root} is not empty, and stored tables cannot change their partitioning"
            )
        files.write_new_file(
            spark,
            f"{root}/{PARTITIONING_FILE}",
            json.dumps(asdict(partitioning)).encode(),
        )
        return cls(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the shared scratch directory, for dry runs that must not modify their inputs."""
        return cls(spark, files.scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, self.root, spec, self.partitioning)

    def journal(self, spec: TableSpec) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.root, spec, self.partitioning)

    def log(self, name: str) -> RunLog:
        return RunLog(self.spark, f"{self.root}/logs/{name}")

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def model(self, feed_id: int | None = None) -> Model:
        """Return the current model for one feed, or for all feeds with a ``feed_id`` column."""
        tables = (self.facilities, self.generators, self.outages)
        missing_tables = [table.layout.name for table in tables if not table.exists()]
        if missing_tables:
            raise ModelNotBuiltError(
                f"The model has not been built: {self.root} lacks {', '.join(missing_tables)}"
            )
        if feed_id is None:
            return Model(
                self.facilities.read(),
                self.generators.read(),
                self.outages.scan(),
                scope=("feed_id",),
            )
        feed_filter = (F.col(SHARD) == self.partitioning.shard_of(F.lit(feed_id))) & (
            F.col("feed_id") == feed_id
        )
        return Model(
            *(
                table.scan().filter(feed_filter).drop("feed_id", SHARD)
                for table in tables
            )
        )

    def _stored_partitioning(self) -> Partitioning:
        """Load the partitioning saved at creation, or infer it from the directory layout if none was saved."""
        config_path = f"{self.root}/{PARTITIONING_FILE}"
        if files.exists(self.spark, config_path):
            return Partitioning(**json.loads(files.read_text(self.spark, config_path)))
        monthly_paths = files.glob_paths(
            self.spark, self.root, f"*/{MONTH}=*/{{{SHARD}=*,run_id=*,*.parquet}}"
        )
        return Partitioning(by_day=not monthly_paths)


def filter_by_feeds(df: DataFrame, feeds_df: DataFrame) -> DataFrame:
    """Return the rows whose ``feed_id`` appears in ``feeds_df``."""
    return lookup_join(
        df, select_with_size_bound(feeds_df, "feed_id"), ["feed_id"], ["*"], "left_semi"
    )


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
