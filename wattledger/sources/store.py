"""Table storage: keyed tables updated in place, their summary tables, and append-only tables and logs written per run.

All are plain partitioned Parquet that any engine can read. Each assumes one writer at a time.
"""

import hashlib
import json
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from wattledger import files
from wattledger.errors import MissingTableError
from wattledger.functions.columns import ColumnOrName
from wattledger.operators.census import (
    Census,
    histogram_columns,
    histogram_from_counts,
    compute_histogram,
)
from wattledger.operators.joins import lookup_join
from wattledger.operators.merge import (
    Combine,
    get_latest_rows_after_shuffle,
    merge_rows,
    newest_rows,
    upsert_rows,
)
from wattledger.operators.staging import no_rows, write_and_read
from wattledger.operators.task_sizes import (
    with_scaled_shuffle_partitions,
    read_in_small_splits,
)
from wattledger.schemas import require_columns
from wattledger.sources.partitioning import DAY, SHARD, Partitioning

# A partition is identified by its path within the table, such as "period_month=202501/period_day=31/feed_shard=0".
Partitions = Collection[str]

# The marker file lists the partitions of a pending write, and its name records the commit status.
_UNFINISHED = "unfinished.json"
_FINISHED = "finished.json"

# Most names appear only once in a daily file, so dictionary encoding saves little and compression relies on the codec.
CODEC = "zstd"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and file layout. Writes must include all ``columns`` and may omit ``optional`` ones.

    ``day`` returns a row's partition date. It must be derived from the key, so that a key never changes partition.
    A table without it has no history and is rewritten one shard at a time. For ``density``, see
    ``read_in_small_splits``.

    If ``group`` is set, merges are planned from a row count histogram (``Census``). The group columns are a subset of
    the key that determines the partition. Each group has a few similar rows that compress better when stored together.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    day: Callable[[], Column] | None = None
    optional: str = ""
    file_order: Callable[[], Sequence[Column | str]] | None = None
    keeps_extra_columns: bool = False
    density: int = 1
    group: tuple[str, ...] = ()


class PartitionedTable:
    """A directory of Parquet files under ``root``, partitioned by date and feed shard where its spec has them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        partitioning: Partitioning,
    ) -> None:
        self.spark = spark
        self.root = root
        self.path = f"{root}/{spec.name}"
        self.layout = spec
        self.partitioning = partitioning

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    @cached_property
    def schema(self) -> StructType:
        return self._schema_with(())

    def scan(self) -> DataFrame:
        """Return all rows with their partition columns, or an empty DataFrame if the table does not exist."""
        schema = StructType(
            [
                *self.schema,
                *(StructField(name, IntegerType()) for name in self._partition_columns),
            ]
        )
        return (
            self._scan(schema, self.path)
            if self.exists()
            else no_rows(self.spark, schema)
        )

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the others."""
        paths = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{partition}" for partition in partitions]
        )
        paths = (
            [path for path in paths if files.exists(self.spark, path)]
            if self.exists()
            else []
        )
        if not paths:
            return no_rows(self.spark, self.schema)
        return self._scan(self.schema, *paths, recursiveFileLookup=True)

    def scan_shards_of(self, feeds_df: DataFrame) -> DataFrame:
        """Like ``scan``, but pruned to the shards that contain the given feeds to avoid a full table scan."""
        if self.partitioning.feed_shards == 1:
            return self.scan()
        shards = [
            shard
            for (shard,) in feeds_df.select(self._partition_columns[SHARD])
            .distinct()
            .collect()
        ]
        return self.scan().filter(F.col(SHARD).isin(shards))

    def partitions_of(self, df: DataFrame, census: Census | None = None) -> set[str]:
        """Return the partitions that ``df`` maps to. Runs no Spark job given ``census`` or a single-partition table."""
        if self.layout.day is None and self.partitioning.feed_shards == 1:
            return {f"{SHARD}=0"}
        columns = self._partition_columns.values()
        rows = (
            census.rows
            if census
            else with_scaled_shuffle_partitions(df)
            .select(*columns)
            .distinct()
            .collect()
        )
        return {
            "/".join(
                f"{name}={value}" for name, value in zip(self._partition_columns, row)
            )
            for row in rows
        }

    def stored_files(self) -> dict[str, list[str]]:
        """Return the data file names of each partition. Files are immutable and their names are never reused."""
        files_by_partition = defaultdict(list)
        pattern = "/".join(
            [*(f"{name}=*" for name in self._partition_columns), "*.parquet"]
        )
        for path in sorted(files.glob_paths(self.spark, self.path, pattern)):
            partition, _, name = path.rpartition("/")
            files_by_partition[partition].append(name)
        return dict(files_by_partition)

    @cached_property
    def _partition_columns(self) -> dict[str, Column]:
        dates = (
            self.partitioning.date_columns(self.layout.day()) if self.layout.day else {}
        )
        return dates | (
            {SHARD: self.partitioning.shard_of(F.col("feed_id"))}
            if "feed_id" in self.layout.key
            else {}
        )

    def _scan(
        self, schema: StructType, *paths: str, density: int = 1, **options: bool
    ) -> DataFrame:
        return read_in_small_splits(
            self.spark,
            lambda spark: spark.read.schema(schema).parquet(*paths, **options),
            density * self.layout.density,
        )

    def _schema_with(self, extra_fields: Sequence[StructField]) -> StructType:
        declared_schema = StructType.fromDDL(
            ", ".join(filter(None, [self.layout.columns, self.layout.optional]))
        )
        fields = dict.fromkeys(self._partition_columns)
        for field in (*declared_schema, *extra_fields):
            fields.setdefault(
                field.name.lower(), StructField(field.name, field.dataType)
            )
        return StructType([field for field in fields.values() if field])

    def _conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, filling missing optional columns with nulls."""
        required_columns = StructType.fromDDL(self.layout.columns).names
        return require_columns(
            df, required_columns, f"A write to {self.layout.name}"
        ).to(self.schema)

    def _write(
        self,
        df: DataFrame,
        partition_columns: dict[str, Column],
        gathered: bool = False,
    ) -> None:
        """Write with dynamic partition overwrite. Rebalancing avoids small files and splits skewed partitions."""
        sort_order = (
            self.layout.file_order() if self.layout.file_order else self.layout.key
        )
        output_df = with_scaled_shuffle_partitions(df).withColumns(partition_columns)
        if not gathered:
            output_df = output_df.hint("rebalance", *partition_columns)
        writer = output_df.sortWithinPartitions(
            *partition_columns, *sort_order
        ).write.partitionBy(*partition_columns)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path, compression=CODEC
        )

    def _swap_in(
        self, df: DataFrame, partitions: Partitions, gathered: bool = False
    ) -> None:
        """Overwrite ``partitions``, and any other partition present in ``df``, with the rows of ``df``."""
        files_before = self.stored_files() if partitions else {}
        self._write(df, self._partition_columns, gathered)
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        files_after = self.stored_files() if files_before else {}
        for partition in partitions:
            if partition in files_before and files_before[partition] == files_after.get(
                partition
            ):
                no_rows(self.spark, df.schema).write.mode("overwrite").parquet(
                    f"{self.path}/{partition}"
                )


class KeyedTable(PartitionedTable):
    """A table with one row per key, where each write overwrites only the affected partitions.

    Spark replaces partitions one at a time, so a crash during the commit can leave one missing. New data is therefore
    staged under ``_pending`` until the commit completes, and the next writer replays any interrupted commit.
    Input DataFrames may be evaluated twice and must return the same rows both times.
    """

    @cached_property
    def schema(self) -> StructType:
        if not self.layout.keeps_extra_columns:
            return self._schema_with(())
        stored_schema = self._recorded_schema()[1]
        if stored_schema is None and self.stored_files():
            stored_schema = self.spark.read.parquet(self.path).schema
        return self._schema_with(stored_schema or ())

    def widen(self, column_names: Sequence[str]) -> None:
        """Add missing columns to the schema as strings. No files are rewritten; existing rows read them as null."""
        self.recover()
        self.schema = self._schema_with(
            [*self.schema, *(StructField(name, StringType()) for name in column_names)]
        )
        self._record_schema()

    def recover(self) -> None:
        """Complete an earlier run's interrupted write. Its staging directory is no longer needed but is not deleted."""
        for marker in files.glob_paths(
            self.spark, self._pending_path, f"*/{_UNFINISHED}"
        ):
            staging_dir = f"{self._pending_path}/{marker.partition('/')[0]}"
            df = self._scan(
                self.spark.read.parquet(f"{staging_dir}/rows").schema,
                f"{staging_dir}/rows",
            )
            self.schema = self._schema_with(df.schema)
            self._finish(
                staging_dir,
                df,
                json.loads(files.read_text(self.spark, f"{staging_dir}/{_UNFINISHED}")),
            )

    def overwrite(self, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Overwrite the table with the latest row per key by ``order``. Without it, ``df`` must be unique per key."""
        self.recover()
        self.schema = self._schema_with(
            df.schema if self.layout.keeps_extra_columns else ()
        )
        if order:
            df = get_latest_rows_after_shuffle(
                df, self.layout.key, order, self._partition_columns
            )
        self.overwrite_partitions(df, self.stored_files(), gathered=bool(order))

    def overwrite_partitions(
        self, df: DataFrame, partitions: Partitions = (), gathered: bool = False
    ) -> None:
        """Overwrite ``partitions``, and any other partition present in ``df``, with the rows of ``df``.

        Set ``gathered`` to skip the shuffle when ``df`` is already range-partitioned by the partition columns.
        """
        self.recover()
        if not self.exists():
            self._record_schema()
            self._swap_in(self._conform(df), (), gathered)
            return
        with files.folder_until_success(self.spark, self._pending_path) as staging_dir:
            df = write_and_read(
                with_scaled_shuffle_partitions(self._conform(df)),
                f"{staging_dir}/rows",
                compression=CODEC,
            )
            if gathered and self.layout.group:
                # The scan tasks also sort these rows, and multi-day files hold about twice as many rows per byte.
                df = self._scan(df.schema, f"{staging_dir}/rows", density=2)
            files.write_new_file(
                self.spark,
                f"{staging_dir}/{_UNFINISHED}",
                json.dumps(sorted(partitions)).encode(),
            )
            self._finish(staging_dir, df, partitions, gathered)

    def upsert(
        self,
        batch_df: DataFrame,
        order: Sequence[str] = (),
        partitions: Partitions | None = None,
        run_id: str | None = None,
    ) -> None:
        """Upsert the latest row per key of ``batch_df`` by ``order``; see ``upsert_rows``. Idempotent.

        Passing ``partitions``, which must cover the whole batch, avoids an extra scan of the batch.
        """
        upsert = partial(
            upsert_rows,
            key=self.layout.key,
            order=order,
            run_id=run_id,
            ranges=self._partition_columns,
        )
        self._rewrite(batch_df, upsert, partitions, gathered=True)

    def merge(
        self,
        batch_df: DataFrame,
        combine: Combine,
        partitions: Partitions | None = None,
    ) -> None:
        """Replace the existing rows that match a key in ``batch_df`` with ``combine(matched_df, batch_df)``."""
        self._rewrite(
            batch_df,
            partial(merge_rows, key=self.layout.key, combine=combine),
            partitions,
        )

    def keep_newest(
        self,
        batch_df: DataFrame,
        order: Sequence[ColumnOrName],
        partitions: Partitions | None = None,
        counts: DataFrame | None = None,
    ) -> None:
        """Like ``upsert``, but never replace an existing row with an older one, so batches may arrive out of order.

        Passing ``counts``, the row counts of the whole batch grouped by ``counted_by``, avoids an extra scan of the
        batch. The grouping may replace the partition columns with any columns from which they can be derived.
        """
        keep_latest = partial(
            newest_rows,
            key=self.layout.key,
            order=order,
            ranges=self._partition_columns,
        )
        census = None if counts is None else self._census_from(counts)
        self._rewrite(batch_df, keep_latest, partitions, gathered=True, census=census)

    def counted_by(self) -> dict[str, Column]:
        """Return the grouping columns of the histogram used to plan a merge when the spec sets ``group``."""
        return histogram_columns(self.layout.group, self._partition_columns)

    def replace_groups(
        self,
        groups_df: DataFrame,
        df: DataFrame,
        upsert_order: Sequence[str] = (),
        partitions: Partitions | None = None,
    ) -> None:
        """Delete all existing rows that match ``groups_df`` and insert ``df``, in a single write.

        A group is identified by ``feed_id`` and optionally other columns. The rows of ``df`` must be unique per key and
        belong to the groups, unless ``upsert_order`` is given: they are then upserted in that order and may also update
        other groups. Passing ``partitions`` that cover both the groups and ``df`` avoids a table scan.
        """
        self.recover()
        join_groups = partial(
            lookup_join,
            lookup=groups_df,
            on=groups_df.columns,
            spread_by=self.layout.key,
        )
        if not self.exists():
            partitions = ()
        elif partitions is None:
            matched_df = join_groups(self.scan_shards_of(groups_df), how="left_semi")
            partitions = self.partitions_of(
                matched_df.select(*self.layout.key).union(df.select(*self.layout.key))
            )
        if partitions or not self.exists():
            base_df = self._conform(join_groups(self.read(partitions), how="left_anti"))
            new_df = self._conform(df)
            merged_df = (
                upsert_rows(base_df, new_df, self.layout.key, upsert_order)
                if upsert_order
                else base_df.union(new_df)
            )
            self.overwrite_partitions(merged_df, partitions)

    def _rewrite(
        self,
        batch_df: DataFrame,
        combine: Combine,
        partitions: Partitions | None,
        gathered: bool = False,
        census: Census | None = None,
    ) -> None:
        self.recover()
        if gathered and self.layout.group and partitions is None:
            census = census or self._census_of(batch_df)
        partitions = (
            self.partitions_of(batch_df, census) if partitions is None else partitions
        )
        if partitions:
            existing_df = self.read(partitions)
            if census:
                combine = partial(combine, census=census + self._census_of(existing_df))
            self.overwrite_partitions(
                combine(existing_df, self._conform(batch_df)), (), gathered
            )

    def _census_of(self, df: DataFrame) -> Census:
        return compute_histogram(df, self.layout.group, self._partition_columns)

    def _census_from(self, counts: DataFrame) -> Census:
        if not set(self._partition_columns) <= set(counts.columns):
            with_partitions_df = counts.withColumns(self._partition_columns)
            counts = with_partitions_df.groupBy(*self.counted_by()).agg(
                F.sum("count").alias("count")
            )
        return histogram_from_counts(
            counts, self.layout.group, list(self._partition_columns)
        )

    @property
    def _pending_path(self) -> str:
        return f"{self.root}/_pending/{self.layout.name}"

    def _finish(
        self,
        staging_dir: str,
        df: DataFrame,
        partitions: Partitions,
        gathered: bool = False,
    ) -> None:
        self._record_schema()
        self._swap_in(df, partitions, gathered)
        files.rename(
            self.spark, f"{staging_dir}/{_UNFINISHED}", f"{staging_dir}/{_FINISHED}"
        )

    def _recorded_schema(self) -> tuple[str, StructType | None]:
        """Return the next schema version's path and the latest stored schema. Data files may have fewer columns."""
        schema_dir = f"{self.root}/_columns/{self.layout.name}"
        version = len(files.glob_paths(self.spark, schema_dir, "*.json"))
        schema = (
            StructType.fromJson(
                json.loads(files.read_text(self.spark, f"{schema_dir}/{version}.json"))
            )
            if version
            else None
        )
        return f"{schema_dir}/{version + 1}.json", schema

    def _record_schema(self) -> None:
        if self.layout.keeps_extra_columns:
            path, stored_schema = self._recorded_schema()
            if stored_schema != self.schema:
                files.write_new_file(self.spark, path, self.schema.json().encode())


class SummaryTable(PartitionedTable):
    """An aggregate of a date-partitioned table, materialized per month and shard to avoid rescanning history.

    Each partition has a marker with a hash of its source file names and is recomputed when those files change. It is
    therefore correct regardless of which job wrote the source table and whether that job succeeded.
    """

    def __init__(
        self,
        table: KeyedTable,
        spec: TableSpec,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(
            table.spark,
            f"{table.root}/summaries",
            spec,
            replace(table.partitioning, by_day=False),
        )
        self._table = table
        self._summarise = aggregate

    def current(self) -> DataFrame:
        """Refresh stale partitions and return the summary. Only the source table's single writer may call this."""
        self._table.recover()
        sources = defaultdict(dict)
        for partition, names in self._table.stored_files().items():
            sources[
                "/".join(
                    part for part in partition.split("/") if not part.startswith(DAY)
                )
            ][partition] = names
        markers = {
            f"{target}/_from-{hashlib.sha256(repr(sources[target]).encode()).hexdigest()}": target
            for target in sources
        }
        if missing_markers := markers.keys() - files.glob_paths(
            self.spark, self.path, "*/*/_from-*"
        ):
            stale_partitions = [markers[marker] for marker in missing_markers]
            source_df = self._table.read(
                [
                    partition
                    for target in stale_partitions
                    for partition in sources[target]
                ]
            )
            self._swap_in(self._conform(self._summarise(source_df)), stale_partitions)
            for marker in missing_markers:
                files.write_new_file(self.spark, f"{self.path}/{marker}", b"")
        return self.read(sources)


class AppendOnlyTable(PartitionedTable):
    """A table that each run appends to without reading or rewriting the rows of earlier runs."""

    def append(self, run_id: str, df: DataFrame) -> None:
        """Append one run's rows. Rerunning with the same ``run_id`` overwrites them."""
        self._write(
            self._conform(df), self._partition_columns | {"run_id": F.lit(run_id)}
        )


class RunLog:
    """A log partitioned by ``run_id``. A rerun overwrites its own rows instead of duplicating them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def write(self, run_id: str, df: DataFrame) -> DataFrame:
        """Write one run's rows and return a DataFrame that reads them back."""
        return write_and_read(df, f"{self.path}/run_id={run_id}", mode="overwrite")

    def read(self) -> DataFrame:
        """Read the rows of all runs with their ``run_id``, which sorts a job's runs by start time."""
        if not files.exists(self.spark, self.path):
            raise MissingTableError(f"No run has written to {self.path}")
        return self.spark.read.parquet(self.path)
