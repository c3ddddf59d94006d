"""Jobs that write the model: a strict rebuild, a rebuild that quarantines bad rows, and an archive upsert."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.errors import MissingTableError
from wattledger.files import scratch_scope
from wattledger.functions.casts import strict_date
from wattledger.model import gates, summaries
from wattledger.model.normalize import (
    is_usable,
    normalize,
    raw_key_tiebreakers,
    with_identity_columns,
)
from wattledger.model.tables import Model
from wattledger.operators.joins import lookup_join
from wattledger.operators.merge import keep_last
from wattledger.operators.ranking import keep_first
from wattledger.operators.sizes import select_with_size_bound
from wattledger.operators.staging import run_concurrently, stage
from wattledger.reporting import logger, log_problem_counts
from wattledger.schemas import (
    FACILITY_COLUMNS,
    GENERATOR_COLUMNS,
    OUTAGE_COLUMNS,
    RAW_COLUMNS,
    READING_KEY,
)
from wattledger.sources.store import Partitions
from wattledger.sources.warehouse import Warehouse, new_run_id, filter_by_feeds

GATE_LOG = "gate_verdicts"
QUARANTINE_LOG = "quarantined_rows"
MERGE_LOG = "archive_merges"


def deduplicate_readings(normalized_df: DataFrame) -> DataFrame:
    """Keep one reading per feed, date and unit. Raw keys that normalize to the same value count as duplicates."""
    return keep_first(normalized_df, ["feed_id", *READING_KEY], raw_key_tiebreakers())


def build_model(
    warehouse: Warehouse,
    raw_df: DataFrame | None = None,
    run_id: str | None = None,
    only_changes: bool = False,
) -> DataFrame:
    """Rebuild the model for each feed in ``raw_df`` that passes the quality gates; log and return all verdicts.

    ``raw_df`` defaults to the warehouse's full raw table. All gates run before anything is written, and a feed that
    fails one keeps its existing model. With ``only_changes`` the result is the same, but the build is incremental:
    readings are written only for the days whose raw rows have changed.
    """
    raw_df = _read_stored_raw(warehouse) if raw_df is None else raw_df
    with scratch_scope(warehouse.spark):
        if only_changes:
            return _build_incremental(
                warehouse,
                stage(summaries.summarise_raw(raw_df), "summary"),
                lambda _: raw_df,
                run_id,
            )

        def prepare_full_write(feeds: DataFrame) -> Callable[[], None]:
            readings = deduplicate_readings(normalize(filter_by_feeds(raw_df, feeds)))
            return partial(warehouse.outages.replace_groups, feeds, readings)

        return _validate_and_write_model(
            warehouse,
            gates.build_unit_catalog(normalize(raw_df)),
            prepare_full_write,
            run_id,
        )


def update_model(
    warehouse: Warehouse, feeds: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Incrementally rebuild the model for ``feeds``, reading only the stored raw table's summary and changed days."""
    with scratch_scope(warehouse.spark):
        summary = filter_by_feeds(summaries.raw_summary(warehouse), feeds)
        return _build_incremental(warehouse, summary, warehouse.raw.read, run_id)


def preview_build(raw_df: DataFrame) -> DataFrame:
    """Dry-run ``build_model``: return its verdicts and the row counts of the tables it would write."""
    verdicts = stage(
        gates.evaluate_gates(gates.build_unit_catalog(normalize(raw_df))), "verdicts"
    )
    passed_df = filter_by_feeds(raw_df, _get_passed_feeds(verdicts))
    reading_keys = (
        with_identity_columns(passed_df)
        .select("feed_id", strict_date("period"), "generator_id")
        .distinct()
    )
    return with_reading_counts(verdicts, reading_keys.withColumn("readings", F.lit(1)))


def with_reading_counts(verdicts: DataFrame, partial_counts: DataFrame) -> DataFrame:
    """Add ``outages_rows``, the per-feed sum of ``readings`` in ``partial_counts``, for the feeds that passed."""
    counts = partial_counts.groupBy("feed_id").agg(
        F.sum("readings").alias("outages_rows")
    )
    joined_df = verdicts.join(counts, "feed_id", "left")
    return joined_df.withColumn(
        "outages_rows", F.when(F.col("verdict") == gates.PASSED, F.col("outages_rows"))
    )


def build_model_with_quarantine(
    warehouse: Warehouse, raw_df: DataFrame | None = None, run_id: str | None = None
) -> DataFrame:
    """Rebuild every feed's model from its valid rows; log and return the quarantined rows with their ``reason``.

    Rows are quarantined if they cannot be parsed or their unit id is ambiguous. A renamed facility takes the name
    from its latest date.
    """
    raw_df = _read_stored_raw(warehouse) if raw_df is None else raw_df
    with scratch_scope(warehouse.spark):
        feeds, model, quarantined_df = _build_with_quarantine(raw_df)
        quarantined_df = warehouse.log(QUARANTINE_LOG).write(
            run_id or new_run_id(), quarantined_df
        )
        _write_dimensions(warehouse, feeds, model.facilities, model.generators)
        warehouse.outages.replace_groups(feeds, model.outages)
    return quarantined_df


def merge_into_archive(
    warehouse: Warehouse, raw_df: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Upsert raw rows into the readings archive, rewriting only the affected partitions; log and return row counts.

    The archive is not keyed by feed, so if several feeds report the same reading the highest feed id wins. Unusable
    rows are skipped and counted per feed. Pass ``run_id`` to ``change_type_for_run`` to get a reading's change type.
    """
    normalized_df = normalize(raw_df)
    run_id = run_id or new_run_id()
    with scratch_scope(warehouse.spark):
        batch = keep_first(
            normalized_df.filter(is_usable()),
            READING_KEY,
            [F.desc("feed_id"), *raw_key_tiebreakers()],
        )
        warehouse.archive.upsert(
            stage(batch.select(*OUTAGE_COLUMNS), "archive-batch"), run_id=run_id
        )

    counts = normalized_df.groupBy("feed_id").agg(
        F.count("*").alias("raw_rows"), F.count_if(~is_usable()).alias("skipped_rows")
    )
    counts = warehouse.log(MERGE_LOG).write(run_id, counts)
    if skipped_count := counts.agg(F.sum("skipped_rows")).first()[0]:
        logger.warning("Raw rows skipped by the archive merge: %d", skipped_count)
    return counts


def _write_dimensions(
    warehouse: Warehouse, feeds: DataFrame, facilities: DataFrame, generators: DataFrame
) -> None:
    """Overwrite the feeds' facilities and units. These are written before the readings to avoid orphaned readings."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.facilities.replace_groups(feeds, facilities),
        lambda: warehouse.generators.replace_groups(feeds, generators),
    )


def _validate_and_write_model(
    warehouse: Warehouse,
    catalog: DataFrame,
    prepare_write: Callable[[DataFrame], Callable[[], None]],
    run_id: str | None,
) -> DataFrame:
    """Run the quality gates, write the model and return the verdicts.

    ``prepare_write`` takes the feeds that passed and returns a callable that writes their readings.
    """
    catalog = stage(catalog, "catalog")
    verdicts = warehouse.log(GATE_LOG).write(
        run_id or new_run_id(), gates.evaluate_gates(catalog)
    )
    passed_feeds = _get_passed_feeds(verdicts)
    units = filter_by_feeds(catalog, passed_feeds)
    write_readings, *_ = run_concurrently(
        warehouse.spark,
        lambda: prepare_write(passed_feeds),
        lambda: _write_dimensions(
            warehouse, passed_feeds, gates.distinct_facilities(units), units
        ),
        lambda: log_problem_counts(
            verdicts.filter(F.col("verdict") != gates.PASSED),
            "verdict",
            "Feeds that failed a gate",
        ),
    )
    write_readings()
    return verdicts


def _build_incremental(
    warehouse: Warehouse,
    summary: DataFrame,
    read_raw: Callable[[Partitions], DataFrame],
    run_id: str | None,
) -> DataFrame:
    """Build the model, rewriting readings only for the days that changed.

    ``read_raw`` takes partitions of the readings table and must return at least the raw rows in them. The raw and
    readings tables share the same partitioning.
    """

    def prepare_incremental_write(feeds: DataFrame) -> Callable[[], None]:
        summary_dfs = (
            summaries.extract_periods(summary),
            summaries.reading_summary(warehouse),
        )
        changes = summaries.changed_days(
            *(filter_by_feeds(df, feeds) for df in summary_dfs)
        )
        partitions = warehouse.outages.partitions_of(changes)
        days = select_with_size_bound(changes, *summaries.FEED_DAY)
        raw_df = filter_by_feeds(read_raw(partitions).select(*RAW_COLUMNS), feeds)
        changed_df = lookup_join(
            normalize(raw_df), changes, days.columns, ["generator_id"]
        )
        return partial(
            warehouse.outages.replace_groups,
            days,
            deduplicate_readings(changed_df),
            partitions=partitions,
        )

    return _validate_and_write_model(
        warehouse,
        summaries.extract_unit_catalog(summary),
        prepare_incremental_write,
        run_id,
    )


def _build_with_quarantine(raw_df: DataFrame) -> tuple[DataFrame, Model, DataFrame]:
    """Return the feeds in ``raw_df``, the model built from valid rows, and the quarantined rows with a ``reason``."""
    unit_key = ["feed_id", "generator_id"]
    normalized_df = normalize(raw_df).withColumn("usable", is_usable())
    catalog = normalized_df.groupBy(
        "feed_id", "usable", *GENERATOR_COLUMNS, "facility_name"
    ).agg(F.count("*").alias("raw_rows"), F.max("period_date").alias("last_date"))
    catalog = stage(catalog, "catalog")
    conflicts = gates.generator_conflicts(catalog.filter("usable"))
    ambiguous_ids = stage(
        conflicts.select(*unit_key, F.lit(True).alias("ambiguous")).distinct(),
        "ambiguous",
    )

    reason = F.when(~F.col("usable"), "bad_value").when(
        F.col("ambiguous"), "generator_conflict"
    )
    normalized_df = lookup_join(
        normalized_df, ambiguous_ids, unit_key, ["period"], "left"
    ).withColumn("reason", reason)
    units = lookup_join(
        catalog.filter("usable"),
        ambiguous_ids,
        unit_key,
        ["facility_name"],
        "left_anti",
    )
    facility_names = units.select("feed_id", *FACILITY_COLUMNS, "last_date")
    model = Model(
        facilities=keep_last(
            facility_names, ["feed_id", "facility_id"], ["last_date", "facility_name"]
        ),
        generators=gates.distinct_generators(units),
        outages=deduplicate_readings(normalized_df.filter("reason IS NULL")),
    )
    quarantined_df = normalized_df.filter("reason IS NOT NULL").select(
        *raw_df.columns, "reason"
    )
    return catalog.select("feed_id").distinct(), model, quarantined_df


def _get_passed_feeds(verdicts: DataFrame) -> DataFrame:
    return select_with_size_bound(
        verdicts, "feed_id", where=F.col("verdict") == gates.PASSED
    )


def _read_stored_raw(warehouse: Warehouse) -> DataFrame:
    if not warehouse.raw.exists():
        raise MissingTableError(
            f"There is no raw table at {warehouse.raw.path}; run a load first"
        )
    warehouse.raw.recover()
    return warehouse.raw.read()
