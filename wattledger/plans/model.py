"""Queries that cast and validate raw rows and build the dimensional model."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.model import build, gates, integrity, spellings
from wattledger.model import normalize as cleaning
from wattledger.operators.merge import change_type_for_run
from wattledger.schemas import GENERATOR_VIEW_COLUMNS, OUTAGE_COLUMNS, RAW_KEY
from wattledger.sources.dataset import read_landed, read_model, read_outages, read_raw
from wattledger.sources.warehouse import Warehouse, new_run_id


def normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's key with its trimmed and strictly cast model columns."""
    return cleaning.normalize(read_raw(spark, data_dir)).select(
        *RAW_KEY, *GENERATOR_VIEW_COLUMNS
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw ids and names in each feed's landed rows, with their trimmed values."""
    return spellings.profile_text_values(read_landed(spark, data_dir))


def strict_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw measure strings in each feed's landed rows, with their parsed numbers."""
    return spellings.profile_numeric_values(read_landed(spark, data_dir))


def strict_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw period strings in each feed's landed rows, with their parsed dates."""
    return spellings.profile_date_values(read_landed(spark, data_dir))


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct facility and generator code pairs in each feed's landed rows, with their composite keys."""
    return spellings.profile_unit_keys(read_landed(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed values that are missing or fail to cast, per feed and model column."""
    return gates.null_profile(cleaning.normalize(read_landed(spark, data_dir)))


def facility_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility ids with more than one name. These block their feed's model build."""
    return gates.facility_conflicts(
        gates.build_unit_catalog(_read_raw_with_identity(spark, data_dir))
    )


def generator_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility and generator code pairs whose generator ids collide. These block their feed's model build."""
    return gates.generator_conflicts(
        gates.build_unit_catalog(_read_raw_with_identity(spark, data_dir))
    )


def facilities_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct facilities in each feed's raw rows, before quality gates."""
    return gates.distinct_facilities(_read_raw_with_identity(spark, data_dir))


def generators_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct generators in each feed's raw rows with their global ids, before quality gates."""
    return gates.distinct_generators(_read_raw_with_identity(spark, data_dir))


def outages_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate usable raw rows to one reading per feed, date and generator, before quality gates."""
    return build.deduplicate_readings(
        cleaning.filter_usable_rows(read_raw(spark, data_dir))
    ).select("feed_id", *OUTAGE_COLUMNS)


def transform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed's model can be built, with row counts for its raw and model tables."""
    return build.preview_build(read_raw(spark, data_dir))


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model for feeds that pass all quality gates and return its generator view."""
    warehouse = Warehouse.scratch(spark)
    build.build_model(warehouse, read_raw(spark, data_dir))
    return warehouse.model().generator_view()


def build_model_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad rows, build the model for all feeds, and return its generator view."""
    warehouse = Warehouse.scratch(spark)
    build.build_model_with_quarantine(warehouse, read_raw(spark, data_dir))
    return warehouse.model().generator_view()


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified raw rows that the model build quarantines, with reasons, for follow-up with the source."""
    return build.build_model_with_quarantine(
        Warehouse.scratch(spark), read_raw(spark, data_dir)
    )


def model_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model for feeds that pass all quality gates and return row counts per feed and table."""
    warehouse = Warehouse.scratch(spark)
    build.build_model(warehouse, read_raw(spark, data_dir))
    return integrity.count_table_rows(warehouse.model())


def model_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored model table. Raises ``ModelNotBuiltError`` if a table is missing."""
    return integrity.count_table_rows(read_model(spark, data_dir))


def outages_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw rows into the readings archive and return it with each reading's change type."""
    warehouse = Warehouse.scratch(spark)
    run_id = new_run_id()
    warehouse.archive.overwrite(read_outages(spark, data_dir))
    build.merge_into_archive(warehouse, read_raw(spark, data_dir), run_id)
    return warehouse.archive.read().select(
        *OUTAGE_COLUMNS, change_type_for_run(run_id).alias("origin")
    )


def model_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's orphaned and unreferenced ids, with counts of the readings the views drop as a result."""
    return integrity.find_integrity_violations(read_model(spark, data_dir))


def _read_raw_with_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_identity_columns(read_raw(spark, data_dir))
