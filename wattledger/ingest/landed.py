"""Batch jobs that load landed rows, which an upstream process has already extracted from their response pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattledger.ingest.validation import valid_rows
from wattledger.operators.merge import get_latest_rows_after_shuffle
from wattledger.schemas import PULL_ORDER, RAW_KEY, validate_extra_fields
from wattledger.sources.warehouse import Warehouse, new_run_id


def get_latest_valid_rows(landed: DataFrame) -> DataFrame:
    """Return the latest valid row per raw key, by pull order. An invalid revision never supersedes a valid row."""
    return get_latest_rows_after_shuffle(
        valid_rows(landed.drop("landed_at")), RAW_KEY, PULL_ORDER
    )


def rebuild_raw(warehouse: Warehouse, landed: DataFrame) -> bool:
    """Overwrite the raw table with the valid landed rows, including extra fields.

    If there are no valid rows, leave the table unchanged and return False.
    """
    valid_df = valid_rows(landed.drop("landed_at"))
    if valid_df.isEmpty():
        return False
    warehouse.raw.overwrite(valid_df, PULL_ORDER)
    return True


def merge_landed(
    warehouse: Warehouse, landed: DataFrame, extra_fields: Sequence[str] = ()
) -> str:
    """Upsert the valid landed rows into the raw table, creating it if needed.

    Missing ``extra_fields`` are added to the table schema; other unknown columns are dropped. Returns the
    run ID, which can be passed to ``change_type_for_run`` to get each key's change type.
    """
    run_id = new_run_id()
    warehouse.raw.widen(validate_extra_fields(extra_fields))
    warehouse.raw.upsert(valid_rows(landed), PULL_ORDER, run_id=run_id)
    return run_id
