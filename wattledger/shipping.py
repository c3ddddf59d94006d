"""Distribute this library to executors so Python workers can import it even if it is not installed there."""

import io
import zipfile
from functools import lru_cache
from pathlib import Path
from threading import Lock

from pyspark import SparkContext
from pyspark.sql import SparkSession

from wattledger import files

_shipping_lock = Lock()


def ship_library(context: SparkContext) -> None:
    """Ship the library to executors, once per application. Call before any plan that runs its Python code there."""
    with _shipping_lock:
        _ship_once(context)


@lru_cache(maxsize=8)
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive passed to spark-submit, which already distributes it.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    spark = SparkSession.active()
    path = f"{files.application_temp_path(spark, 'library')}.zip"
    files.write_new_file(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)
