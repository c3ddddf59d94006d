"""File utilities for any Hadoop-compatible file system, and temporary directories shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import lru_cache
from types import SimpleNamespace

from pyspark import SparkContext
from pyspark.sql import SparkSession

from wattledger.errors import NoSharedFolderError

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scratch_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, relative to ``directory``."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, f"{directory}/{pattern}")
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    # Fetching one joined string over Py4J is much faster than fetching one object per path.
    hadoop = _get_hadoop_handles(spark.sparkContext)
    paths = hadoop.sequence(hadoop.paths_of(statuses)).mkString("\0").split("\0")
    return ["/".join(path.split("/")[-len(pattern.split("/")) :]) for path in paths]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. The path must not already exist."""
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark.sparkContext, new_path)[1]
    ):
        raise OSError(f"Could not rename {path} to {new_path}")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    scope_dir = _scratch_scope_dir.get()
    return (
        f"{scope_dir}/{prefix}-{uuid.uuid4().hex}"
        if scope_dir
        else application_temp_path(spark, prefix)
    )


def application_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that lasts until the application exits, ignoring any ``scratch_scope``."""
    return f"{_create_application_dir(spark.sparkContext, _get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory and delete it on exit, so long runs do not accumulate temporary files."""
    scope_dir = scratch_path(spark, "scope")
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scratch_scope_dir.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope_dir.reset(token)
        fs.delete(hadoop_path, True)


@contextmanager
def folder_until_success(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named directory that is deleted on success and kept on failure."""
    directory = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, directory)
    fs.mkdirs(hadoop_path)
    yield directory
    fs.delete(hadoop_path, True)


def _get_shared_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise NoSharedFolderError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@lru_cache(maxsize=8)
def _create_application_dir(context: SparkContext, shared_folder: str) -> str:
    """Create a uniquely named directory for this application, deleted when the JVM exits."""
    app_dir = f"{shared_folder}/wattledger-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(context, app_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(context: SparkContext, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_hadoop_handles(context).path(path)
    return (
        hadoop_path.getFileSystem(_get_hadoop_handles(context).configuration),
        hadoop_path,
    )


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> SimpleNamespace:
    """Return the JVM handles used by this module, cached because each lookup costs a Py4J call per name segment."""
    apache = context._jvm.org.apache
    return SimpleNamespace(
        configuration=context._jsc.hadoopConfiguration(),
        path=apache.hadoop.fs.Path,
        paths_of=apache.hadoop.fs.FileUtil.stat2Paths,
        sequence=context._jvm.scala.runtime.ScalaRunTime.genericWrapArray,
    )
