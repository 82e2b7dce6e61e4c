"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tapline.session import preferring
from tapline.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Without this, Spark does not coalesce small partitions of cached data, and each becomes a file.
_CACHE_OPTIONS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# Shuffle files are never read again once the result is materialized, so they can be cleaned up.
_MATERIALIZE_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_INTERMEDIATE_FOLDER = f"tapline-intermediate-{uuid4().hex}"
_setup_lock = threading.Lock()
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    In local mode, fall back to a temporary directory if none is configured. On a cluster each node
    would have a different temporary directory, so the setting is required.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = (
            spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tapline-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(Path(temp_dir).as_uri())
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(get_checkpoint_dir(spark), f"tapline-{label}-{uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a temporary Parquet table and read it back.

    This truncates the lineage, freezes non-deterministic values, enables column pruning in later
    passes, and gives Spark accurate size statistics for broadcast decisions. The table is deleted
    when the enclosing `scope` exits, or on application exit if there is no scope.
    """
    return _materialize_to_parquet(rows, _scoped_paths.get())


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables created by `materialize` inside this context when it exits."""
    cleanup_paths: list[str] = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in cleanup_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate tables it created."""
    outer_scope_paths = _scoped_paths.get()
    with scope(spark):
        return _materialize_to_parquet(compute(), outer_scope_paths)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse across actions in this context; lost partitions are recomputed."""
    with preferring(rows.sparkSession, _CACHE_OPTIONS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_parquet(
    rows: DataFrame, cleanup_paths: list[str] | None
) -> DataFrame:
    spark = rows.sparkSession
    intermediate_dir = files.join(get_checkpoint_dir(spark), _INTERMEDIATE_FOLDER)
    with _setup_lock:
        files.make_temporary_folder(spark, intermediate_dir)
    path = files.join(intermediate_dir, uuid4().hex)
    if cleanup_paths is not None:
        cleanup_paths.append(path)
    with preferring(spark, _MATERIALIZE_OPTIONS):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
