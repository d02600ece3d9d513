"""Utilities for materializing intermediate results, estimating table sizes and running Spark jobs concurrently."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillworks.sources import files

T = TypeVar("T")

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"

# Tables below this size are sorted in a single task. Set it to 0 to force distributed plans regardless of data size.
SMALL_TABLE_SETTING = "spark.tillworks.smallTableBytes"
SMALL_TABLE_BYTES = 8 << 20

_checkpoint_dir_lock = threading.Lock()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_paths: ContextVar[list[str]] = ContextVar("folders_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out and get a temporary folder: on a cluster, such a folder would be
    invisible to other machines and lost with its own.
    """
    sc = spark.sparkContext
    if configured_dir := spark.conf.get(CHECKPOINT_CONF_KEY, None):
        return f"{configured_dir.rstrip('/')}/{sc.applicationId}"
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if sc.master.partition("[")[0] not in ("local", "local-cluster"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_CONF_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
        return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def is_small(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df``, based on its source files, is below the small-table threshold."""
    threshold_bytes = int(
        df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES))
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < threshold_bytes
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the checkpoint directory, where it survives executor loss, and read it back.

    Unlike a checkpoint, the table has size statistics for join planning and supports column pruning. It is deleted by
    ``release``, when the enclosing ``scratch_scope`` exits, or when the application ends.
    """
    spark = df.sparkSession
    path = new_checkpoint_path(spark, "table")
    files.create_scratch_folder(spark, path)
    _scoped_paths.get([]).append(path)
    df.write.mode("append").parquet(path)
    table = read_written_table(df, path)
    _materialized_paths[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        files.remove_scratch_folder(table.sparkSession, _materialized_paths.pop(table))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables materialized inside the block and delete them on exit."""
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            files.remove_scratch_folder(spark, path)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete any intermediate tables it materialized."""
    with scratch_scope(spark):
        table = materialize(step())
        _scoped_paths.get().remove(_materialized_paths[table])
    _scoped_paths.get([]).append(_materialized_paths[table])
    return table


def read_written_table(df: DataFrame, path: str) -> DataFrame:
    """Read back the Parquet table written from ``df``, reusing its schema to skip inference from the footers."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_side(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on low-cardinality or skewed keys by materializing it unless it is small.

    Spark estimates an aggregate's size from its input, so it would shuffle the other side of the join even when the
    aggregate has only a few rows. Once materialized, the table is broadcast if its actual size allows. Otherwise, AQE
    splits the skewed partitions, which it can only do when there is no aggregation between the shuffle and the join.
    """
    return aggregated if is_small(aggregated) else materialize(aggregated)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that multiplies the row count.

    AQE sizes tasks by their input bytes and would coalesce these small partitions; an explicit partition count
    prevents that.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def in_parallel(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so their Spark jobs share the cluster, and return the results in order."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
