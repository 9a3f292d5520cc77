"""Utilities for Spark sessions, working directories on shared storage, and concurrent Spark actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
Save = Callable[[DataFrame], DataFrame]

_MAX_CONCURRENT_ACTIONS = 8
_SPLIT_SKEWED_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression dominates the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    _SPLIT_SKEWED_JOINS: "true",
    # Streaming state retains every ID seen, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, unless overridden by ``settings`` or the cluster config.

    Leave ``master`` unset under ``spark-submit``.
    """
    builder = SparkSession.builder.appName("trastienda").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name in RECOMMENDED_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(name, RECOMMENDED_SETTINGS[name])
    return spark


def split_skewed_joins(spark: SparkSession) -> None:
    """Force AQE skew join optimisation, even at the cost of an extra shuffle, unless the option is already set."""
    if spark.conf.get(_SPLIT_SKEWED_JOINS, None) is None:
        spark.conf.set(_SPLIT_SKEWED_JOINS, "true")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trastienda-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/trastienda/{prefix}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage that Spark can read."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def matching_names(spark: SparkSession, glob: str) -> list[str]:
    """Return the basename of every path matching ``glob``. Names must not contain commas or braces."""
    file_system, pattern = hadoop_path(spark, glob)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(pattern)
    )
    # Fetch all paths as one string to avoid a Py4J call per path; a streaming table may have thousands.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return re.findall(r"/([^/,]+)(?:,(?=[\w+.-]+:/)|}$)", listing)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer input files than that.

    Use before expensive per-row work. Large tables already have many files and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


def repartition_by_keys(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions before a high-cardinality aggregation.

    Spark sizes partitions by compressed size, but such an aggregation needs many times that much memory.
    Returns ``df`` unchanged if the session's shuffles already use at least that many partitions.
    """
    spark = df.sparkSession
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return df.repartition(tasks, *keys) if tasks > min_partitions else df


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and allows column pruning downstream. The
    directory is created here and deleted on application exit; see :class:`IntermediateTables` for earlier cleanup.
    """
    return _write_intermediate(df, new_folder(df.sparkSession, "step"), partition_by)


def _write_intermediate(
    df: DataFrame, folder: str, partition_by: Sequence[str]
) -> DataFrame:
    spark = df.sparkSession
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    file_system, path = hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, which is read from Parquet metadata."""
    materialized = materialize(df)
    return materialized, materialized.count()


class IntermediateTables:
    """Context manager that tracks a job's intermediate tables and deletes them on exit.

    Results needed after the ``with`` block must be written with :func:`materialize` inside it. Only directories
    created by :meth:`save` are ever deleted.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> IntermediateTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        folder = new_folder(df.sparkSession, "step")
        materialized = _write_intermediate(df, folder, partition_by)
        self._folders[materialized] = folder
        return materialized

    def save_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        materialized = self.save(df)
        return materialized, materialized.count()

    def release(self, *tables: DataFrame) -> None:
        """Delete saved tables early, once their downstream tables are written. Untracked DataFrames are ignored."""
        for table in tables:
            if folder := self._folders.pop(table, None):
                file_system, path = hadoop_path(table.sparkSession, folder)
                file_system.cancelDeleteOnExit(path)
                file_system.delete(path, True)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the actions inside the block, and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits callables to a thread pool in the caller's job group. Wait for all on exit."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that small tables do not leave the cluster idle."""
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
        return [future.result() for future in futures]
