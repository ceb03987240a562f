"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's checkpoint directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/tillstar-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to scratch storage and read it back.

    This truncates lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, label), "snappy")


class Workspace:
    """Context manager that stores intermediate tables in a temporary directory, deleted on exit.

    Results needed after the block must be written elsewhere, for example with `materialize`.
    With `release_shuffles`, each table's shuffle files are deleted as soon as it is written. This
    temporarily changes a session setting, so it is unsafe for concurrent jobs in the same session.
    """

    def __init__(self, spark: SparkSession, label: str, release_shuffles: bool = False):
        self._spark = spark
        self._writing = _enable_shuffle_cleanup if release_shuffles else nullcontext
        self._folder = new_scratch_path(spark, label)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to the workspace and read it back."""
        with self._writing(df.sparkSession):
            return _write_and_read_back(
                df, f"{self._folder}/{uuid.uuid4().hex}", "zstd"
            )

    def store_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like `store`, but also return the row count."""
        observation = Observation()
        stored_df = self.store(df.observe(observation, count("*").alias("rows")))
        return stored_df, observation.get["rows"]


def _write_and_read_back(df: DataFrame, path: str, compression: str) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, unless the session configures it explicitly.

    Without it, shuffle files remain until the JVM garbage-collects their query plan.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tillstar-")
