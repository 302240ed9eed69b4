"""Scratch storage for intermediate results, kept in a shared directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanloom.errors import LoanloomError
from loanloom.runtime.filesystem import StoragePath, write_table

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def _create_temp_dir(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    path = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
    StoragePath(spark, path).create_temporary_folder()
    return path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise LoanloomError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
            )
        shared_dir = _create_temp_dir(spark, tempfile.gettempdir(), "loanloom")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared directory. It is deleted on application exit."""
    return _create_temp_dir(spark, get_shared_dir(spark), prefix)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for reuse without recomputation, preserving its partitioning and ordering."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table, which supports column pruning and has a known size."""
    return write_table(df, f"{create_scratch_dir(df.sparkSession, prefix)}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` on the executors for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
