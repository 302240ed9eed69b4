"""Versioned job outputs that always preserve the last successful result.

Each run writes to a new numbered directory under the output path and adds a completion marker at
the end. Readers use the latest complete version, so a failed run does not affect them and is
superseded by the next run. Runs never delete earlier output;
``list_superseded_versions`` lists the versions that are safe to delete.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanloom.errors import LoanloomError
from loanloom.runtime.filesystem import StoragePath, write_table

# Directory that holds a table's appended data until it is first rewritten as a numbered version.
INITIAL = "initial"

_COMPLETE_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"v(\d+)")


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    matches = map(_VERSION_PATTERN.fullmatch, StoragePath(spark, path).subfolders())
    return sorted(int(match[1]) for match in matches if match)


def _get_version_path(path: str, version: int) -> str:
    return f"{path}/v{version:06d}"


def find_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest complete version under ``path``, or ``None`` if there is none."""
    version_dirs = (
        _get_version_path(path, version)
        for version in reversed(_list_version_numbers(spark, path))
    )
    return next(
        (
            version_dir
            for version_dir in version_dirs
            if StoragePath(spark, f"{version_dir}/{_COMPLETE_MARKER}").exists()
        ),
        None,
    )


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List the version directories under ``path`` that precede the last two complete versions.

    The previous version is retained for readers that started before the last run finished. Age-based retention
    is unsafe: the current version of a rarely updated table may be the oldest directory in the store.
    """
    version_dirs = [
        _get_version_path(path, version)
        for version in _list_version_numbers(spark, path)
    ]
    complete_indices = [
        i
        for i, version_dir in enumerate(version_dirs)
        if StoragePath(spark, f"{version_dir}/{_COMPLETE_MARKER}").exists()
    ]
    if len(complete_indices) < 2:
        return []
    unversioned_dirs = (
        [f"{path}/{INITIAL}"]
        if StoragePath(spark, f"{path}/{INITIAL}").exists()
        else []
    )
    return unversioned_dirs + version_dirs[: complete_indices[-2]]


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version path and commit it as the current version if the block succeeds."""
    version_dir = _get_version_path(
        path, max(_list_version_numbers(spark, path), default=0) + 1
    )
    yield version_dir
    StoragePath(spark, f"{version_dir}/{_COMPLETE_MARKER}").write_text("")


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return a DataFrame that reads it back."""
    with new_version(df.sparkSession, path) as version_dir:
        return write_table(df, version_dir)


def get_published_path(spark: SparkSession, path: str) -> str:
    """Return the current version's directory, or raise if no run has completed."""
    version_dir = find_current_version(spark, path)
    if version_dir is None:
        raise LoanloomError(f"nothing has been published at {path}")
    return version_dir


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the table that ``publish`` last wrote to ``path``."""
    return spark.read.parquet(get_published_path(spark, path))
