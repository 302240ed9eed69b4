"""Tests for scratch directories, temporary settings and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from loanloom.errors import LoanloomError
from loanloom.runtime.concurrency import map_concurrently
from loanloom.runtime.filesystem import StoragePath
from loanloom.runtime.scratch import (
    SHARED_DIR_CONFIG_KEY,
    checkpoint_df,
    create_scratch_dir,
    get_shared_dir,
)
from loanloom.runtime.session import temporary_settings
from tests.support import assert_rows


def make_fake_cluster_session(
    conf: dict[str, str], checkpoint_dirs: list[str]
) -> SimpleNamespace:
    """Return a fake YARN session that records paths passed to `setCheckpointDir` in `checkpoint_dirs`."""
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_shared_dir():
    checkpoint_dirs = []
    session = make_fake_cluster_session(
        {SHARED_DIR_CONFIG_KEY: "hdfs:///shared"}, checkpoint_dirs
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(LoanloomError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(make_fake_cluster_session({}, []))


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = create_scratch_dir(spark, "test")
    second_dir = create_scratch_dir(spark, "test")
    assert first_dir != second_dir
    assert second_dir.startswith(get_shared_dir(spark))


def test_existing_dir_is_never_marked_for_deletion(spark, tmp_path: Path):
    with pytest.raises(FileExistsError):
        StoragePath(spark, str(tmp_path)).create_temporary_folder()


def test_checkpoint_df_uses_reliable_checkpointing(spark):
    df = checkpoint_df(spark.range(3))
    assert "ReliableCheckpointRDD" in df._jdf.queryExecution().toRdd().toDebugString()
    assert_rows(df, [(0,), (1,), (2,)])


def test_temporary_settings_are_reverted_on_exit(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with temporary_settings(spark, settings):
        assert [spark.conf.get(name) for name in settings] == ["3", "5"]
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [30, 1, 2]) == [
        30,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
