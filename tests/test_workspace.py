"""Tests for staging and cleaning up intermediate results."""

from types import SimpleNamespace

import pytest

from docshred.session import settings
from docshred.workspace import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    get_shared_folder,
    staged,
)

ALLOW_CORE_SETTINGS_CONF = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}


def test_staging_uses_shared_folder_and_removes_only_its_own_files(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("someone else's")
    with settings(spark, ALLOW_CORE_SETTINGS_CONF), settings(
        spark, {SHARED_FOLDER_SETTING: str(tmp_path)}
    ):
        with staged(spark.range(5), "numbers") as staged_df:
            assert staged_df.count() == 5
            assert all(str(tmp_path) in file for file in staged_df.inputFiles())
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_settings_are_restored_after_error(spark):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    with pytest.raises(KeyError), settings(spark, {config_key: "77"}):
        raise KeyError
    assert spark.conf.get(config_key) == original_value


def test_run_concurrently_preserves_order_and_raises_first_error(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), range(20)
    ) == list(range(20))
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda number: 1 / (number - 3), range(100))
