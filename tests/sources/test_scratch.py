from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from orderlake.sources.scratch import materialize, create_scratch_folder, staging
from tests.comparing import values


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: str(tmp_path))
    df = materialize(spark.range(3), "numbers")
    assert values(df, "id") == [0, 1, 2]
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or str(tmp_path)
    assert get_first_input_file(df).is_relative_to(urlparse(checkpoint_dir).path)


def test_materialize_does_not_change_checkpoint_dir_setting(spark):
    materialize(spark.range(3), "numbers")
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert bool(spark.sparkContext.getCheckpointDir()) == bool(configured_dir)


def test_staging_removes_only_its_own_files(spark):
    unrelated_file = get_first_input_file(materialize(spark.range(3), "numbers"))
    with staging(spark, "numbers") as stage:
        staged_file = get_first_input_file(stage(spark.range(3)))
        assert staged_file.exists()
    assert unrelated_file.exists() and not staged_file.exists()


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "numbers"
        )
