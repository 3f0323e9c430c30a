"""Tests for checkpoint directories, temporary paths and DataFrame materialisation."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from embergrid.scaling.workspace import (
    materialise_with_metrics,
    new_temp_path,
    shared_folder,
)


def make_fake_session(
    master: str, configured_dir: str | None = None, current_dir: str | None = None
):
    checkpoint_dirs = [current_dir]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda path: checkpoint_dirs.append(
            f"{path}/app-{len(checkpoint_dirs)}"
        ),
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


@pytest.mark.parametrize("in_use", [None, "file:/elsewhere/app-0"])
def test_shared_folder_uses_configured_checkpoint_dir(in_use):
    spark = make_fake_session("yarn", "hdfs:///work", in_use)
    assert shared_folder(spark) == shared_folder(spark) == "hdfs:///work/app-1"


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert "embergrid-" in shared_folder(make_fake_session("local[2]"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn"))


def test_new_temp_path_returns_unique_paths(spark):
    assert new_temp_path(spark, "a") != new_temp_path(spark, "a")


@pytest.mark.parametrize("size, top", [(5, 4), (0, None)])
def test_materialise_truncates_lineage_and_collects_metrics(spark, size, top):
    df, metrics = materialise_with_metrics(
        spark.range(size).distinct(), rows=F.count("*"), top=F.max("id")
    )
    assert metrics == {"rows": size, "top": top} and df.count() == size
    assert b"ReliableCheckpointRDD" in df.rdd.toDebugString()
