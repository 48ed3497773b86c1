"""Scratch locations come from the session's shared checkpoint folder."""

from __future__ import annotations

from martkit.session import checkpoint_root, scratch_folder


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
    first, second = scratch_folder(spark, "job"), scratch_folder(spark, "job")
    assert first != second and first.startswith(configured.rstrip("/") + "/job-")
