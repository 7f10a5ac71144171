"""The shared folder jobs write to comes from the session."""

from __future__ import annotations

from keytally.session import ensure_checkpoint_dir, fresh_path, path_exists, storage_root


def test_storage_root_is_the_checkpoint_folder(spark):
    # The session's spark.checkpoint.dir wins; without one, the context's
    # checkpoint folder is used.
    ensure_checkpoint_dir(spark)
    expected = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert storage_root(spark) == expected
    assert spark.sparkContext.getCheckpointDir()


def test_fresh_paths_are_new_and_under_the_root(spark):
    a, b = fresh_path(spark, "job"), fresh_path(spark, "job")
    assert a != b
    root = storage_root(spark).rstrip("/")
    assert a.startswith(root + "/job-") and b.startswith(root + "/job-")
    assert not path_exists(spark, a)
    spark.range(3).write.parquet(a)
    assert path_exists(spark, a)
