"""Where jobs keep state: the session's checkpoint folder."""

from centrum.session import checkpoint_root, scratch_path


def test_checkpoint_root_reads_the_session_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")


def test_scratch_paths_are_fresh_and_below_the_root(spark):
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    root = checkpoint_root(spark)
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
