"""Where jobs keep their files."""

from skytrail.workspace import job_folder, shared_root


def test_jobs_write_under_the_configured_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == root.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = job_folder(spark, "job"), job_folder(spark, "job")
    assert a.startswith(root.rstrip("/") + "/job/") and a != b
    assert job_folder(spark, "job", "fixed") == job_folder(spark, "job", "fixed")


def test_path_exists(spark, scratch):
    from skytrail.workspace import path_exists

    assert path_exists(spark, scratch)
    assert not path_exists(spark, scratch + "/missing")
