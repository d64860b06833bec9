from tally.workspace import ensure_checkpoint_dir, fresh_dir, shared_root


def test_fresh_folders_are_new_and_under_the_shared_folder(spark):
    root = shared_root(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/tally/job/") and b.startswith(root + "/tally/job/")


def test_checkpoints_go_to_a_configured_folder(spark):
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir()
    df = spark.range(10).checkpoint()
    assert df.count() == 10
