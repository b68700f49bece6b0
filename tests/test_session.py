from shelfspark.session import checkpoint_root, work_folder


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a = work_folder(spark, "job", "/data/a")
    assert a.startswith(root) and a != work_folder(spark, "job", "/data/b")
    assert a == work_folder(spark, "job", "/data/a")
