"""Work folders come from the session's checkpoint setting."""

from inboxsweep.session import checkpoint_root, spread_for_python, work_dir


def test_work_goes_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir")
    a, b = work_dir(spark, "ledger"), work_dir(spark, "ledger")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_python_input_spread_only_when_needed(spark):
    few = spark.range(0, 100, numPartitions=1)
    assert spread_for_python(few).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism + 1)
    assert spread_for_python(many) is many
