"""Session helpers and the broadcast size check."""

from poststream.operators.common import bounded_broadcast
from poststream.session import checkpoint_root, fresh_dir


def test_fresh_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_bounded_broadcast_respects_the_bound(spark, capsys):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    spark.range(1000).withColumnRenamed("id", "k").join(bounded_broadcast(small, max_rows=100), "k").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    over = bounded_broadcast(big, max_rows=100)
    assert over is big
