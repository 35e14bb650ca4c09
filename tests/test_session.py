"""Tests for the SparkSession helpers."""

from functools import partial
from threading import Barrier

from halfstar.session import run_concurrently


def test_concurrent_steps_do_not_share_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def run_step(name):
        spark.sparkContext.setLocalProperty("step", name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("step")

    assert run_concurrently(
        spark, partial(run_step, "first"), partial(run_step, "second")
    ) == ["first", "second"]
