"""Fault injection helpers for tests."""

import threading
from contextlib import contextmanager
from unittest.mock import DEFAULT, patch

from feedlake.runtime import files
from feedlake.streaming import runner


class SimulatedCrash(Exception):
    pass


@contextmanager
def lost_commits():
    """Yield a set of path substrings. Each one added fails the next commit to a matching path.

    The failure occurs after the data files are written but before the commit marker is created.
    """
    original_touch = files.touch
    fail_patterns = set()
    lock = threading.Lock()

    def failing_touch(spark, path):
        with lock:
            matched = {
                pattern
                for pattern in fail_patterns.copy()
                if pattern in path and path.endswith(".done")
            }
            fail_patterns.difference_update(matched)
        if matched:
            raise SimulatedCrash(path)
        original_touch(spark, path)

    with patch.object(files, "touch", failing_touch):
        yield fail_patterns


@contextmanager
def lose_one_commit(table: str = ""):
    with lost_commits() as fail_patterns:
        fail_patterns.add(table)
        yield


@contextmanager
def crash_after_batch():
    """Crash streams started in this context after their first batch is processed, before it commits."""
    original_run_batches = runner.run_batches

    def run_and_fail(source, batch_handler, *args):
        def failing_handler(batch, version):
            batch_handler(batch, version)
            raise SimulatedCrash(version)

        return original_run_batches(source, failing_handler, *args)

    with patch.object(runner, "run_batches", run_and_fail):
        yield


@contextmanager
def lose_executors(spark, times: int = 3):
    """Simulate executor loss: drop shuffle output and caches before each of the next `times` writes."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    remaining_failures = iter(range(times))

    def drop_executor_state(*args):
        if next(remaining_failures, None) is not None:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)
        return DEFAULT

    def inject_failure_before(func_name):
        return patch.object(
            files,
            func_name,
            wraps=getattr(files, func_name),
            side_effect=drop_executor_state,
        )

    with inject_failure_before("touch"), inject_failure_before("new_scratch_folder"):
        yield
    assert next(remaining_failures, None) is None
