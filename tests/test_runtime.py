from types import SimpleNamespace

import pytest

from feedlake.runtime import workspace
from feedlake.runtime.parallel import run_in_parallel
from feedlake.runtime.session import temporary_settings
from feedlake.runtime.sizes import (
    BROADCAST_SETTING,
    fits_broadcast,
    repartition_if_small,
)
from tests.support import get_query_plan


def make_fake_session(master="yarn", **settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = workspace.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_only_known_small_inputs_are_broadcast_or_repartitioned(spark):
    small_df = spark.range(1000)
    large_df = spark.range(10**12)
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert "Exchange" in get_query_plan(repartition_if_small(small_df, "id"))
    assert repartition_if_small(large_df, "id") is large_df
    with temporary_settings(spark, {BROADCAST_SETTING: "100"}):
        assert not fits_broadcast(small_df)
    assert spark.conf.get(BROADCAST_SETTING, None) is None


def test_run_in_parallel_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
