"""Output folders come from the session's shared checkpoint folder, and concurrent steps
report their failures."""

from __future__ import annotations

import pytest

from tessera.plans.common import in_parallel
from tessera.session import checkpoint_root, run_folder


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first.startswith(f"{root}/tessera-runs/job/") and second.startswith(f"{root}/tessera-runs/job/")
    assert first != second


def test_parallel_steps_keep_order_and_raise_failures(spark):
    assert in_parallel(lambda: spark.range(3).count(), lambda: spark.range(5).count()) == [3, 5]

    def broken():
        raise ValueError("step failed")

    with pytest.raises(ValueError):
        in_parallel(lambda: spark.range(2).count(), broken)
