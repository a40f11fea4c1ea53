"""Test Spark session creation and parallel execution of actions."""

import os
import subprocess
import sys
import time
from pathlib import Path

import pytest

from subtide.session import map_in_parallel


def test_spark_submit_conf_overrides_defaults():
    keys = [
        "spark.sql.adaptive.skewJoin.enabled",
        "spark.sql.adaptive.forceOptimizeSkewedJoin",
    ]
    script = f"from subtide.session import build_session; print(*map(build_session().conf.get, {keys}))"
    environment = os.environ | {
        "PYSPARK_SUBMIT_ARGS": f"--conf {keys[0]}=false pyspark-shell"
    }
    stdout = subprocess.check_output(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parent.parent,
        env=environment,
        text=True,
        timeout=120,
    )
    assert stdout.split() == ["false", "true"]


def test_map_in_parallel_waits_for_other_actions_before_raising(spark):
    completed = []

    def action(number):
        time.sleep(0.2 / number)
        completed.append(number)
        return -number

    assert map_in_parallel(spark, action, [1, 4]) == [-1, -4]
    with pytest.raises(ZeroDivisionError):
        map_in_parallel(spark, action, [0, 2])
    assert sorted(completed) == [1, 2, 4]
