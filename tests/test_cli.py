"""The command-line entry point."""

from __future__ import annotations

import os

from cartoflux.__main__ import main


def test_run_writes_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "ranks")
    assert main(["readings_sign_label", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/readings.parquet").count()
