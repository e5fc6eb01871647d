"""The command-line runner."""

import os

from skytrail.__main__ import main


def test_run_writes_parquet(spark, data_root, scratch, capsys):
    out = os.path.join(scratch, "rates")
    assert main(["run", "monthly_cancellations", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["list"]) == 0 and "median_distance" in capsys.readouterr().out
    assert main(["run", "no_such_job", "x"]) == 2
