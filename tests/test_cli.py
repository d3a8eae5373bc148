"""The command-line runner."""

import os

from wideload.__main__ import main
from wideload.jobs import JOBS
from wideload.session import scratch_path


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "classify_messages:" in out and len(out.splitlines()) == len(JOBS)


def test_run_writes_the_result(spark, data_root):
    out = scratch_path(spark, "cli")
    assert main(["run", "table_row_count", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).first().row_count == 41
