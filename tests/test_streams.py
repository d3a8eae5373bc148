"""Streaming jobs equal their batch form, whatever the batching."""

import os
from wideload.session import scratch_path


def test_cell_table_reads_empty_before_first_batch(spark):
    from wideload.sinks.cells import CellTable

    t = CellTable(spark, scratch_path(spark, "empty-cells"))
    assert t.current().count() == 0
