"""Jobs compared with their equivalent SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from tests.util import assert_same, bag
from wideload.plans import faults, messages, serving, warehouse

CASES = [
    (faults.fault_events_dedup, faults.FAULT_EVENTS_DEDUP_SQL),
    (faults.fault_events_daily_summary, faults.FAULT_EVENTS_DAILY_SUMMARY_SQL),
    (faults.fault_code_counts, faults.FAULT_CODE_COUNTS_SQL),
    (faults.fault_partition_inventory, faults.FAULT_PARTITION_INVENTORY_SQL),
    (faults.read_day_partition, faults.READ_DAY_PARTITION_SQL),
    (faults.read_day_region_partition, faults.READ_DAY_REGION_PARTITION_SQL),
    (faults.read_partition_specs, faults.READ_PARTITION_SPECS_SQL),
    (warehouse.table_row_count, warehouse.TABLE_ROW_COUNT_SQL),
    (warehouse.table_row_text, warehouse.TABLE_ROW_TEXT_SQL),
    (warehouse.result_id_conflicts, warehouse.RESULT_ID_CONFLICTS_SQL),
    (warehouse.result_rows_quality_profile, warehouse.RESULT_ROWS_QUALITY_PROFILE_SQL),
    (serving.serving_latest_versions, serving.SERVING_LATEST_VERSIONS_SQL),
    (messages.redelivery_audit, messages.REDELIVERY_AUDIT_SQL),
    (messages.payload_size_profile, messages.PAYLOAD_SIZE_PROFILE_SQL),
]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("report_messages", "serving_cells", "fault_events", "result_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_root, scale, job, sql):
    base = os.path.join(data_root, scale)
    expected = bag(duck(base).execute(sql).fetchall())
    assert_same(job(spark, base).collect(), expected)
