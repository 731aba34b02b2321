from __future__ import annotations

from spokehouse.sources.tables import ParquetTable
from tests.support import collect_stage_metrics, values


def test_compaction_write_uses_no_execution_memory(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), cursor="day")
    events_df = spark.range(1000).selectExpr(
        "id", "date_from_unix_date(int(id % 7)) AS day"
    )
    for _ in range(2):
        table.append(events_df)
    rows_before = values(table.read())
    write_stages = [
        stage
        for stage in collect_stage_metrics(spark, table.compact)
        if stage.outputRecords()
    ]
    assert [stage.peakExecutionMemory() for stage in write_stages] == [0]
    assert values(table.read()) == rows_before and len(table.read().inputFiles()) == 1
