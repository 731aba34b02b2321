from __future__ import annotations

from spokehouse.inspection import effects
from spokehouse.sources.scratch import materialize
from tests.support import collect_stage_metrics, values


def test_compare_tables_keeps_rows_per_task_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(effects, "ROW_PARTITION_BYTES", 10_000, raising=False)

    def measure_rows_per_task(num_rows):
        left_df = materialize(spark.range(num_rows).selectExpr("xxhash64(id) AS id"))
        right_df = spark.range(1, num_rows + 2).selectExpr("xxhash64(id) AS id")
        diff_df = effects.compare_tables(left_df, right_df)
        assert values(diff_df) == [(num_rows - 1, 1, 2)]
        stages = collect_stage_metrics(spark, diff_df.collect)
        return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)

    base_num_rows = 2000 * max(spark.sparkContext.defaultParallelism, 8)
    assert measure_rows_per_task(4 * base_num_rows) < 1.5 * measure_rows_per_task(
        base_num_rows
    )
