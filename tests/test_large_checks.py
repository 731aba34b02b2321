from __future__ import annotations

from spokehouse.quality.checks import UNIQUE, Check, quality_report
from spokehouse.sources.scratch import materialize
from tests.support import setting, collect_stage_metrics, values


def test_unique_check_shuffles_fewer_bytes_on_large_table_path(spark):
    keys_df = materialize(spark.range(50_000).selectExpr("xxhash64(id % 49990) AS key"))

    def measure_shuffle_bytes():
        report_df = quality_report(lambda _: keys_df, [Check("keys", "key", UNIQUE)])
        failure_counts = []
        stages = collect_stage_metrics(
            spark, lambda: failure_counts.extend(values(report_df, "failures"))
        )
        assert failure_counts == [10]
        return sum(stage.shuffleWriteBytes() for stage in stages)

    small_table_bytes = measure_shuffle_bytes()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert measure_shuffle_bytes() < 0.8 * small_table_bytes
