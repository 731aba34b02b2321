from __future__ import annotations

from spokehouse.sources.files import estimate_size_bytes
from spokehouse.sources.tables import overwrite_table


def test_default_codec_compresses_ids_better_than_snappy_and_can_be_overridden(
    spark, tmp_path
):
    def write_ids(session, name):
        ids_df = session.range(0, 50_000, 1, 1).selectExpr(
            "hex(xxhash64(id)) AS ride_id"
        )
        return overwrite_table(ids_df, str(tmp_path / name))

    snappy_session = spark.newSession()
    snappy_session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    default_df = write_ids(spark, "usual")
    snappy_df = write_ids(snappy_session, "chosen")
    assert all(file.endswith(".snappy.parquet") for file in snappy_df.inputFiles())
    assert estimate_size_bytes(default_df) < 0.7 * estimate_size_bytes(snappy_df)
