from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokehouse.operators.incremental import get_high_water_mark
from spokehouse.operators.upsert import upsert
from spokehouse.sources import files, tables
from spokehouse.sources.scratch import literal_table, materialize, scratch_dir
from spokehouse.sources.tables import (
    APPEND,
    ConcurrentWriteError,
    TableNotFoundError,
    ParquetTable,
)
from tests.support import count_scanned_rows, values

JANUARY, FEBRUARY, MARCH = (date(2022, month, 1) for month in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "a table, really"))


def test_missing_table_cannot_be_read(table):
    assert not table.exists()
    with pytest.raises(TableNotFoundError):
        table.read()


def test_append_accumulates_rows_and_replace_overwrites_them(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    table.append(spark.range(0))
    assert values(ParquetTable(spark, table.path).read(), "id") == [10, 10, 11]
    assert values(snapshot_df, "id") == [0, 0, 1]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(1))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "IF(id < 99, id, raise_error('x')) AS id"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df)
    assert values(table.read(), "id") == [0]


def test_commit_conflict_raises_and_staged_rows_stay_hidden(spark, table):
    table.append(spark.range(1))
    staged_batch = table.stage(spark.range(5, 6), APPEND)
    table.append(spark.range(1, 2))
    with pytest.raises(ConcurrentWriteError):
        table.commit(staged_batch)
    assert values(table.read(), "id") == [0, 1]
    assert table.unused_folders() == [table.location(staged_batch)]


def test_labels_persist_after_replace_and_allow_arbitrary_text(spark, table):
    label = "s3://deliveries/2022-01-01 10:00.csv"
    table.append(spark.range(1), label)
    table.replace(spark.range(1))
    assert table.has_label(label)
    assert not table.has_label("another")


def test_upsert_does_not_read_or_rewrite_existing_rows_until_compaction(spark, table):
    def upsert_rows(label, *rows):
        changes_df = literal_table(spark, rows, "key string, n long")
        upsert(table, changes_df, ["key"], {"n": "sum(n)"}, label, compact_every=3)

    upsert_rows("empty")
    assert ParquetTable(spark, table.path).read().columns == ["key", "n"]
    upsert_rows("first", ("a", 1), ("b", 1), ("b", 1), ("c", 1))
    for _ in range(2):
        assert (
            count_scanned_rows(
                spark, lambda: upsert_rows("second", ("b", 2), ("b", 3), ("d", 1))
            )
            == 0
        )
    assert values(table.read_batch(table.batches()[-1])) == [("b", 5), ("d", 1)]
    assert dict(values(ParquetTable(spark, table.path).read())) == {
        "a": 1,
        "b": 7,
        "c": 1,
        "d": 1,
    }
    with pytest.raises(ValueError, match="merged into"):
        table.append(table.read())

    upsert_rows("third", ("a", 1))
    assert dict(values(table.read_batch(*table.batches()))) == {
        "a": 2,
        "b": 7,
        "c": 1,
        "d": 1,
    }
    upsert_rows("fourth", ("a", 1))
    assert values(table.read(), "n") == [1, 1, 3, 7]


def test_commit_lists_only_latest_marker_directory(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MARKERS_PER_FOLDER", 2)
    for i in range(5):
        table.append(spark.range(i, i + 1), f"delivery {i}")
    listed_paths, original_find = set(), files.find
    monkeypatch.setattr(
        files, "find", lambda *args: listed_paths.add(args[1]) or original_find(*args)
    )
    table.append(spark.range(5, 6))
    assert listed_paths == {f"{table.path}/_commits2"}
    reopened = ParquetTable(spark, table.path)
    assert reopened.has_label("delivery 0") and values(reopened.read(), "id") == list(
        range(6)
    )


def test_high_water_mark_covers_batches_written_with_and_without_cursor(spark, table):
    cursor_table = ParquetTable(spark, table.path, cursor="day")
    for writer, day in [
        (cursor_table, FEBRUARY),
        (table, MARCH),
        (cursor_table, JANUARY),
        (cursor_table, None),
    ]:
        writer.append(literal_table(spark, [(day,)], "day date"))
    assert (
        get_high_water_mark(cursor_table, "day").latest
        == get_high_water_mark(table, "day").latest
        == MARCH
    )
    assert values(cursor_table.read_after(JANUARY), "day") == [FEBRUARY, MARCH]


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(scratch_dir(spark, "probe")).parent.parent
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert checkpoint_dir == Path(
        configured_dir or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.name in file for file in materialize(spark.range(3)).inputFiles()
    )
