"""Streaming jobs for raw payments."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import (
    EPOCH,
    as_utc_timestamp,
    truncate_to_day,
    seconds_between,
)
from spokehouse.models.silver import (
    PAYMENT_COLUMNS,
    PRICE_SOURCE_COLUMNS,
    clean_payments,
    clean_rides,
)
from spokehouse.plans.keyed import merge_payments
from spokehouse.sources import files
from spokehouse.sources.scratch import cached
from spokehouse.sources.tables import APPEND, ParquetTable
from spokehouse.streaming.runner import StreamJob

DEFAULT_SPREAD_FACTOR = 4

PAYMENTS, RIDES = 0, 1
FARE_COLUMNS = ("ride_id", "user_id", *PRICE_SOURCE_COLUMNS)

# The earliest and latest load time of each feed that has rows in a batch.
LoadTimeRanges = dict[int, tuple[datetime, datetime]]


class LateDataError(RuntimeError):
    """Rows arrived behind the watermark, so their matching rows may no longer be buffered."""


def match_payments(
    raw_payments: DataFrame,
    raw_rides: DataFrame,
    table: ParquetTable,
    within: timedelta = timedelta(days=30),
    disorder: timedelta = timedelta(days=1),
    spread: int | None = None,
) -> StreamJob:
    """Append Silver payments from a buffered stream-stream join of payments and rides.

    A payment matches its ride if they were loaded at most `within` apart. The join uses load time
    rather than event time, so a late-arriving ride still matches, and the slower feed determines
    the watermark. Each feed's files must arrive in load order, with `disorder` as the allowed
    lateness. A batch with a row behind the watermark is not committed and fails the job with
    `LateDataError`; to ingest it, stream into a new table with a larger `disorder`.

    By default, rows are buffered as Parquet in the table's directory. Each batch is joined with
    itself and with earlier rows in the join window, so a backlog costs the same as a batch join,
    and adaptive query execution handles skewed ride IDs.

    With `spread`, rows are buffered in Spark's state store instead. Expired rows are evicted, but
    every row passes through the store, so this only suits small batches. The join key is salted to
    distribute a ride ID's payments over `spread` state partitions, and each ride is replicated once
    per salt value. This setting must stay the same for the life of the table; a table with existing
    state continues to use the state store.
    """
    held = ParquetTable(table.spark, f"{table.path}/_held", cursor="loaded_at")
    if spread is not None and held.exists():
        raise ValueError(
            f"{table.path} holds its rows in files, and cannot take a `spread`."
        )
    if spread is None and files.find(table.spark, table.path, "_checkpoint/state/*"):
        spread = DEFAULT_SPREAD_FACTOR
    if spread is not None:
        return _match_with_state_store(
            raw_payments, raw_rides, table, within, disorder, spread
        )
    payments = (
        clean_payments(raw_payments)
        .drop("amount_usd")
        .withColumn("feed", F.lit(PAYMENTS))
    )
    fares = clean_rides(raw_rides).select(
        *FARE_COLUMNS, "loaded_at", F.lit(RIDES).alias("feed")
    )
    # Spark pushes Parquet filters down for DATE but not TIMESTAMP_NTZ.
    combined_df = payments.unionByName(fares, allowMissingColumns=True).withColumn(
        "loaded_on", truncate_to_day("loaded_at")
    )
    return StreamJob(
        combined_df, table, partial(_match_batch, table, held, within, disorder)
    )


def payment_statuses(raw_payments: DataFrame, table: ParquetTable) -> StreamJob:
    """Upsert one row per payment, keeping its status current as pending payments settle."""
    return StreamJob(raw_payments, table, partial(merge_payments, table))


def _match_batch(
    table: ParquetTable,
    held: ParquetTable,
    within: timedelta,
    disorder: timedelta,
    rows: DataFrame,
    label: str,
) -> None:
    """Buffer a micro-batch of both feeds in `held` and append the matches it completes."""
    last_label, high_water_marks = _read_progress(table)
    if label == last_label:
        return
    is_buffered = held.has_label(label)
    batch = held.history()[-1] if is_buffered else held.stage(rows, APPEND, label)
    batch_df = held.read_batch(batch)
    load_ranges = _get_load_time_ranges(batch_df)
    next_label = _build_progress_label(label, high_water_marks, load_ranges, disorder)
    if not is_buffered:
        held.commit(batch)
    prior_batches = [b for b in held.history()[:-1] if b.latest]

    def read_join_candidates(feed: int) -> DataFrame:
        """Read previously buffered rows that may be in the join window of the new `feed` rows."""
        candidates = [
            b
            for b in prior_batches
            if feed in load_ranges and load_ranges[feed][0] - b.latest <= within
        ]
        if not candidates:
            return batch_df.limit(0)
        min_date, max_date = (F.lit(ts.date()) for ts in load_ranges[feed])
        days = within.days + 1
        return held.read_batch(*candidates).filter(
            F.col("loaded_on").between(min_date - days, max_date + days)
        )

    new_payment_matches = _join_payments_to_rides(
        batch_df, batch_df.unionByName(read_join_candidates(PAYMENTS)), within
    )
    buffered_payment_matches = _join_payments_to_rides(
        read_join_candidates(RIDES), batch_df, within
    )
    table.append(new_payment_matches.union(buffered_payment_matches), next_label)


def _join_payments_to_rides(
    left_df: DataFrame, right_df: DataFrame, within: timedelta
) -> DataFrame:
    """Join payments in `left_df` to their rides in `right_df`, loaded at most `within` apart."""
    payments = left_df.filter(F.col("feed") == PAYMENTS).drop(
        "user_id", *PRICE_SOURCE_COLUMNS
    )
    fares = right_df.filter(F.col("feed") == RIDES).select(
        *FARE_COLUMNS, F.col("loaded_at").alias("ride_loaded_at")
    )
    in_join_window = (F.col("loaded_at") - F.col("ride_loaded_at")).between(
        -within, within
    )
    return (
        payments.join(fares, "ride_id").filter(in_join_window).select(*PAYMENT_COLUMNS)
    )


def _match_with_state_store(
    raw_payments: DataFrame,
    raw_rides: DataFrame,
    table: ParquetTable,
    within: timedelta,
    disorder: timedelta,
    spread: int,
) -> StreamJob:
    def add_watermark(rows: DataFrame, prefix: str) -> DataFrame:
        timestamped_df = rows.withColumn(
            f"{prefix}_clock", as_utc_timestamp("loaded_at")
        )
        renamed_df = timestamped_df.withColumnRenamed(
            "loaded_at", f"{prefix}_loaded_at"
        )
        return renamed_df.withWatermark(
            f"{prefix}_clock", f"{disorder.total_seconds():.0f} seconds"
        )

    salt = F.pmod(
        F.hash("payment_id", "loaded_at", F.spark_partition_id()), F.lit(spread)
    )
    payments = clean_payments(raw_payments).drop("amount_usd").withColumn("lane", salt)
    fares = clean_rides(raw_rides).select(
        F.col("ride_id").alias("fare_id"),
        F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("fare_lane"),
        "user_id",
        *PRICE_SOURCE_COLUMNS,
        "loaded_at",
    )
    keys_match = (F.col("ride_id") == F.col("fare_id")) & (
        F.col("lane") == F.col("fare_lane")
    )
    # Spark uses this range to evict state. It adds intervals in the session time zone, so the range
    # is padded for DST transitions, and the exact limit is applied to the wall-clock timestamps.
    join_window = F.lit(within + timedelta(hours=2))
    ride_ts = F.col("ride_clock")
    in_join_window = F.col("payment_clock").between(
        ride_ts - join_window, ride_ts + join_window
    )
    gap_seconds = F.abs(seconds_between("ride_loaded_at", "payment_loaded_at"))
    matches = add_watermark(payments, "payment").join(
        add_watermark(fares, "ride"), keys_match & in_join_window
    )
    output_df = matches.filter(gap_seconds <= within.total_seconds()).select(
        *PAYMENT_COLUMNS
    )
    # Spark drops late rows before the join, so union in the raw load times to detect them.
    for feed, raw_df in enumerate((raw_payments, raw_rides)):
        load_times = raw_df.select(F.lit(feed).alias("feed"), "loaded_at")
        output_df = output_df.unionByName(load_times, allowMissingColumns=True)
    return StreamJob(output_df, table, partial(_append_matches, table, disorder))


def _append_matches(
    table: ParquetTable, disorder: timedelta, rows: DataFrame, label: str
) -> None:
    """Append the stateful join's matches for a micro-batch."""
    last_label, high_water_marks = _read_progress(table)
    with cached(rows):
        # Evaluate even a replayed batch, because a stateful query must run to commit its state.
        load_ranges = _get_load_time_ranges(rows)
        if label != last_label:
            matches = rows.filter(F.isnull("feed")).select(*PAYMENT_COLUMNS)
            table.append(
                matches,
                _build_progress_label(label, high_water_marks, load_ranges, disorder),
            )


def _read_progress(table: ParquetTable) -> tuple[str, list[datetime]]:
    """Return the last committed batch label and each feed's load time high-water mark."""
    labels = [batch.label for batch in table.history() if batch.label]
    last_label, *timestamps = (
        labels[-1].split("_") if labels else ("", str(EPOCH), str(EPOCH))
    )
    return last_label, [datetime.fromisoformat(ts) for ts in timestamps]


def _get_load_time_ranges(rows: DataFrame) -> LoadTimeRanges:
    load_ranges = (
        rows.groupBy("feed")
        .agg(F.min("loaded_at"), F.max("loaded_at"))
        .dropna()
        .collect()
    )
    return {feed: (earliest, latest) for feed, earliest, latest in load_ranges}


def _build_progress_label(
    label: str,
    high_water_marks: list[datetime],
    load_ranges: LoadTimeRanges,
    disorder: timedelta,
) -> str:
    """Append each feed's updated high-water mark to `label`, raising if the batch has late rows."""
    watermark = min(high_water_marks) - disorder
    high_water_marks = list(high_water_marks)
    for feed, (earliest, latest) in load_ranges.items():
        if earliest <= watermark:
            raise LateDataError(
                f"A row loaded at {earliest} came after all up to {watermark}."
            )
        high_water_marks[feed] = max(high_water_marks[feed], latest)
    return "_".join([label, *map(datetime.isoformat, high_water_marks)])
