"""Streaming ingest of raw file lines, and park counts of the raw files.

A line can be parsed only once its release's header (line 1) is known, and the
header may arrive after other lines. Every micro-batch therefore:

1. adds its line-1 rows to the ``headers`` table;
2. parses its lines whose release has a known header, together with lines that
   earlier batches set aside for a release whose header arrived in this batch;
3. sets its other lines aside in the ``pending`` table (partitioned by
   release, so step 2 reads only the releases it needs).

Each table is written one folder per batch and a batch reads only folders
below its own id, so running a batch again reproduces it exactly. Lines are
unique, so a line is parsed in exactly one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keytally.operators import frequency
from keytally.operators.joins import checked_broadcast
from keytally.plans import raw
from keytally.sources import raw_lines
from keytally.sources.tables import FIELD_NAMES, INJECTION_LINES_SCHEMA, PARK
from keytally.streaming.batches import BATCH, read_batches, write_batch
from keytally.streaming.jobs import PARK_COUNT_SCHEMA, start

RECORD_SCHEMA = T.StructType(
    [T.StructField("release_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in FIELD_NAMES]
)


def _state_paths(state: str) -> tuple[str, str]:
    root = state.rstrip("/")
    return f"{root}/headers", f"{root}/pending"


def _write_pending(df: DataFrame, pending: str, batch_id: int) -> None:
    df.write.mode("overwrite").partitionBy("release_id").parquet(f"{pending}/{BATCH}={batch_id}")


def ready_records(lines: DataFrame, batch_id: int, state: str) -> DataFrame:
    """The records that become parseable in this batch; updates the header and
    pending tables under ``state``.

    The headers, the records and the set-aside lines are all built from the
    batch's lines, which the callers keep in memory for the step. State is read
    only from batches below this one, so the writes made here do not change
    what the returned records hold.
    """
    spark = lines.sparkSession
    headers, pending = _state_paths(state)
    lines = lines.select(*INJECTION_LINES_SCHEMA.fieldNames())
    new_heads = lines.where(F.col("line_no") == raw_lines.HEADER_LINE_NO)
    known = read_batches(spark, headers, INJECTION_LINES_SCHEMA, before=batch_id).drop(BATCH).unionByName(new_heads)
    arrived = checked_broadcast(new_heads.select("release_id").distinct())
    waiting = read_batches(spark, pending, INJECTION_LINES_SCHEMA, before=batch_id).drop(BATCH)
    released = waiting.join(arrived, "release_id", "left_semi")
    now = lines.unionByName(released.select(*lines.columns))
    has_header = checked_broadcast(known.select("release_id").distinct())
    records = raw.ingest_with_headers(now.join(has_header, "release_id", "left_semi"), known)
    write_batch(new_heads, headers, batch_id)
    _write_pending(lines.join(has_header, "release_id", "left_anti"), pending, batch_id)
    return records


def _kept(lines: DataFrame) -> DataFrame:
    """The batch's lines, kept for the several reads of one micro-batch step."""
    return lines.select(*INJECTION_LINES_SCHEMA.fieldNames()).persist()


def ingest_batch(lines: DataFrame, batch_id: int, out: str, state: str) -> None:
    """One micro-batch of the ingest: writes the records it can parse to ``out``."""
    lines = _kept(lines)
    try:
        write_batch(ready_records(lines, batch_id, state), out, batch_id)
    finally:
        lines.unpersist()


def start_release_ingest(
    lines: DataFrame, out: str, state: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Appends every record of the arriving lines to ``out`` once its header is known."""
    return start(
        lines, lambda batch, bid: ingest_batch(batch, bid, out, state), checkpoint, mode="append", trigger=trigger
    )


def ingested_table(spark: SparkSession, out: str) -> DataFrame:
    """The records ingested so far, with the columns of the batch ingest."""
    return read_batches(spark, out, RECORD_SCHEMA).select(*RECORD_SCHEMA.fieldNames())


def count_parks_batch(lines: DataFrame, batch_id: int, out: str, state: str) -> None:
    """One micro-batch of the raw park counts: writes the counts of the records it
    parsed to ``out``."""
    lines = _kept(lines)
    try:
        located = ready_records(lines, batch_id, state).where(F.col(PARK).isNotNull() & (F.col(PARK) != ""))
        write_batch(frequency.value_counts(located, PARK, by=["release_id"], alias="park"), out, batch_id)
    finally:
        lines.unpersist()


def start_file_park_counts(
    lines: DataFrame, out: str, state: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps records per (release_id, park) of the arriving raw lines current:
    each batch writes the counts of the records it parsed."""
    return start(
        lines, lambda batch, bid: count_parks_batch(batch, bid, out, state), checkpoint, mode="append", trigger=trigger
    )


def file_park_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """The current counts, summed over batches. Columns: release_id, park, n."""
    parts = read_batches(spark, out, PARK_COUNT_SCHEMA)
    return parts.groupBy("release_id", "park").agg(F.sum("n").cast("bigint").alias("n"))
