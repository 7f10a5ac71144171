"""Streaming jobs over arriving parsed records.

Replayed copies of a record (same release_id and line_no) are removed by a
streaming deduplication whose state holds every record key seen, since a
replay may come months later; the state lives in the checkpoint (the RocksDB
state store keeps it on local disk, sharded by key across the state
partitions, and checkpoints changes incrementally). Counts are streaming
aggregates in update mode: each micro-batch writes the new totals of the keys
it changed, and the current table is the last total per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keytally.functions.keys import is_present
from keytally.operators import frequency
from keytally.operators.records import RECORD_KEY
from keytally.sources.tables import PARK
from keytally.streaming.batches import latest_batch, latest_per_key, read_batches, write_batch

AVAILABLE_NOW = {"availableNow": True}
TOP_K = 10

PARK_COUNT_SCHEMA = T.StructType(
    [T.StructField("release_id", T.LongType()), T.StructField("park", T.StringType()), T.StructField("n", T.LongType())]
)
TREE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("n_trees", T.LongType()),
        T.StructField("n_in_park", T.LongType()),
    ]
)
TOP_SCHEMA = T.StructType(
    [T.StructField("rank", T.IntegerType()), T.StructField("park", T.StringType()), T.StructField("n", T.LongType())]
)
NEW_PARK_SCHEMA = T.StructType(
    [
        T.StructField("park", T.StringType()),
        T.StructField("first_loaded_at", T.TimestampType()),
        T.StructField("first_release_id", T.LongType()),
    ]
)


def start(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "update",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Starts ``df`` with ``handler`` run on every micro-batch."""
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def records_once(rows: DataFrame) -> DataFrame:
    """The stream with replayed copies of a record removed."""
    return rows.dropDuplicates(RECORD_KEY)


# ---- per-release park counts -----------------------------------------------


def start_park_counts(rows: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps records per (release_id, park) current in ``sink``."""
    located = rows.where(is_present(PARK)).select(*RECORD_KEY, PARK)
    counts = frequency.value_counts(records_once(located), PARK, by=["release_id"], alias="park")
    return start(counts, lambda batch, bid: write_batch(batch, sink, bid), checkpoint, trigger=trigger)


def park_counts_table(spark: SparkSession, sink: str) -> DataFrame:
    """The current counts. Columns: release_id, park, n."""
    updates = read_batches(spark, sink, PARK_COUNT_SCHEMA)
    return latest_per_key(updates, ["release_id", "park"]).select("release_id", "park", "n")


# ---- per-release tree counts -------------------------------------------------


def start_tree_counts(rows: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps records per release, total and in a park, current in ``sink``."""
    once = records_once(rows.select(*RECORD_KEY, PARK))
    counts = frequency.counts_by(once, ["release_id"], PARK, total="n_trees", present="n_in_park")
    return start(counts, lambda batch, bid: write_batch(batch, sink, bid), checkpoint, trigger=trigger)


def tree_counts_table(spark: SparkSession, sink: str) -> DataFrame:
    """The current counts. Columns: release_id, n_trees, n_in_park."""
    updates = read_batches(spark, sink, TREE_COUNT_SCHEMA)
    return latest_per_key(updates, ["release_id"]).select("release_id", "n_trees", "n_in_park")


# ---- all-time top parks --------------------------------------------------------


def update_top(changed: DataFrame, batch_id: int, sink: str, k: int = TOP_K) -> None:
    """One micro-batch of the top parks: merges the batch's new park totals into
    the last top ``k`` and writes the new top ``k``.

    Counts only grow, so a park outside the last top k that did not change
    cannot enter it: the new top k is the top k of the last one with this
    batch's new totals.
    """
    spark = changed.sparkSession
    # The batch is used twice; keep it rather than run the streaming aggregate
    # again (a lost block is recomputed from the batch's own input).
    changed = changed.persist()
    try:
        last = latest_batch(read_batches(spark, sink, TOP_SCHEMA, before=batch_id)).select("park", "n")
        kept = last.join(changed.select("park"), "park", "left_anti")
        candidates = kept.unionByName(changed.select("park", "n"))
        top = frequency.top_values(candidates, "park", k).select("rank", "park", "n")
        write_batch(top, sink, batch_id)
    finally:
        changed.unpersist()


def start_top_parks(
    rows: DataFrame, sink: str, checkpoint: str, k: int = TOP_K, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps the ``k`` parks with most records over all releases in ``sink``.

    The streaming aggregate holds one total per park; each micro-batch merges the
    totals it changed into the last top k, so no batch reads all parks.
    """
    located = rows.where(is_present(PARK)).select(*RECORD_KEY, PARK)
    counts = frequency.value_counts(records_once(located), PARK, alias="park")
    return start(counts, lambda batch, bid: update_top(batch, bid, sink, k), checkpoint, trigger=trigger)


def top_parks_table(spark: SparkSession, sink: str) -> DataFrame:
    """The current top parks. Columns: rank, park, n."""
    return latest_batch(read_batches(spark, sink, TOP_SCHEMA)).orderBy("rank")


# ---- first arrival of each park ------------------------------------------------


def emit_new_parks(parks: DataFrame, batch_id: int, sink: str) -> None:
    """One micro-batch of the first arrivals: writes those of the batch's parks that no
    earlier batch had."""
    new = parks.where(F.col("first_batch") == F.col("last_batch"))
    write_batch(new.select("park", "_first.loaded_at", "_first.release_id").toDF(*NEW_PARK_SCHEMA.fieldNames()), sink, batch_id)


def start_new_parks(rows: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Writes each park to ``sink`` once, in the micro-batch where it first arrives,
    with its earliest arrival in that batch and the smallest release at that time.

    The parks seen are the keys of a streaming aggregate, kept in the checkpoint. It also
    keeps the times of the first and the last micro-batch that had the park: they are equal
    in the first one only.
    """
    located = rows.where(is_present(PARK)).select(
        F.col(PARK).alias("park"), F.struct("loaded_at", "release_id").alias("arrival"), F.current_timestamp().alias("batch")
    )
    parks = located.groupBy("park").agg(
        F.min("arrival").alias("_first"), F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch")
    )
    return start(parks, lambda batch, bid: emit_new_parks(batch, bid, sink), checkpoint, trigger=trigger)


def new_parks_table(spark: SparkSession, sink: str) -> DataFrame:
    """Every park reported so far. Columns: park, first_loaded_at, first_release_id."""
    return read_batches(spark, sink, NEW_PARK_SCHEMA).select("park", "first_loaded_at", "first_release_id")
