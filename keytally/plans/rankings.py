"""The most treated parks of every release as they stood at any past moment.

Records that arrive late change rankings that were already printed. Counts only grow, so the
ranking after a record follows from the ranking before it and that record's park. Each day of a
release is therefore gone through by itself, from the ranking at its start, and only with the
parks that reach the lowest count in that ranking. The rankings at the start of the days come
from daily totals, whose number depends on parks and days, not on records.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.operators import records
from keytally.operators.joins import join_small
from keytally.plans import raw
from keytally.sources import raw_lines, tables
from keytally.sources.sinks import materialize
from keytally.sources.tables import PARK

DAY = 86_400_000_000  # microseconds


def standings(rows: Iterable[tuple], k: int) -> Iterator[tuple[int | None, list[tuple[str, int]]]]:
    """The ``k`` highest counts after each time, ties by name. ``rows`` are times, names and
    the counts reached, in the order of the times."""
    counts: dict[str, int] = {}
    for time, reached in groupby(rows, key=lambda row: row[0]):
        counts.update((name, n) for _, name, n in reached)
        best = heapq.nsmallest(k, counts.items(), key=lambda own: (-own[1], own[0]))
        counts = dict(best)
        yield time, best


def day_starts(rows: Iterable[tuple], k: int) -> Iterator[tuple]:
    """The ranking before each day: release, day, no time, park, count. ``rows`` are release,
    day, park and count at the day's end, in order."""
    for release, own in groupby(rows, key=lambda row: row[0]):
        before: list[tuple[str, int]] = []
        for day, best in standings((row[1:] for row in own), k):
            yield from ((release, day, None, park, n) for park, n in before)
            before = best


def changes(rows: Iterable[tuple], k: int) -> Iterator[tuple]:
    """Each taking of a rank: release, rank, park, time. ``rows`` are release, day, time, park
    and count, in order; those without a time are the ranking before the day."""
    for (release, _), own in groupby(rows, key=lambda row: row[:2]):
        held: list[str] = []
        for at, best in standings((row[2:] for row in own), k):
            now = [park for park, _ in best]
            if at is not None:
                yield from ((release, n + 1, park, at) for n, park in enumerate(now) if held[n : n + 1] != [park])
            held = now


def map_rows(df: DataFrame, function: Callable[[Iterable[tuple], int], Iterator[tuple]], k: int, schema: str) -> DataFrame:
    """Runs ``function`` over the rows of each partition as they come, without holding them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = function((row for batch in batches for row in zip(*map(pa.Array.to_pylist, batch.columns), strict=True)), k)
        types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
        fields = [field.split() for field in schema.split(", ")]
        while some := list(islice(found, 10_000)):
            columns = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(own, types[kind]) for own, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])

    return df.mapInArrow(run, schema)


def ranking_history(arrivals: DataFrame, k: int = 10) -> DataFrame:
    """Who held each of the first ``k`` ranks, and when, by the number of rows so far.

    ``arrivals`` has the columns release_id, park and at (a timestamp), none of them null.
    One row per unbroken time in which one park held one rank: release_id, rank, park,
    valid_from, valid_to (null if it still does). Rows of one moment count together.
    """
    micros = F.unix_micros(F.col("at").cast("timestamp"))
    moments = arrivals.groupBy("release_id", "park", micros.alias("at")).agg(F.count("*").alias("n"))
    # Read several times below.
    moments = materialize(moments.withColumn("day", F.floor(F.col("at") / DAY)))

    # A park's count at the end of a day, then at each moment of it.
    key = ["release_id", "park", "day"]
    so_far = Window.partitionBy("release_id", "park").orderBy("day")
    days = moments.groupBy(*key).agg(F.sum("n").alias("today")).withColumn("total", F.sum("today").over(so_far))
    within = Window.partitionBy(*key).orderBy("at")
    reached = moments.withColumn("n", F.sum("n").over(within)).join(days, key)
    reached = reached.select("release_id", "day", "at", "park", (F.col("total") - F.col("today") + F.col("n")).alias("n"))

    by_day = days.select("release_id", "day", "park", "total").repartition("release_id").sortWithinPartitions("release_id", "day")
    starts = map_rows(by_day, day_starts, k, "release_id long, day long, at long, park string, n long")
    lowest = starts.groupBy("release_id", "day").agg(F.when(F.count("*") == k, F.min("n")).alias("lowest"))
    contenders = join_small(reached, lowest, ["release_id", "day"], "left").where(F.col("n") >= F.coalesce("lowest", F.lit(0)))
    both = contenders.drop("lowest").unionByName(starts).repartition("release_id", "day").sortWithinPartitions("release_id", "day", "at")
    taken = map_rows(both, changes, k, "release_id long, rank int, park string, at long")
    following = Window.partitionBy("release_id", "rank").orderBy("at")
    return taken.select(
        "release_id",
        "rank",
        "park",
        F.timestamp_micros("at").alias("valid_from"),
        F.timestamp_micros(F.lead("at").over(following)).alias("valid_to"),
    )


def park_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """release_id, park and at (when it first arrived) of every record in a park."""
    parsed = tables.injections(spark, data_dir).select(*records.RECORD_KEY, PARK, F.col("loaded_at").alias("at"))
    lines = tables.injection_lines(spark, data_dir)
    headers = raw.accepted_release_headers(lines, [PARK])
    later = raw_lines.parse_records(lines, fields=[PARK], headers=headers, keep=["received_at"])
    every = parsed.unionByName(later.withColumnRenamed("received_at", "at"))
    first = records.filter_present(every, PARK).groupBy(*records.RECORD_KEY, PARK).agg(F.min("at").alias("at"))
    return first.select("release_id", F.col(PARK).alias("park"), "at")


def top_parks_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most treated parks of every release as they stood at any past moment.
    Columns: release_id, rank, park, valid_from, valid_to (null for today's ranking)."""
    return ranking_history(park_arrivals(spark, data_dir))
