"""Streaming jobs: micro-batch steps run again after a failure change nothing,
headers may arrive after their lines, and restarted queries end with the batch
results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keytally.functions.keys import is_present
from keytally.plans import parsed, raw
from keytally.sources import tables
from keytally.streaming import ingest, jobs, sources
from tests.conftest import data_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def slices(df, column, n):
    """``n`` slices of ``df`` by rank of ``column`` (made-up arrival batches)."""
    cuts = df.select(F.unix_micros(column).alias("t")).approxQuantile("t", [i / n for i in range(1, n)], 0.0)
    t = F.unix_micros(column)
    edges = [None, *cuts, None]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t >= F.lit(int(lo)))
        if hi is not None:
            cond = cond & (t < F.lit(int(hi)))
        out.append(df.where(cond))
    return out


def test_ingest_batches_replayed_and_header_last(spark, tmp_path):
    where = data_dir("odd")
    lines = tables.injection_lines(spark, where)
    # The 2021 header arrives in the last batch, after all of its lines.
    late = (F.col("release_id") == 202101) & (F.col("line_no") == 1)
    batches = [b.where(~late) for b in slices(lines, "received_at", 3)] + [lines.where(late)]
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    for i, batch in enumerate(batches):
        ingest.ingest_batch(batch, i, out, state)
        if i == 1:
            # A batch that ran but did not commit runs again with the same input.
            ingest.ingest_batch(batch, i, out, state)
    # No 2021 record is written before its header arrives.
    stored = spark.read.parquet(out)
    assert stored.where((F.col("release_id") == 202101) & (F.col("batch_id") < 3)).count() == 0
    assert rows(ingest.ingested_table(spark, out)) == rows(raw.ingested(lines))


def test_raw_park_count_batches(spark, tmp_path):
    where = data_dir("odd")
    lines = tables.injection_lines(spark, where)
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    for i, batch in enumerate(slices(lines, "received_at", 3)):
        ingest.count_parks_batch(batch, i, out, state)
        ingest.count_parks_batch(batch, i, out, state)
    assert rows(ingest.file_park_counts_table(spark, out)) == rows(raw.raw_park_counts(lines))


def test_top_batches(spark, tmp_path):
    where = data_dir("odd")
    inj = tables.injections(spark, where)
    located = inj.where(is_present("park_name"))
    batches = slices(located, "loaded_at", 4)
    top = str(tmp_path / "top")
    seen = None
    for i, batch in enumerate(batches):
        seen = batch if seen is None else seen.unionByName(batch)
        totals = parsed.park_records(seen).groupBy(F.col("park_name").alias("park")).agg(F.count(F.lit(1)).alias("n"))
        changed = totals.join(batch.select(F.col("park_name").alias("park")).distinct(), "park", "left_semi")
        for _ in range(2 if i == 2 else 1):
            jobs.update_top(changed, i, top)
    expected_top = [tuple(r) for r in parsed.all_time_top_parks(spark, where).collect()]
    assert [tuple(r) for r in jobs.top_parks_table(spark, top).collect()] == expected_top


def test_new_parks_come_once_across_restarts(spark, tmp_path):
    located = tables.injections(spark, data_dir("odd")).where(is_present("park_name"))
    landing, sink, checkpoint = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))
    reported = set()
    for i, part in enumerate(slices(located, "loaded_at", 4)):
        part.coalesce(1).write.parquet(os.path.join(landing, f"arrival-{i}"))
        stream = sources.file_stream(spark, os.path.join(landing, "*"), tables.INJECTIONS_SCHEMA)
        query = jobs.start_new_parks(stream, sink, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
        now = rows(jobs.new_parks_table(spark, sink))
        assert len(now) > len(reported) and reported <= set(now)
        reported = set(now)
    firsts = jobs.new_parks_table(spark, sink)
    assert firsts.count() == firsts.select("park").distinct().count()
    earliest = located.groupBy(F.col("park_name").alias("park")).agg(
        F.min(F.struct("loaded_at", "release_id")).alias("f")
    )
    expected = earliest.select("park", "f.loaded_at", "f.release_id")
    assert rows(firsts) == rows(expected)


def test_restarted_queries_end_with_batch_results(spark, tmp_path):
    where = data_dir("odd")
    inj = tables.injections(spark, where)
    landing, sink, checkpoint = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))
    tree_sink, tree_checkpoint = str(tmp_path / "tree_sink"), str(tmp_path / "tree_checkpoint")
    parts = slices(inj, "loaded_at", 3)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(landing, f"arrival-{i}"))
        # Each run is a fresh start of the same query from its checkpoint.
        for start, out, ck in (
            (jobs.start_park_counts, sink, checkpoint),
            (jobs.start_tree_counts, tree_sink, tree_checkpoint),
        ):
            stream = sources.file_stream(spark, os.path.join(landing, "*"), tables.INJECTIONS_SCHEMA)
            query = start(stream, out, ck)
            query.awaitTermination()
            assert query.exception() is None
    assert rows(jobs.park_counts_table(spark, sink)) == rows(parsed.park_counts(inj))
    assert rows(jobs.tree_counts_table(spark, tree_sink)) == rows(parsed.tree_counts_by_release(spark, where))
