"""Sink tables written one folder per micro-batch.

Writing a micro-batch's rows to ``<table>/batch_id=<N>`` in overwrite mode makes
the write idempotent: Structured Streaming runs a batch again with the same
input when it did not commit, and the second run replaces the first. Readers
only see folders whose write committed (unfinished writes live in hidden
folders), and a batch reads earlier state only from folders below its own id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.session import path_exists

BATCH = "batch_id"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replaces the batch's folder of ``table`` with ``df``."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All committed batches of ``table`` (those below ``before`` when given),
    with their ``batch_id``; empty with ``schema`` when nothing was written."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not path_exists(spark, table):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(table)
    return df if before is None else df.where(F.col(BATCH) < before)


def latest_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """For each key, the row of the highest batch (the last update of it)."""
    rest = [c for c in df.columns if c not in key and c != BATCH]
    last = df.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col(BATCH)).alias("_last"))
    return last.select(*key, *[F.col(f"_last.{c}").alias(c) for c in rest])


def latest_batch(df: DataFrame) -> DataFrame:
    """The rows of the highest batch present in ``df`` (a scalar subquery)."""
    top = df.select(F.max(BATCH)).scalar()
    return df.where(F.col(BATCH) == top).drop(BATCH)
