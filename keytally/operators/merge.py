"""Merging records into a curated parquet table keyed by record.

The table is partitioned by one column of the key (the release). Rows that share a key
are copies of one record, so a merge only has to add the records that aren't stored yet:
it reads the stored keys of the partitions the batch touches and appends the rest.
Merging the same rows again, in any order or in any split, leaves the table as it was.

Nothing stored is ever rewritten or removed. A merge that stops halfway leaves whole files
with some of its records; running it again adds the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.session import path_exists


def stored_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of ``column`` that have a committed partition folder at ``path``."""
    if not path_exists(spark, path):
        return set()
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{column}="
    names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
    return {name[len(prefix) :] for name in names if name.startswith(prefix)}


def upsert(incoming: DataFrame, path: str, key: Sequence[str], partition_by: str) -> None:
    """Adds to the table at ``path`` (created when missing) the rows of ``incoming`` whose
    key isn't there. ``incoming`` has one row per key.

    Which partitions the batch touches is found first, reading only what that needs (a
    release list is short). Of these, only the key columns are read. Batches are merged
    one after the other, not at the same time.
    """
    spark = incoming.sparkSession
    new = incoming
    stored = stored_partitions(spark, path, partition_by)
    if stored:
        touched = {str(row[0]) for row in incoming.select(partition_by).distinct().collect()}
        if overlap := sorted(touched & stored):
            known = spark.read.schema(incoming.schema).parquet(path).where(F.col(partition_by).cast("string").isin(overlap))
            new = incoming.join(known.select(*key), list(key), "left_anti")
    new.write.mode("append").partitionBy(partition_by).parquet(path)


def read_merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The curated table with the columns and types of ``schema``, in its order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
