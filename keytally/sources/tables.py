"""The release tables: parsed records, raw file lines and the release list.

A city publishes one CSV file of treated trees per year. Older files arrive
already parsed (``injections``: one row per record, every file field a nullable
string); newer ones arrive as their raw physical lines (``injection_lines``).
``releases`` lists the files with their year and header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INJECTIONS = "injections"
INJECTION_LINES = "injection_lines"
RELEASES = "releases"

# The file fields, in the order of the published header.
FIELD_NAMES = [
    "borough_code",
    "borough",
    "site_type",
    "civic_no",
    "street",
    "side",
    "park_name",
    "species",
    "dbh_cm",
    "treated_on",
    "product",
    "x",
    "y",
]

PARK = "park_name"

INJECTIONS_SCHEMA = T.StructType(
    [T.StructField("release_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in FIELD_NAMES]
    + [T.StructField("loaded_at", T.TimestampType())]
)

INJECTION_LINES_SCHEMA = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def injections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INJECTIONS)


def injection_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INJECTION_LINES)


def releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RELEASES)
