"""Streams of arriving release data: parquet files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.sources.tables import INJECTION_LINES_SCHEMA, INJECTIONS_SCHEMA


def file_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of parquet files as they land in ``landing``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def parsed_row_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving parsed records, with the columns of ``injections``."""
    return file_stream(spark, landing, INJECTIONS_SCHEMA, max_files_per_trigger)


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw file lines, with the columns of ``injection_lines``."""
    return file_stream(spark, landing, INJECTION_LINES_SCHEMA, max_files_per_trigger)
