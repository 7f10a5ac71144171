"""Readers for release files kept as CSV or plain text.

All readers use doubled quotes as the escape inside quoted fields (the files'
convention) and bind columns by the header's names: files whose headers list
the same names in another order raise instead of being silently mixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.csv_fields import strip_one_cr

_CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "enforceSchema": "false", "encoding": "UTF-8"}


def csv_scan(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Every field as a nullable string, named by the header.

    Blank lines are skipped; a short row gets nulls for its missing fields.
    Quoted line breaks need ``multi_line``, which reads each file in one task.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false")
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def csv_scan_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Like ``csv_scan`` but with column types inferred by an extra pass."""
    return spark.read.options(**_CSV_OPTIONS).option("inferSchema", "true").csv(path)


def csv_scan_columns(
    spark: SparkSession, path: str | Sequence[str], columns: Sequence[str], types: Sequence[str]
) -> DataFrame:
    """Chosen columns with stated types; a value that does not convert is null.

    The file is read by header names, then cast, so a partial schema never binds
    to the wrong columns by position.
    """
    df = csv_scan(spark, path)
    return df.select(*[F.col(c).try_cast(t).alias(c) for c, t in zip(columns, types, strict=True)])


def text_scan(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Physical lines of text files as ``value`` (line ends removed)."""
    return spark.read.text(path)


def drop_header_lines(lines: DataFrame, header: str, column: str = "value") -> DataFrame:
    """Removes every line equal to the header, the first one included."""
    return lines.where(strip_one_cr(F.col(column)) != F.lit(header))
