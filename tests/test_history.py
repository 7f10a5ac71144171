"""Product use and tree histories against SQL, and the splitting of odd raw lines."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from keytally.functions import csv_fields
from keytally.sources import raw_lines


def rounded(rows):
    return sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in row) for row in rows), key=str)


def fields_of(spark, lines):
    """Fields of made-up lines."""
    table = spark.createDataFrame([(n, line) for n, line in enumerate(lines)], "n int, line string")
    split = table.select("n", F.transform(csv_fields.raw_fields(F.col("line")), csv_fields.decode_field).alias("f"))
    return [row.f for row in split.orderBy("n").collect()]


def test_long_fields_and_inner_quotes(spark):
    long = "x" * 1_000_000
    lines = [f'a,"{long}",b', f'a,"{long}', 'a,b "c, d" e,f', '"abc"def,g', 'a,"' + '""' * 300_000 + '",b', '"a ""b"", c",""', 'a,"b""']
    found = fields_of(spark, lines)
    assert found[0] == ["a", long, "b"]
    assert found[1] == ["a", long]
    assert found[2] == ["a", 'b "c, d" e', "f"]
    assert found[3] == ['abc"def', "g"]
    assert found[4] == ["a", '"' * 300_000, "b"]
    assert found[5] == ['a "b", c', ""]
    assert found[6] == ["a", 'b"']


def test_a_park_filter_splits_each_line_once(spark):
    lines = spark.createDataFrame([(1, 1, "park_name,x"), (1, 2, "A,1")], "release_id long, line_no long, value string")
    parks = raw_lines.parse_records(lines, fields=["park_name"]).where("park_name <> ''")
    assert parks._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
