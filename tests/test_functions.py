"""Column expressions on small rows built here, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.functions import csv_fields, keys
from keytally.sources import raw_lines


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, T.StringType())]))


def test_is_present_keeps_odd_values(spark):
    df = one_column(spark, [None, "", " ", "NA", "null", "-", "007", "PARC"])
    got = [r.v for r in df.where(keys.is_present("v")).collect()]
    assert got == [" ", "NA", "null", "-", "007", "PARC"]


def test_unquote_strips_one_pair_only(spark):
    cases = {
        '"A, PARC"': "A, PARC",
        '""': "",
        '"': '"',
        '"""X"""': '""X""',
        'A "B"': 'A "B"',
        '"A': '"A',
        "plain": "plain",
        None: None,
    }
    df = one_column(spark, list(cases))
    got = [r.u for r in df.select(keys.unquote("v").alias("u")).collect()]
    assert got == list(cases.values())


def test_format_line_writes_none_and_keeps_commas(spark):
    df = spark.createDataFrame([("A, PARC", 3), (None, 1), ("", 2), ('LE "G"', None)], "k string, n bigint")
    got = [r.value for r in df.select(keys.format_line("k", "n").alias("value")).collect()]
    assert got == ["A, PARC,3", "None,1", ",2", 'LE "G",None']


def test_fields_of_quoted_lines(spark):
    # Made-up lines: quoted commas, doubled quotes, quoted and unquoted empties,
    # an unclosed quote and a trailing empty field.
    lines = {
        'a,"b, c",d': ["a", "b, c", "d"],
        '"say ""hi""",,""': ['say "hi"', None, ""],
        ",": [None, None],
        "": [None],
        'x,"open': ["x", "open"],
        "1,2,": ["1", "2", None],
    }
    df = one_column(spark, list(lines), "line")
    raw = csv_fields.raw_fields(F.col("line"))
    got = df.select(
        F.transform(raw, csv_fields.decode_field).alias("f"), csv_fields.field_count(F.col("line")).alias("n")
    ).collect()
    assert [list(r.f) for r in got] == list(lines.values())
    assert [r.n for r in got] == [len(v) for v in lines.values()]


def test_parse_csv_lines_round_trips_to_csv(spark):
    rows = [("1", "A, PARC", 'Q "x"'), ("2", "", None), ("3", None, "plain"), ("4", "ÉRABLE", ",")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    # Doubled quotes inside quoted fields, as in the release files.
    lines = df.select(F.to_csv(F.struct("a", "b", "c"), {"escape": '"'}).alias("line"))
    back = raw_lines.parse_csv_lines(lines, "line", ["a", "b", "c"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_strip_bom_and_cr(spark):
    df = one_column(spark, ["﻿a,b\r", "a,b", "a\r\r"])
    got = df.select(csv_fields.strip_bom(csv_fields.strip_one_cr(F.col("v"))).alias("v")).collect()
    assert [r.v for r in got] == ["a,b", "a,b", "a\r"]


def test_random_lines_round_trip(spark):
    # Made-up fields built from a seeded generator: commas, quotes, spaces,
    # accents, empty strings and nulls, each written the way the files quote.
    rng = random.Random(7)
    alphabet = ['a', 'Z', ' ', ',', '"', 'É', '7', '-', "'"]

    def field():
        kind = rng.random()
        if kind < 0.15:
            return None
        if kind < 0.3:
            return ""
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 8)))

    def write(value):
        if value is None:
            return ""
        if value == "" or "," in value or '"' in value or rng.random() < 0.3:
            return '"' + value.replace('"', '""') + '"'
        return value

    rows = [[field() for _ in range(rng.randint(1, 6))] for _ in range(300)]
    lines = [",".join(write(v) for v in row) for row in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    parsed = df.select(
        "i",
        F.transform(csv_fields.raw_fields(F.col("line")), csv_fields.decode_field).alias("f"),
        csv_fields.field_count(F.col("line")).alias("n"),
    ).orderBy("i")
    got = parsed.collect()
    assert [list(r.f) for r in got] == rows
    assert [r.n for r in got] == [len(row) for row in rows]
