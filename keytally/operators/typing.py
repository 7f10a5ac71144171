"""Column types for text fields: inferred from the data, or stated with failures
set aside."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.functions.parsing import (
    fits_decimal,
    fits_integer,
    is_filled,
    parse_date,
    parse_decimal,
    parse_integer,
)
from keytally.operators.records import RECORD_KEY

_READERS = {"bigint": parse_integer, "double": parse_decimal, "date": parse_date}


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """The narrowest type every filled value of each column fits, in one pass.

    Over values that are neither null nor '': bigint when all are optional-minus
    digits within 64 bits, else double when all are plain decimals, else string.
    A column without such values stays string. The pass is one aggregate with a
    single result row, like a CSV reader's schema inference.
    """
    aggs = []
    for name in columns:
        value = F.col(name)
        filled = is_filled(value)
        aggs += [
            F.count_if(filled).alias(f"{name}__filled"),
            F.count_if(filled & ~fits_integer(value)).alias(f"{name}__not_integer"),
            F.count_if(filled & ~fits_decimal(value)).alias(f"{name}__not_decimal"),
        ]
    row = df.agg(*aggs).first()
    types = {}
    for name in columns:
        if row[f"{name}__filled"] == 0:
            types[name] = "string"
        elif row[f"{name}__not_integer"] == 0:
            types[name] = "bigint"
        elif row[f"{name}__not_decimal"] == 0:
            types[name] = "double"
        else:
            types[name] = "string"
    return types


def typed(value: Column, kind: str) -> Column:
    """A text column read as ``kind`` (bigint, double, date or string)."""
    if kind == "string":
        return value
    return _READERS[kind](value)


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Converts the named columns to their types ('' becomes null in typed columns);
    other columns are kept as they are, in place."""
    return df.select(*[typed(F.col(c), types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def parse_failures(df: DataFrame, types: Mapping[str, str], key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per filled value that did not convert: the key, ``column`` and ``raw``.

    Each record's failures are built as an array and exploded in the same pass,
    so the table is read once whatever the number of columns.
    """
    failures = [
        F.when(
            is_filled(F.col(name)) & typed(F.col(name), kind).isNull(),
            F.struct(F.lit(name).alias("column"), F.col(name).alias("raw")),
        )
        for name, kind in types.items()
        if kind != "string"
    ]
    found = df.select(*key, F.explode(F.array(*failures)).alias("_failure")).where(F.col("_failure").isNotNull())
    return found.select(*key, "_failure.column", "_failure.raw")
