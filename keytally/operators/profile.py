"""Per-column data checks: missing, empty and distinct values and longest value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group and column: n_rows, n_null, n_empty, n_distinct and max_chars.

    ``n_distinct`` counts distinct values other than null and '' (byte-exact);
    ``max_chars`` is the longest of them in code points (null when there are
    none). The string columns are stacked into (column, value) rows, then
    counted in two steps: first per distinct value (the map-side partial
    aggregate folds repeated values, so a value held by a third of the rows
    moves as one partial row per task), then per column from those counts.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    stacked = df.select(*by, F.expr(f"stack({len(columns)}, {pairs}) AS (column, value)"))
    per_value = stacked.groupBy(*by, "column", "value").agg(F.count(F.lit(1)).alias("_n"))
    filled = F.col("value").isNotNull() & (F.col("value") != F.lit(""))
    return per_value.groupBy(*by, "column").agg(
        F.sum("_n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("value") == F.lit(""), F.col("_n"))), F.lit(0)).alias("n_empty"),
        F.count_if(filled).alias("n_distinct"),
        F.max(F.when(filled, F.length("value"))).cast("int").alias("max_chars"),
    )
