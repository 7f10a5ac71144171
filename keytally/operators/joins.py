"""Joins, with broadcasting only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every executor. A release header or a release
# description is a few hundred bytes, so this stays in the tens of megabytes.
MAX_BROADCAST_ROWS = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check runs a small job (it stops after ``max_rows + 1`` rows); a larger
    side is returned unmarked, so the join falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def held_in_plan(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The rows of ``df`` as part of the plan, so that reading them again costs no scan of
    where they come from. More than ``max_rows`` rows stay where they are."""
    rows = df.limit(max_rows + 1).toArrow()
    return df if rows.num_rows > max_rows else df.sparkSession.createDataFrame(rows, df.schema)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Joins a large table with a small one without shuffling the large one,
    as long as the small one passes the size check."""
    return big.join(checked_broadcast(small, max_rows), on, how)


def inner_join(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner equi-join on the key; Spark and adaptive execution pick the strategy."""
    return left.join(right, key, "inner")
