"""Counts, distinct keys, frequency tables and ranked top-k.

Every grouped count is a hash aggregate with a map-side partial step, so a key
that holds a large share of the rows sends one partial row per map task, not
its rows, through the shuffle. Ranked top-k per group uses ``row_number`` with a
limit, which Spark turns into a per-partition group limit before the shuffle:
at most ``k`` rows per group and partition move, whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.keys import is_present, present_or_null


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def present_count(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """One row: the number of rows whose key is present."""
    return df.agg(F.count_if(is_present(key)).alias(name))


def counts_by(
    df: DataFrame, by: Sequence[str], key: str, total: str = "n_rows", present: str = "n_present"
) -> DataFrame:
    """Per group: all rows and rows whose key is present."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(total),
        F.count_if(is_present(key)).alias(present),
    )


def value_counts(
    df: DataFrame, key: str, by: Sequence[str] = (), name: str = "n", alias: str | None = None
) -> DataFrame:
    """Rows per present key (within ``by`` groups), unordered.

    ``alias`` renames the key column in the result.
    """
    key_col = F.col(key).alias(alias) if alias else F.col(key)
    return df.where(is_present(key)).groupBy(*by, key_col).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, key: str, by: Sequence[str] = (), alias: str | None = None) -> DataFrame:
    """Distinct present keys (within ``by`` groups), unordered."""
    key_col = F.col(key).alias(alias) if alias else F.col(key)
    return df.where(is_present(key)).select(*by, key_col).distinct()


def distinct_count(df: DataFrame, key: str, by: Sequence[str], name: str = "n") -> DataFrame:
    """Number of distinct present keys per group; groups without any count 0."""
    return df.groupBy(*by).agg(F.count_distinct(present_or_null(key)).alias(name))


def total_of_counts(counts: DataFrame, n: str = "n", name: str = "n", by: Sequence[str] = ()) -> DataFrame:
    """The sum of a frequency table's counts: one row (0 when it is empty), or one for each
    group of ``by``."""
    return counts.groupBy(*by).agg(F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name))


def ranked_top(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1 in ``rank``.

    ``order`` must make rows unique within a group (end it with the key) so the
    cut at rank ``k`` is deterministic.
    """
    if not by:
        # Each task keeps its first k, so only these meet in one place.
        df = df.orderBy(*order).limit(k)
    window = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)


def top_values(
    counts: DataFrame, key: str, k: int = 10, by: Sequence[str] = (), n: str = "n", rank: str = "rank"
) -> DataFrame:
    """Most frequent keys: count descending, then key ascending in code-point order.

    When ranks ``k`` and ``k + 1`` tie on the count, the earlier key is kept.
    """
    ranked = ranked_top(counts, [F.col(n).desc(), F.col(key).asc()], k, by=by, rank=rank)
    return ranked.select(*by, rank, key, n)


def sorted_head(df: DataFrame, key: str, k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ascending key order, numbered from 1 in ``position``."""
    ranked = ranked_top(df, [F.col(key).asc()], k, rank=position)
    return ranked.select(position, key)
