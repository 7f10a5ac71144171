"""Keys shared between snapshots: pairs of tables, chosen groups, all groups,
and each period with the one before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.keys import is_present
from keytally.operators.joins import checked_broadcast


def common_values(left: DataFrame, right: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Distinct present keys found in both tables (exact string equality), unordered.

    Missing keys are removed first: set intersection would match null with null.
    """
    name = alias or key
    a = left.where(is_present(key)).select(F.col(key).alias(name))
    b = right.where(is_present(key)).select(F.col(key).alias(name))
    return a.intersect(b)


def keys_in_groups(df: DataFrame, key: str, group: str, groups: Sequence, alias: str | None = None) -> DataFrame:
    """Present keys that occur in every one of the named groups, from one scan.

    Rows of the named groups are aggregated per key and the keys seen in all of
    them kept: one shuffle with a partial aggregate, and the table is read once.
    """
    wanted = list(dict.fromkeys(groups))
    name = alias or key
    picked = df.where(F.col(group).isin(wanted) & is_present(key))
    per_key = picked.groupBy(F.col(key).alias(name)).agg(F.count_distinct(group).alias("_n_groups"))
    return per_key.where(F.col("_n_groups") == len(wanted)).select(name)


def keys_in_all_groups(df: DataFrame, key: str, group: str, alias: str | None = None) -> DataFrame:
    """Present keys that occur in every group that has rows in the table.

    The number of groups is a scalar subquery, so no join is needed.
    """
    name = alias or key
    n_groups = df.select(F.count_distinct(group)).scalar()
    per_key = df.where(is_present(key)).groupBy(F.col(key).alias(name)).agg(F.count_distinct(group).alias("_n"))
    return per_key.where(F.col("_n") == n_groups).select(name)


def pair_with_previous(
    per_period: DataFrame,
    periods: DataFrame,
    key: str,
    values: Sequence[str] = (),
    period: str = "release_id",
    year: str = "year",
    prev_prefix: str = "prev_",
) -> DataFrame:
    """Joins each period's keys with the same keys of the period a year before.

    ``per_period`` has one row per (period, key) with optional ``values``;
    ``periods`` maps each period to its year. The result has the period, the
    earlier period (``prev_`` + period), the key, the values and the earlier
    values. The period list is small and broadcast after a size check; the join
    on (year, key) shuffles only the per-period keys.
    """
    years = checked_broadcast(periods.select(period, year))
    with_year = per_period.join(years, period)
    cur = with_year.select(period, year, key, *values)
    prev = with_year.select(
        F.col(period).alias(prev_prefix + period),
        (F.col(year) + 1).alias(year),
        key,
        *[F.col(v).alias(prev_prefix + v) for v in values],
    )
    joined = cur.join(prev, [year, key])
    return joined.select(period, prev_prefix + period, key, *values, *[prev_prefix + v for v in values])
