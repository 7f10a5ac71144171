"""One-pass estimates: distinct counts and heavy hitters with stated error.

Both use sketches that Spark builds in each task and merges in the shuffle
(HyperLogLog++ for distinct counts, frequent-items sketches for heavy hitters), so a
group of any size costs a sketch of fixed size, and the per-item counts of the whole
table are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.keys import present_or_null

# Relative standard error asked of the distinct-count sketch: 1%, so a 5%
# bound is five standard errors.
DISTINCT_RSD = 0.01


def approx_distinct(df: DataFrame, key: str, by: Sequence[str] = (), name: str = "est") -> DataFrame:
    """Estimated number of distinct present keys (per group), as a double."""
    est = F.approx_count_distinct(present_or_null(key), rsd=DISTINCT_RSD).cast("double").alias(name)
    return df.groupBy(*by).agg(est) if by else df.agg(est)


def heavy_error(capacity: int) -> float:
    """The largest error of a heavy hitter's count, as a share of its group's rows, if
    sketches track ``capacity`` items. (A sketch has a place for at least 4/3 as many, and
    errs by at most 3.5 rows in as many as it has places.)"""
    return 3.5 * 0.75 / capacity


def heavy_hitters(
    df: DataFrame, item: str, by: Sequence[str] = (), support: float = 0.01, capacity: int = 4000
) -> DataFrame:
    """Items holding at least ``support`` of their group's rows, with estimates.

    ``df`` holds one row per occurrence with a non-null ``item``. Every item with
    at least ``support`` of the rows is returned; none below ``support -
    heavy_error(capacity)`` is. Columns: the groups, ``item``, ``est`` (a double, at least
    the exact count and above it by at most that error) and ``n_total`` (the group's
    rows, exact).
    """
    error = heavy_error(capacity)
    if support <= 2 * error:
        raise ValueError(f"a support of {support} needs a capacity above {2 * error * capacity / support:.0f}")
    # No more items than this can reach the support, errors included.
    most = ceil(1 / (support - error))
    sketch = F.call_function("approx_top_k", F.col(item), F.lit(most), F.lit(capacity))
    found = df.groupBy(*by).agg(sketch.alias("_top"), F.count(F.lit(1)).alias("n_total"))
    each = found.select(*by, F.explode("_top").alias("_top"), "n_total")
    counted = each.select(*by, F.col("_top.item").alias(item), F.col("_top.count").cast("double").alias("est"), "n_total")
    return counted.where(F.col("est") >= support * F.col("n_total"))
