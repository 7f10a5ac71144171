"""Row-level steps: one row per record, present keys, missing fields, projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.keys import is_present

# A record of a release file is identified by the file and its line number;
# rows with equal keys are replayed deliveries of the same record.
RECORD_KEY = ["release_id", "line_no"]


def one_per_record(df: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Keeps one row per record key; replayed copies are identical rows.

    Copies agree in every column, so this is a ``distinct`` over the columns
    kept: a hash aggregate whose map-side step already drops copies that share
    a task, then one hash shuffle on the whole row, which spreads evenly however
    skewed any one column is. (Keeping the first row per key instead would need
    a sort-based aggregate over the string columns.) Filter and project first:
    both commute with it, and the columns kept must include ``key``.
    """
    missing = [c for c in key if c not in df.columns]
    if missing:
        raise ValueError(f"record key columns {missing} are not in the frame")
    return df.distinct()


def filter_present(df: DataFrame, key: str) -> DataFrame:
    """Keeps rows whose key is neither null nor the empty string; rows are unchanged."""
    return df.where(is_present(key))


def drop_missing(df: DataFrame, subset: Sequence[str], how: str = "any") -> DataFrame:
    """Drops rows where any (or all) of ``subset`` are null; '' is not null."""
    return df.na.drop(how=how, subset=list(subset))


def select_columns(df: DataFrame, columns: Sequence[str | int], names: Sequence[str] | None = None) -> DataFrame:
    """Projects columns given by name or zero-based position, optionally renamed."""
    picked = [df.columns[c] if isinstance(c, int) else c for c in columns]
    cols = [F.col(c) for c in picked]
    if names is not None:
        cols = [c.alias(n) for c, n in zip(cols, names, strict=True)]
    return df.select(*cols)
