"""Column expressions for key values: presence, unquoting and line formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: ColumnOrName) -> Column:
    """True when a string key is neither null nor the empty string.

    Nothing else is missing: 'NA', 'null', '-', spaces and digits are keys.
    """
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def present_or_null(c: ColumnOrName) -> Column:
    """The key where it is present, else null (so null-skipping aggregates skip it)."""
    c = _col(c)
    return F.when(is_present(c), c)


def unquote(c: ColumnOrName) -> Column:
    """Strips one pair of enclosing double quotes.

    Applies only to values of at least two characters that both start and end
    with a double quote; inner quotes stay, a lone quote stays, null stays null.
    """
    c = _col(c)
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def as_text(c: ColumnOrName, null_text: str = "None") -> Column:
    """A field as text for a result line: integers in decimal, null as ``null_text``."""
    return F.coalesce(_col(c).cast("string"), F.lit(null_text))


def format_line(*cols: ColumnOrName, null_text: str = "None") -> Column:
    """Joins fields with single commas, unquoted, nulls written as ``null_text``.

    The result is not CSV: a field holding commas is not quoted, so a reader of
    'key,count' lines splits at the last comma.
    """
    return F.concat_ws(",", *[as_text(c, null_text) for c in cols])
