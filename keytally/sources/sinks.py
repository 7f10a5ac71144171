"""Sinks: result lines as text files, and tables as parquet.

Result lines are written the way the project prints them: fields joined by
single commas, unquoted, nulls as ``None``, one LF-terminated line per row, no
header. When the frame is sorted, Spark writes the range partitions in order,
so reading the part files in name order gives back the sorted lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.keys import format_line
from keytally.session import ensure_checkpoint_dir


def format_lines(df: DataFrame, columns: Sequence[str] | None = None, null_text: str = "None") -> DataFrame:
    """One ``value`` line per row from ``columns`` (default: all, in order)."""
    cols = list(columns) if columns is not None else df.columns
    return df.select(format_line(*cols, null_text=null_text).alias("value"))


def write_lines(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    partition_by: str | Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Writes ``columns`` of each row as one text line, in the frame's order.

    With ``partition_by`` (a column or several) each value gets its own folder
    (``<column>=<value>``) holding only its rows' lines. The frame should be
    sorted by these columns first, which keeps each folder's lines in order.
    """
    folders = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in folders]
    if not folders:
        format_lines(df, cols).write.mode(mode).option("lineSep", "\n").text(path)
        return
    out = df.select(*folders, format_line(*cols).alias("value"))
    out.write.mode(mode).option("lineSep", "\n").partitionBy(*folders).text(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Writes a table as parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the session's checkpoint folder and returns it.

    The returned frame reads the saved partitions (their order kept), so writing
    it out and returning it to the caller does not run the job twice, and its
    lineage no longer reaches the input tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def export_lines(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    partition_by: str | Sequence[str] = (),
) -> DataFrame:
    """Materializes an ordered result, writes ``columns`` as lines to ``path``
    and returns the materialized result."""
    saved = materialize(df)
    write_lines(saved, path, columns, partition_by=partition_by)
    return saved


def export_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), ordered: bool = False) -> DataFrame:
    """Writes ``df`` as a parquet table at ``path`` and returns what was stored.

    An unordered result is returned as the table read back (one write). A
    reader of a parquet folder does not keep row order, so an ``ordered``
    result is materialized first, written from that copy, and the copy returned.
    """
    if ordered:
        saved = materialize(df)
        write_table(saved, path, partition_by)
        return saved
    write_table(df, path, partition_by)
    # The written schema, so partition columns keep their types (folder names
    # alone would read a bigint release id back as int).
    return df.sparkSession.read.schema(df.schema).parquet(path)
