"""Records from the raw lines of release files, fields bound by header name.

Line 1 of a release is its header. After one trailing carriage return is
removed from every line, lines after the header that are empty or equal to the
header are not records; every other line is one record, repeats and truncated
lines included. Fields are bound to the header's names, so files that order
their columns differently, or start with a byte-order mark, read alike.

The header of each release is one row, so the header table is broadcast (after
a size check) and joined to the lines without shuffling them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.functions.csv_fields import field_at, field_count, header_names, raw_fields, strip_one_cr
from keytally.operators.joins import checked_broadcast
from keytally.sources.tables import FIELD_NAMES

HEADER_LINE_NO = 1


def _position_column(name: str) -> str:
    return f"_pos_{name}"


def release_headers(lines: DataFrame, fields: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """One row per release that has a line 1.

    Columns: release_id; ``raw_header`` (the line as stored); ``header`` (without
    its carriage return, as lines are compared with it); ``names`` (the field
    names); ``n_names``; and a one-based position per wanted field (0 if absent).
    """
    head = lines.where(F.col("line_no") == HEADER_LINE_NO).select(
        "release_id",
        F.col("value").alias("raw_header"),
        strip_one_cr(F.col("value")).alias("header"),
    )
    head = head.withColumn("names", header_names(F.col("header")))
    head = head.withColumn("n_names", F.size("names"))
    return head.select(
        "release_id",
        "raw_header",
        "header",
        "names",
        "n_names",
        *[F.array_position("names", name).cast("int").alias(_position_column(name)) for name in fields],
    )


def annotate_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every line with its release's header columns and ``_is_record``.

    ``_text`` is the line without its trailing carriage return, ``_fields`` its fields. A line is a
    record when it comes after line 1, is not empty and differs from line 1.
    Releases without a line 1 have no field names, so none of their lines is a
    record. The header table is broadcast after a size check (left join, so no
    line is lost).
    """
    if headers is None:
        headers = release_headers(lines)
    with_text = lines.withColumn("_text", strip_one_cr(F.col("value")))
    # Split before the join: a filter on a field that moves into the join then reads the
    # fields instead of splitting the line again.
    with_text = with_text.withColumn("_fields", raw_fields(F.col("_text")))
    joined = with_text.join(checked_broadcast(headers), "release_id", "left")
    is_record = (
        (F.col("line_no") > HEADER_LINE_NO)
        & (F.col("_text") != F.lit(""))
        & F.col("header").isNotNull()
        & (F.col("_text") != F.col("header"))
    )
    return joined.withColumn("_is_record", is_record)


def record_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """The lines that are records, each with its release's header columns."""
    return annotate_lines(lines, headers).where(F.col("_is_record"))


def field_of(name: str) -> Column:
    """One named field of an annotated line (null when its header lacks it)."""
    return field_at(F.col("_fields"), F.col(_position_column(name)))


def raw_field_of(name: str) -> Column:
    """One named field of an annotated line, still quoted as in the file."""
    position = F.col(_position_column(name))
    return F.when(position > 0, F.try_element_at("_fields", position))


def parse_records(
    lines: DataFrame,
    fields: Sequence[str] = FIELD_NAMES,
    headers: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One string-typed row per record: release_id, line_no, then ``fields``.

    Fields past the header's count are ignored and missing ones are null; an
    unquoted empty field is null and a quoted empty field is ''. ``keep`` names
    extra input columns to carry along (for example ``received_at``).
    """
    if headers is None:
        headers = release_headers(lines, fields)
    recs = record_lines(lines, headers)
    return recs.select(
        "release_id",
        "line_no",
        *[field_of(name).alias(name) for name in fields],
        *keep,
    )


def record_field_counts(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Each record with its field count and its header's: release_id, line_no,
    n_fields, expected, value (as stored)."""
    recs = record_lines(lines, headers)
    return recs.select(
        "release_id",
        "line_no",
        field_count(F.col("_text")).cast("int").alias("n_fields"),
        F.col("n_names").cast("int").alias("expected"),
        "value",
    )


def parse_csv_lines(lines: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Splits a column of CSV lines into named string fields by position.

    The same field rules as the release ingest apply; the other columns are kept.
    """
    fields = raw_fields(F.col(column))
    others = [c for c in lines.columns if c != column]
    return lines.select(
        *others,
        *[field_at(fields, F.lit(i + 1)).alias(name) for i, name in enumerate(names)],
    )
