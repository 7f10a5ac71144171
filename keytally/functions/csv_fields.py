"""Quoted-CSV fields of raw text lines, as JVM column expressions.

A line's fields split at commas outside double quotes; a quote that is never closed
runs to the end of the line. A field that starts with a quote loses it, and its
closing quote if that ends the field, and each doubled quote inside becomes one. An
unquoted empty field is null; a quoted empty field is the empty string. All other
text is kept byte for byte: nothing is trimmed or normalised, and quotes inside a
field that doesn't start with one stay.

These are plain regular-expression expressions, so they run inside whole-stage
code generation. Spark's CSV reader is not used for lines because it reads a
quoted empty field as null, losing the difference between ``""`` and nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The byte-order mark some editors put at the start of a file.
BOM = "\ufeff"
# One field after its leading comma: text without commas or quotes, and stretches from
# a quote to the next one or the end. Nothing is tried twice (possessive repeats), so a
# field's length costs no stack.
_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'
# A stretch between a quote and the next quote (or the end), for field counting.
_QUOTED_STRETCH = r'"[^"]*"?'


def strip_one_cr(c: Column) -> Column:
    """Removes one trailing carriage return (from CRLF files)."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_bom(c: Column) -> Column:
    """Removes a leading byte-order mark (U+FEFF)."""
    return F.when(c.startswith(BOM), c.substr(F.lit(2), F.length(c))).otherwise(c)


def raw_fields(line: Column) -> Column:
    """The line's fields, still quoted as in the file, as ``array<string>``.

    A comma is put before the line so every field match starts at a comma and
    no match is empty; the first field is then found like every other. Most lines have no
    quotes and are simply cut at their commas.
    """
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), found).otherwise(F.split(line, ",", -1))


def decode_field(raw: Column) -> Column:
    """One raw field's value: unquoted and undoubled, '' for ``""``, null for nothing."""
    quotes = F.length(raw) - F.length(F.replace(raw, F.lit('"'), F.lit("")))
    closed = raw.endswith('"') & (quotes % 2 == 0)
    inside = raw.substr(F.lit(2), F.length(raw) - F.when(closed, 2).otherwise(1))
    body = F.replace(inside, F.lit('""'), F.lit('"'))
    return F.when(raw.startswith('"'), body).when(raw == F.lit(""), F.lit(None).cast("string")).otherwise(raw)


def encode_field(value: Column) -> Column:
    """A value as a raw field: nothing for null, ``""`` for '', and in double quotes where
    the text needs them."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    special = value.contains(",") | value.contains('"') | value.contains("\r") | value.contains("\n")
    return F.when(value.isNull(), "").when((value == "") | special, quoted).otherwise(value)


def field_at(fields: Column, position: Column) -> Column:
    """Decoded field at a one-based position; null when the line is shorter or the
    position is missing or not positive."""
    return F.when(position > 0, decode_field(F.try_element_at(fields, position)))


def field_count(line: Column) -> Column:
    """Number of commas outside double quotes, plus one."""
    outside = F.regexp_replace(line, _QUOTED_STRETCH, "")
    return F.size(F.split(outside, ",", -1))


def header_names(header: Column) -> Column:
    """Field names of a header line: without a leading byte-order mark, split at
    every comma."""
    return F.split(strip_bom(header), ",", -1)
