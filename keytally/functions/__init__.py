"""Column expressions shared by the operators and jobs."""

from keytally.functions.csv_fields import (
    BOM,
    decode_field,
    field_at,
    field_count,
    header_names,
    raw_fields,
    strip_bom,
    strip_one_cr,
)
from keytally.functions.keys import as_text, format_line, is_present, present_or_null, unquote

__all__ = [
    "BOM",
    "as_text",
    "decode_field",
    "field_at",
    "field_count",
    "format_line",
    "header_names",
    "is_present",
    "present_or_null",
    "raw_fields",
    "strip_bom",
    "strip_one_cr",
    "unquote",
]
