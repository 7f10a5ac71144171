"""Data-checking jobs over the parsed releases: column profiles and typed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators import profile, records
from keytally.operators.typing import apply_types, parse_failures
from keytally.session import fresh_path
from keytally.sources import sinks, tables
from keytally.sources.tables import FIELD_NAMES, PARK

_PROFILE_INPUT = f"WITH d AS (SELECT DISTINCT release_id, line_no, {', '.join(FIELD_NAMES)} FROM injections)\n"
COLUMN_PROFILE_SQL = _PROFILE_INPUT + "\nUNION ALL\n".join(
    f"""SELECT release_id, '{c}' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {c} = '') AS n_empty, count(DISTINCT nullif({c}, '')) AS n_distinct,
       CAST(max(length(nullif({c}, ''))) AS INTEGER) AS max_chars
FROM d GROUP BY release_id"""
    for c in FIELD_NAMES
) + "\nORDER BY release_id, \"column\""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release and file field: records, nulls, empty strings, distinct other
    values and their longest length. Columns: release_id, column, n_rows, n_null,
    n_empty, n_distinct, max_chars."""
    recs = records.one_per_record(tables.injections(spark, data_dir).select(*records.RECORD_KEY, *FIELD_NAMES))
    return profile.column_profile(recs, ["release_id"], FIELD_NAMES).orderBy("release_id", "column")


# The stated types of the columns the typed table keeps.
TYPED_COLUMNS = {"dbh_cm": "double", "x": "double", "y": "double", "treated_on": "date"}

TYPED_INJECTIONS_SQL = r"""
SELECT DISTINCT release_id, line_no, park_name,
  CASE WHEN regexp_full_match(dbh_cm, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dbh_cm AS DOUBLE) END AS dbh_cm,
  CASE WHEN regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?') THEN CAST(x AS DOUBLE) END AS x,
  CASE WHEN regexp_full_match(y, '-?[0-9]+(\.[0-9]+)?') THEN CAST(y AS DOUBLE) END AS y,
  CASE WHEN regexp_full_match(treated_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(try_strptime(left(treated_on, 10), '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(treated_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN TRY_CAST(try_strptime(treated_on, '%d/%m/%Y') AS DATE) END AS treated_on
FROM injections
"""


def typed_injections(
    spark: SparkSession, data_dir: str, out: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """One row per record with park_name and typed dbh_cm, x, y (double) and
    treated_on (date), written as a table; every filled value that did not
    convert goes to a quarantine table (release_id, line_no, column, raw).
    Returns the typed table. Columns: release_id, line_no, park_name, dbh_cm, x,
    y, treated_on."""
    inj = tables.injections(spark, data_dir).select(*records.RECORD_KEY, PARK, *TYPED_COLUMNS)
    typed = apply_types(records.one_per_record(inj), TYPED_COLUMNS)
    base = out or fresh_path(spark, "typed_injections")
    failures = parse_failures(inj, TYPED_COLUMNS).distinct()
    sinks.write_table(failures, quarantine or f"{base}-quarantine")
    return sinks.export_table(typed, base, partition_by=["release_id"]).select(*typed.columns)


def typed_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table a typed read wrote. Columns: release_id, line_no,
    column, raw."""
    return spark.read.parquet(path).select("release_id", "line_no", F.col("column"), "raw")
