"""Jobs over the raw release files (``injection_lines``).

Each row of ``injection_lines`` is one physical line of a yearly file. Line 1
is the file's header; after one trailing carriage return is removed, later
lines that are empty or repeat the header are not records, and every other
line is one record (repeats and truncated lines included). Fields are bound by
the header's names. Park names are present when neither null (an unquoted empty
or absent field) nor '' (a quoted empty field), and compare byte for byte.

The header table has one row per release, so it is broadcast after a size
check and no job shuffles the lines to find their header. A release whose
header does not list exactly the expected field names is rejected from ingest.

Report jobs also write their result as text lines (one folder per release
where the report is per release), to ``out`` when given, else to a new folder
under the session's shared storage; the result is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.csv_fields import BOM, header_names, strip_one_cr
from keytally.functions.keys import is_present
from keytally.operators import compare, frequency
from keytally.operators.joins import checked_broadcast, held_in_plan
from keytally.operators.typing import apply_types, infer_types
from keytally.session import fresh_path
from keytally.sources import raw_lines, sinks, tables
from keytally.sources.tables import FIELD_NAMES, PARK

TOP_K = 10

# The lines as records with their fields, in DuckDB SQL: the common part of the
# statements the queries below are checked against.
RECORDS_CTE = r"""
l AS (SELECT release_id, line_no, value,
             CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS text
      FROM injection_lines),
h AS (SELECT release_id, text AS header,
             string_split(CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END, ',') AS names
      FROM l WHERE line_no = 1),
r AS (SELECT l.release_id, l.line_no, l.value, h.names,
             list_transform(regexp_extract_all(',' || l.text, ',("(?:[^"]|"")*(?:"|$)|[^,]*)', 1),
                            lambda f: CASE WHEN starts_with(f, '"')
                                           THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"?$', 1), '""', '"')
                                           WHEN f = '' THEN NULL ELSE f END) AS f
      FROM l JOIN h USING (release_id)
      WHERE l.line_no > 1 AND l.text <> '' AND l.text <> h.header),
rec AS (SELECT release_id, line_no, """ + ", ".join(
    f"f[list_position(names, '{name}')] AS {name}" for name in FIELD_NAMES
) + """ FROM r)
"""


def header_lines(lines: DataFrame) -> DataFrame:
    """Line 1 of every release, read once and then kept in the plan."""
    return held_in_plan(lines.where(F.col("line_no") == raw_lines.HEADER_LINE_NO).select("release_id", "line_no", "value"))


def accepted_release_headers(lines: DataFrame, fields: list[str] = FIELD_NAMES) -> DataFrame:
    """The header table (one row per release) of releases whose header has the
    expected names; lines of other releases find no header and give no record."""
    return raw_lines.release_headers(accepted_headers(header_lines(lines)), fields)


def ingested(lines: DataFrame) -> DataFrame:
    """The records of raw lines as string-typed rows named by each file's header,
    from releases whose header has the expected names. The lines meet their
    header in one broadcast join."""
    return raw_lines.parse_records(lines, headers=accepted_release_headers(lines))


def present_parks(lines: DataFrame) -> DataFrame:
    """release_id and park of every record with a present park name."""
    recs = raw_lines.parse_records(lines, fields=[PARK], headers=accepted_release_headers(lines, [PARK]))
    return recs.where(is_present(PARK)).select("release_id", F.col(PARK).alias("park"))


RELEASE_INGEST_SQL = f"WITH {RECORDS_CTE} SELECT * FROM rec ORDER BY release_id, line_no"


def release_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every record of the raw releases: release_id, line_no and the 13 fields,
    written as a parquet table partitioned by release; returns the stored table."""
    recs = ingested(tables.injection_lines(spark, data_dir))
    return sinks.export_table(recs, out or fresh_path(spark, "release_ingest"), partition_by=["release_id"]).select(
        *recs.columns
    )


FILE_TREE_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT a.release_id, count(rec.line_no) AS n
FROM (SELECT DISTINCT release_id FROM injection_lines) a LEFT JOIN rec USING (release_id)
GROUP BY a.release_id ORDER BY release_id
"""


def file_tree_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Records per raw file (0 with only a header, blank lines or header copies, or
    with a header that is rejected from ingest), also written as 'release_id,n' lines.
    Columns: release_id, n."""
    lines = tables.injection_lines(spark, data_dir)
    annotated = raw_lines.annotate_lines(lines, accepted_release_headers(lines, [PARK]))
    counts = annotated.groupBy("release_id").agg(F.count_if(F.col("_is_record")).alias("n")).orderBy("release_id")
    return sinks.export_lines(counts, out or fresh_path(spark, "file_tree_counts"), ["release_id", "n"])


FILE_PRESENT_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT a.release_id, count(rec.line_no) FILTER (WHERE rec.park_name <> '') AS n
FROM (SELECT DISTINCT release_id FROM injection_lines) a LEFT JOIN rec USING (release_id)
GROUP BY a.release_id ORDER BY release_id
"""


def file_present_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Records per raw file whose park name is present (0 for a file whose header is
    rejected from ingest), also written as 'release_id,n' lines. Columns: release_id, n."""
    lines = tables.injection_lines(spark, data_dir)
    annotated = raw_lines.annotate_lines(lines, accepted_release_headers(lines, [PARK]))
    in_park = F.col("_is_record") & is_present(raw_lines.field_of(PARK))
    counts = annotated.groupBy("release_id").agg(F.count_if(in_park).alias("n")).orderBy("release_id")
    return sinks.export_lines(counts, out or fresh_path(spark, "file_present_counts"), ["release_id", "n"])


FILE_PARK_LISTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT release_id, park_name AS park FROM rec WHERE park_name <> '' ORDER BY release_id, park
"""


def file_park_lists(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct parks per raw file in code-point order, also written one folder
    per release, one park per line. Columns: release_id, park."""
    parks = present_parks(tables.injection_lines(spark, data_dir)).distinct().orderBy("release_id", "park")
    return sinks.export_lines(parks, out or fresh_path(spark, "file_park_lists"), ["park"], partition_by="release_id")


FILE_PARK_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT release_id, park_name AS park, count(*) AS n FROM rec WHERE park_name <> ''
GROUP BY ALL ORDER BY release_id, park
"""


def raw_park_counts(lines: DataFrame) -> DataFrame:
    """Records per (release_id, park) of raw lines, unordered."""
    return frequency.value_counts(present_parks(lines), "park", by=["release_id"])


def file_park_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Records per park in each raw file, ordered, also written one folder per
    release of 'park,n' lines. Columns: release_id, park, n."""
    counts = raw_park_counts(tables.injection_lines(spark, data_dir)).orderBy("release_id", "park")
    path = out or fresh_path(spark, "file_park_counts")
    return sinks.export_lines(counts, path, ["park", "n"], partition_by="release_id")


FILE_TOP_PARKS_SQL = f"""
SELECT * FROM (
  SELECT release_id, CAST(row_number() OVER (PARTITION BY release_id ORDER BY n DESC, park) AS INTEGER) AS rank,
         park, n
  FROM ({FILE_PARK_COUNTS_SQL}))
WHERE rank <= {TOP_K} ORDER BY release_id, rank
"""


def file_top_parks(spark: SparkSession, data_dir: str, k: int = TOP_K, out: str | None = None) -> DataFrame:
    """The ``k`` parks with most records in each raw file, also written one
    folder per release of 'park,n' lines in rank order. Columns: release_id,
    rank, park, n."""
    counts = raw_park_counts(tables.injection_lines(spark, data_dir))
    top = frequency.top_values(counts, "park", k, by=["release_id"]).orderBy("release_id", "rank")
    path = out or fresh_path(spark, "file_top_parks")
    return sinks.export_lines(top, path, ["park", "n"], partition_by="release_id")


FILE_COMMON_PARKS_SQL = f"""
WITH {RECORDS_CTE},
p AS (SELECT DISTINCT rec.release_id, r.year, rec.park_name AS park
      FROM rec JOIN releases r USING (release_id) WHERE rec.park_name <> '')
SELECT c.release_id, b.release_id AS prev_release_id, c.park
FROM p c JOIN p b ON c.park = b.park AND c.year = b.year + 1
ORDER BY release_id, park
"""


def file_common_parks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parks in both a raw file and the raw file of the year before, also written
    one folder per pair (named by the later release), one park per line.
    Columns: release_id, prev_release_id, park."""
    parks = present_parks(tables.injection_lines(spark, data_dir)).distinct()
    pairs = compare.pair_with_previous(parks, tables.releases(spark, data_dir), "park").orderBy("release_id", "park")
    path = out or fresh_path(spark, "file_common_parks")
    return sinks.export_lines(pairs, path, ["park"], partition_by="release_id")


FILE_LINE_COUNTS_SQL = """
SELECT release_id, count(*) FILTER (WHERE line_no <> first_line) AS n
FROM (SELECT release_id, line_no, min(line_no) OVER (PARTITION BY release_id) AS first_line FROM injection_lines)
GROUP BY release_id ORDER BY release_id
"""


def file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines after the first of each raw file. Columns: release_id, n.

    (release_id, line_no) is unique, so this is each file's line count minus one.
    """
    lines = tables.injection_lines(spark, data_dir)
    return lines.groupBy("release_id").agg((F.count(F.lit(1)) - 1).alias("n")).orderBy("release_id")


HEADER_FREE_LINES_SQL = """
SELECT l.release_id, l.line_no, l.value
FROM injection_lines l LEFT JOIN (SELECT release_id, value AS header FROM injection_lines WHERE line_no = 1) h
  USING (release_id)
WHERE h.header IS NULL OR l.value <> h.header
"""


def header_free_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line except copies of its file's line 1 (compared as stored, carriage
    return and byte-order mark included). Columns: release_id, line_no, value."""
    lines = tables.injection_lines(spark, data_dir)
    headers = lines.where(F.col("line_no") == raw_lines.HEADER_LINE_NO).select(
        "release_id", F.col("value").alias("_header")
    )
    joined = lines.join(checked_broadcast(headers), "release_id", "left")
    kept = joined.where(F.col("_header").isNull() | (F.col("value") != F.col("_header")))
    return kept.select("release_id", "line_no", "value")


_EXPECTED_LIST = "[" + ", ".join(f"'{n}'" for n in FIELD_NAMES) + "]"

HEADER_CHECK_SQL = f"""
WITH h AS (
  SELECT release_id, value,
         regexp_replace(regexp_replace(value, '\\r$', ''), '^' || chr(65279), '') AS clean
  FROM injection_lines WHERE line_no = 1),
n AS (SELECT *, string_split(clean, ',') AS names FROM h)
SELECT release_id,
       starts_with(value, chr(65279)) AS has_bom,
       ends_with(value, chr(13)) AS has_cr,
       list_sort(names) = list_sort({_EXPECTED_LIST}) AS same_names,
       names = {_EXPECTED_LIST} AS same_order,
       CAST(nullif(list_position(names, 'park_name'), 0) - 1 AS INTEGER) AS park_position
FROM n ORDER BY release_id
"""


def check_headers(lines: DataFrame, expected: list[str] = FIELD_NAMES) -> DataFrame:
    """Per release with a line 1: has_bom, has_cr, same_names, same_order, park_position.

    The header's names are built once as a column and compared from there, so
    the plan holds one copy of the line clean-up however many checks use it.
    """
    head = lines.where(F.col("line_no") == raw_lines.HEADER_LINE_NO).select(
        "release_id", "value", header_names(strip_one_cr(F.col("value"))).alias("_names")
    )
    names = F.col("_names")
    want = F.array(*[F.lit(n) for n in expected])
    sorted_want = F.array(*[F.lit(n) for n in sorted(expected)])
    position = F.array_position(names, PARK).cast("int")
    return head.select(
        "release_id",
        F.col("value").startswith(BOM).alias("has_bom"),
        F.col("value").endswith("\r").alias("has_cr"),
        (F.sort_array(names) == sorted_want).alias("same_names"),
        (names == want).alias("same_order"),
        F.when(position > 0, position - 1).alias("park_position"),
    )


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw file's header against the expected field names."""
    return check_headers(tables.injection_lines(spark, data_dir)).orderBy("release_id")


def accepted_headers(header_lines: DataFrame, expected: list[str] = FIELD_NAMES) -> DataFrame:
    """The line-1 rows of releases whose header has the expected names."""
    ok = check_headers(header_lines, expected).where(F.col("same_names")).select("release_id")
    heads = header_lines.where(F.col("line_no") == raw_lines.HEADER_LINE_NO)
    return heads.join(checked_broadcast(ok), "release_id", "left_semi")


def ingest_with_headers(lines: DataFrame, header_lines: DataFrame) -> DataFrame:
    """The records of ``lines`` parsed with the headers in ``header_lines``.

    ``lines`` need not hold their release's line 1 (a stream may see it in an
    earlier batch); lines of releases without an accepted header give no row.
    """
    heads = raw_lines.release_headers(accepted_headers(header_lines))
    return raw_lines.parse_records(lines, headers=heads)


SHORT_ROW_QUARANTINE_SQL = f"""
WITH {RECORDS_CTE},
c AS (SELECT r.release_id, r.line_no, r.value,
             CAST(length(regexp_replace(regexp_replace(
                 CASE WHEN ends_with(r.value, chr(13)) THEN left(r.value, length(r.value) - 1) ELSE r.value END,
                 '"[^"]*"?', '', 'g'), '[^,]', '', 'g')) + 1 AS INTEGER) AS n_fields,
             CAST(len(r.names) AS INTEGER) AS expected
      FROM r)
SELECT release_id, line_no, n_fields, expected, value FROM c WHERE n_fields <> expected
ORDER BY release_id, line_no
"""


def short_row_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Records whose field count differs from their header's, written to their
    own table for review. Columns: release_id, line_no, n_fields, expected, value."""
    lines = tables.injection_lines(spark, data_dir)
    counted = raw_lines.record_field_counts(lines, accepted_release_headers(lines))
    odd = counted.where(F.col("n_fields") != F.col("expected")).orderBy("release_id", "line_no")
    return sinks.export_table(odd, out or fresh_path(spark, "short_row_quarantine"), ordered=True)


def release_ingest_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records with each field column given the narrowest type all its
    values fit (bigint, else double, else string).

    The parsed records are stored once as a parquet table in the shared folder; one
    pass over it decides the types, and the typed result reads it again, so the lines
    are parsed only once.
    """
    recs = sinks.export_table(ingested(tables.injection_lines(spark, data_dir)), fresh_path(spark, "inferred"))
    return apply_types(recs, infer_types(recs, FIELD_NAMES))
