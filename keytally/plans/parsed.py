"""Jobs over the parsed releases (``injections``).

Each job is a function of ``(spark, data_dir)`` that reads the tables of a data
folder and returns a lazy DataFrame; single-release jobs take the release as a
parameter. Rows equal in (release_id, line_no) are replayed copies of one
record, so counting jobs keep one row per record first. A park is present when
``park_name`` is neither null nor ''; names compare byte for byte and sort in
code-point order (Spark's binary string order), so case, spacing and accent
variants are distinct parks.

Jobs whose result is a report also write it as text lines, the way the project
prints results: to ``out`` when given, else to a new folder under the session's
shared storage. The result is computed once, written from that copy, and the
copy returned.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.keys import is_present, unquote
from keytally.operators import compare, frequency, records
from keytally.operators.joins import join_small
from keytally.session import fresh_path
from keytally.sources import sinks, tables
from keytally.sources.tables import PARK

# The 2016 release, the one the park report is written about, and the release
# of the year before, which it is compared with.
DEFAULT_RELEASE = 201601
PREVIOUS_RELEASE = 201501
TOP_K = 10
HEAD_K = 25


def park_records(injections: DataFrame) -> DataFrame:
    """One row per record located in a park: release_id, line_no, park_name."""
    located = injections.where(is_present(PARK)).select("release_id", "line_no", PARK)
    return records.one_per_record(located)


def park_counts(injections: DataFrame) -> DataFrame:
    """Records per (release_id, park), unordered."""
    return frequency.value_counts(park_records(injections), PARK, by=["release_id"], alias="park")


def release_park_counts(injections: DataFrame, release_id: int) -> DataFrame:
    """Records per park of one release, unordered."""
    one = injections.where(F.col("release_id") == release_id)
    return frequency.value_counts(park_records(one), PARK, alias="park")


# ---- one release -----------------------------------------------------------

TREE_COUNT_SQL = f"""
SELECT count(*) AS n
FROM (SELECT DISTINCT release_id, line_no FROM injections WHERE release_id = {DEFAULT_RELEASE})
"""


def tree_count(spark: SparkSession, data_dir: str, release_id: int = DEFAULT_RELEASE) -> DataFrame:
    """Number of records of one release, in a park or not. Columns: n."""
    inj = tables.injections(spark, data_dir)
    one = inj.where(F.col("release_id") == release_id).select("release_id", "line_no")
    return frequency.row_count(records.one_per_record(one))


PARK_TREE_COUNT_SQL = f"""
SELECT count(*) AS n
FROM (SELECT DISTINCT release_id, line_no FROM injections
      WHERE release_id = {DEFAULT_RELEASE} AND park_name <> '')
"""


def park_tree_count(spark: SparkSession, data_dir: str, release_id: int = DEFAULT_RELEASE) -> DataFrame:
    """Number of records of one release located in a park. Columns: n."""
    inj = tables.injections(spark, data_dir).where(F.col("release_id") == release_id)
    return frequency.row_count(park_records(inj))


PARK_LIST_SQL = f"""
SELECT DISTINCT park_name AS park FROM injections
WHERE release_id = {DEFAULT_RELEASE} AND park_name <> ''
ORDER BY park
"""


def park_list(
    spark: SparkSession, data_dir: str, release_id: int = DEFAULT_RELEASE, out: str | None = None
) -> DataFrame:
    """Distinct parks of one release in code-point order, also written one park
    per line. Columns: park."""
    inj = tables.injections(spark, data_dir).where(F.col("release_id") == release_id)
    parks = frequency.distinct_values(inj, PARK, alias="park").orderBy("park")
    return sinks.export_lines(parks, out or fresh_path(spark, "park_list"), ["park"])


PARK_TREE_COUNTS_SQL = f"""
SELECT park_name AS park, count(*) AS n
FROM (SELECT DISTINCT release_id, line_no, park_name FROM injections
      WHERE release_id = {DEFAULT_RELEASE} AND park_name <> '')
GROUP BY park_name ORDER BY park
"""


def park_tree_counts(
    spark: SparkSession, data_dir: str, release_id: int = DEFAULT_RELEASE, out: str | None = None
) -> DataFrame:
    """Records per park of one release, ordered by park, also written as
    'park,n' lines. Columns: park, n."""
    inj = tables.injections(spark, data_dir)
    counts = release_park_counts(inj, release_id).orderBy("park")
    return sinks.export_lines(counts, out or fresh_path(spark, "park_tree_counts"), ["park", "n"])


TOP_PARKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, park) AS INTEGER) AS rank, park, n
FROM ({PARK_TREE_COUNTS_SQL})
ORDER BY n DESC, park LIMIT {TOP_K}
"""


def top_parks(
    spark: SparkSession, data_dir: str, release_id: int = DEFAULT_RELEASE, k: int = TOP_K, out: str | None = None
) -> DataFrame:
    """The ``k`` parks of one release with most records: count descending, then
    park; also written as 'park,n' lines in rank order. Columns: rank, park, n."""
    inj = tables.injections(spark, data_dir)
    top = frequency.top_values(release_park_counts(inj, release_id), "park", k).orderBy("rank")
    return sinks.export_lines(top, out or fresh_path(spark, "top_parks"), ["park", "n"])


COMMON_PARKS_SQL = f"""
SELECT park_name AS park FROM injections WHERE release_id = {DEFAULT_RELEASE} AND park_name <> ''
INTERSECT
SELECT park_name AS park FROM injections WHERE release_id = {PREVIOUS_RELEASE} AND park_name <> ''
ORDER BY park
"""


def common_parks(
    spark: SparkSession,
    data_dir: str,
    release_a: int = DEFAULT_RELEASE,
    release_b: int = PREVIOUS_RELEASE,
    out: str | None = None,
) -> DataFrame:
    """Parks present in both releases, in code-point order, also written one park
    per line. Columns: park."""
    inj = tables.injections(spark, data_dir)
    shared = compare.keys_in_groups(inj, PARK, "release_id", [release_a, release_b], alias="park").orderBy("park")
    return sinks.export_lines(shared, out or fresh_path(spark, "common_parks"), ["park"])


PARK_JOIN_COUNTS_SQL = f"""
WITH c AS (
  SELECT release_id, park_name AS park, count(*) AS n
  FROM (SELECT DISTINCT release_id, line_no, park_name FROM injections WHERE park_name <> '')
  GROUP BY ALL)
SELECT a.park, a.n AS n_a, b.n AS n_b
FROM c a JOIN c b ON a.park = b.park
WHERE a.release_id = {DEFAULT_RELEASE} AND b.release_id = {PREVIOUS_RELEASE}
ORDER BY park
"""


def park_join_counts(
    spark: SparkSession, data_dir: str, release_a: int = DEFAULT_RELEASE, release_b: int = PREVIOUS_RELEASE
) -> DataFrame:
    """Per park present in both releases, its count in each. Columns: park, n_a, n_b.

    The two frequency tables are joined on the park; each has one row per park,
    so the join has no skew whatever the parks' sizes.
    """
    inj = tables.injections(spark, data_dir)
    a = release_park_counts(inj, release_a).withColumnRenamed("n", "n_a")
    b = release_park_counts(inj, release_b).withColumnRenamed("n", "n_b")
    return a.join(b, "park").select("park", "n_a", "n_b").orderBy("park")


FIRST_PARKS_ALPHABETICAL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY park) AS INTEGER) AS position, park
FROM ({PARK_LIST_SQL}) ORDER BY park LIMIT {HEAD_K}
"""


def first_parks_alphabetical(
    spark: SparkSession, data_dir: str, release_id: int = DEFAULT_RELEASE, k: int = HEAD_K
) -> DataFrame:
    """The first ``k`` parks of one release in code-point order. Columns: position, park."""
    inj = tables.injections(spark, data_dir).where(F.col("release_id") == release_id)
    parks = frequency.distinct_values(inj, PARK, alias="park")
    return frequency.sorted_head(parks, "park", k).orderBy("position")


# ---- every release ---------------------------------------------------------

PARK_COUNTS_BY_RELEASE_SQL = """
SELECT release_id, park_name AS park, count(*) AS n
FROM (SELECT DISTINCT release_id, line_no, park_name FROM injections WHERE park_name <> '')
GROUP BY ALL ORDER BY release_id, park
"""


def park_counts_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per park for every release. Columns: release_id, park, n."""
    return park_counts(tables.injections(spark, data_dir)).orderBy("release_id", "park")


TOP_PARKS_BY_RELEASE_SQL = f"""
SELECT * FROM (
  SELECT release_id, CAST(row_number() OVER (PARTITION BY release_id ORDER BY n DESC, park) AS INTEGER) AS rank,
         park, n
  FROM ({PARK_COUNTS_BY_RELEASE_SQL}))
WHERE rank <= {TOP_K} ORDER BY release_id, rank
"""


def top_parks_by_release(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` parks with most records in every release. Columns: release_id,
    rank, park, n."""
    counts = park_counts(tables.injections(spark, data_dir))
    return frequency.top_values(counts, "park", k, by=["release_id"]).orderBy("release_id", "rank")


TREE_COUNTS_BY_RELEASE_SQL = """
SELECT release_id, count(*) AS n_trees, count(*) FILTER (WHERE park_name <> '') AS n_in_park
FROM (SELECT DISTINCT release_id, line_no, park_name FROM injections)
GROUP BY release_id ORDER BY release_id
"""


def tree_counts_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release, its records and those located in a park. Columns: release_id,
    n_trees, n_in_park."""
    inj = tables.injections(spark, data_dir).select("release_id", "line_no", PARK)
    recs = records.one_per_record(inj)
    return frequency.counts_by(recs, ["release_id"], PARK, total="n_trees", present="n_in_park").orderBy("release_id")


DISTINCT_PARKS_BY_RELEASE_SQL = """
SELECT release_id, count(DISTINCT CASE WHEN park_name <> '' THEN park_name END) AS n_parks
FROM injections GROUP BY release_id ORDER BY release_id
"""


def distinct_parks_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parks per release (0 when none). Columns: release_id, n_parks."""
    inj = tables.injections(spark, data_dir)
    return frequency.distinct_count(inj, PARK, ["release_id"], name="n_parks").orderBy("release_id")


COMMON_PARKS_CONSECUTIVE_RELEASES_SQL = """
WITH p AS (SELECT DISTINCT i.release_id, r.year, i.park_name AS park
           FROM injections i JOIN releases r USING (release_id) WHERE i.park_name <> '')
SELECT c.release_id, b.release_id AS prev_release_id, c.park
FROM p c JOIN p b ON c.park = b.park AND c.year = b.year + 1
ORDER BY release_id, park
"""


def common_parks_consecutive_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every release, the parks it shares with the release of the year before.
    Columns: release_id, prev_release_id, park."""
    inj = tables.injections(spark, data_dir)
    parks = frequency.distinct_values(inj, PARK, by=["release_id"], alias="park")
    pairs = compare.pair_with_previous(parks, tables.releases(spark, data_dir), "park")
    return pairs.orderBy("release_id", "park")


PARKS_IN_EVERY_RELEASE_SQL = """
SELECT park_name AS park FROM injections WHERE park_name <> ''
GROUP BY park_name
HAVING count(DISTINCT release_id) = (SELECT count(DISTINCT release_id) FROM injections)
ORDER BY park
"""


def parks_in_every_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parks present in every release of the table. Columns: park."""
    inj = tables.injections(spark, data_dir)
    return compare.keys_in_all_groups(inj, PARK, "release_id", alias="park").orderBy("park")


PARK_RELEASE_SPAN_SQL = f"""
SELECT c.park, min(r.year) AS first_year, max(r.year) AS last_year,
       count(*) AS n_releases, sum(c.n)::BIGINT AS n_trees
FROM ({PARK_COUNTS_BY_RELEASE_SQL}) c LEFT JOIN releases r USING (release_id)
GROUP BY c.park ORDER BY park
"""


def park_release_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per park: first and last year present, releases present, records in all.
    Columns: park, first_year, last_year, n_releases, n_trees. A release that isn't in the
    list of releases counts without a year."""
    counts = park_counts(tables.injections(spark, data_dir))
    years = tables.releases(spark, data_dir).select("release_id", "year")
    per = join_small(counts, years, "release_id", "left")
    span = per.groupBy("park").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_releases"),
        F.sum("n").alias("n_trees"),
    )
    return span.orderBy("park")


PARK_COUNT_CHANGE_SQL = f"""
WITH c AS (SELECT p.*, r.year FROM ({PARK_COUNTS_BY_RELEASE_SQL}) p JOIN releases r USING (release_id))
SELECT a.release_id, b.release_id AS prev_release_id, a.park, a.n, b.n AS prev_n, a.n - b.n AS change
FROM c a JOIN c b ON a.park = b.park AND a.year = b.year + 1
ORDER BY release_id, park
"""


def park_count_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """For parks present in a release and the year before, both counts and the
    change. Columns: release_id, prev_release_id, park, n, prev_n, change."""
    counts = park_counts(tables.injections(spark, data_dir))
    pairs = compare.pair_with_previous(counts, tables.releases(spark, data_dir), "park", values=["n"])
    return pairs.withColumn("change", F.col("n") - F.col("prev_n")).orderBy("release_id", "park")


ALL_TIME_PARK_COUNTS_SQL = """
SELECT park_name AS park, count(*) AS n
FROM (SELECT DISTINCT release_id, line_no, park_name FROM injections WHERE park_name <> '')
GROUP BY park_name ORDER BY park
"""


def all_time_park_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Records per park over all releases (a tree counts once per release), also
    written as 'park,n' lines. Columns: park, n."""
    recs = park_records(tables.injections(spark, data_dir))
    counts = frequency.value_counts(recs, PARK, alias="park").orderBy("park")
    return sinks.export_lines(counts, out or fresh_path(spark, "all_time_park_counts"), ["park", "n"])


ALL_TIME_TOP_PARKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, park) AS INTEGER) AS rank, park, n
FROM ({ALL_TIME_PARK_COUNTS_SQL}) ORDER BY n DESC, park LIMIT {TOP_K}
"""


def all_time_top_parks(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` parks with most records over all releases. Columns: rank, park, n."""
    recs = park_records(tables.injections(spark, data_dir))
    counts = frequency.value_counts(recs, PARK, alias="park")
    return frequency.top_values(counts, "park", k).orderBy("rank")


# ---- other keys ------------------------------------------------------------

BOROUGH_TREE_COUNTS_SQL = """
SELECT release_id, borough_code, count(*) AS n
FROM (SELECT DISTINCT release_id, line_no, borough_code FROM injections WHERE borough_code <> '')
GROUP BY ALL ORDER BY release_id, borough_code
"""


def borough_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per borough code in every release. Columns: release_id, borough_code, n."""
    inj = tables.injections(spark, data_dir)
    located = inj.where(is_present("borough_code")).select("release_id", "line_no", "borough_code")
    counts = frequency.value_counts(records.one_per_record(located), "borough_code", by=["release_id"])
    return counts.orderBy("release_id", "borough_code")


STREET_TOP_VALUES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, street) AS INTEGER) AS rank, street, n
FROM (SELECT street, count(*) AS n
      FROM (SELECT DISTINCT release_id, line_no, street FROM injections WHERE street <> '')
      GROUP BY street)
ORDER BY n DESC, street LIMIT {TOP_K}
"""


def street_top_values(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` streets with most records over all releases. Columns: rank, street, n."""
    inj = tables.injections(spark, data_dir)
    located = inj.where(is_present("street")).select("release_id", "line_no", "street")
    counts = frequency.value_counts(records.one_per_record(located), "street")
    return frequency.top_values(counts, "street", k).orderBy("rank")


# ---- row filters and projections -------------------------------------------

PARK_ROWS_SQL = "SELECT * FROM injections WHERE park_name <> ''"


def park_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows located in a park, unchanged (copies stay copies); all columns."""
    return records.filter_present(tables.injections(spark, data_dir), PARK)


DROP_INCOMPLETE_ROWS_SQL = "SELECT * FROM injections WHERE species IS NOT NULL AND park_name IS NOT NULL"


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that have both a species and a park name (null is missing, '' is not)."""
    return records.drop_missing(tables.injections(spark, data_dir), ["species", PARK], how="any")


UNQUOTED_PARK_NAMES_SQL = """
SELECT DISTINCT release_id, line_no,
       CASE WHEN length(park_name) >= 2 AND starts_with(park_name, '"') AND ends_with(park_name, '"')
            THEN substr(park_name, 2, length(park_name) - 2) ELSE park_name END AS park_name
FROM injections
"""


def unquoted_park_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, the park name without one pair of enclosing double quotes.
    Columns: release_id, line_no, park_name."""
    inj = tables.injections(spark, data_dir).select("release_id", "line_no", PARK)
    recs = records.one_per_record(inj)
    return recs.select("release_id", "line_no", unquote(PARK).alias(PARK))


RECORD_LINES_EXPORT_SQL = """
SELECT concat(CAST(release_id AS VARCHAR), ',', CAST(line_no AS VARCHAR), ',', coalesce(park_name, 'None')) AS value
FROM injections
"""


def record_lines_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every row as a 'release_id,line_no,park_name' line (nulls as None,
    unquoted), written as headerless LF-terminated text files; returns the lines
    as read back. Columns: value."""
    inj = tables.injections(spark, data_dir)
    path = out or fresh_path(spark, "record_lines")
    sinks.write_lines(inj, path, ["release_id", "line_no", PARK])
    # A field may hold a carriage return, which doesn't end a line here.
    return spark.read.option("lineSep", "\n").text(path)

