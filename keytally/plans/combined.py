"""Jobs over all twelve releases: the parsed ones and the raw files together.

Parsed releases come from ``injections`` (replayed copies removed by record
key); raw releases come from ``injection_lines`` through the header-bound
ingest. The two hold different releases, so their results are unions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.operators import compare, frequency
from keytally.operators.merge import read_merged, upsert
from keytally.operators.records import RECORD_KEY, one_per_record
from keytally.plans import parsed, raw
from keytally.session import fresh_path
from keytally.sources import tables
from keytally.sources.tables import FIELD_NAMES, PARK

PARK_COUNTS_ALL_RELEASES_SQL = f"""
WITH {raw.RECORDS_CTE}
SELECT release_id, park, n FROM (
  SELECT release_id, park_name AS park, count(*) AS n
  FROM (SELECT DISTINCT release_id, line_no, park_name FROM injections WHERE park_name <> '')
  GROUP BY ALL
  UNION ALL
  SELECT release_id, park_name AS park, count(*) AS n FROM rec WHERE park_name <> '' GROUP BY ALL)
ORDER BY release_id, park
"""


def all_park_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (release_id, park) of every release, unordered."""
    from_parsed = parsed.park_counts(tables.injections(spark, data_dir))
    from_raw = raw.raw_park_counts(tables.injection_lines(spark, data_dir))
    return from_parsed.unionByName(from_raw)


def park_counts_all_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per park per release over all releases. Columns: release_id, park, n."""
    return all_park_counts(spark, data_dir).orderBy("release_id", "park")


COMMON_PARKS_ALL_YEARS_SQL = f"""
WITH {raw.RECORDS_CTE},
p AS (SELECT DISTINCT x.release_id, r.year, x.park FROM (
        SELECT release_id, park_name AS park FROM injections WHERE park_name <> ''
        UNION ALL SELECT release_id, park_name FROM rec WHERE park_name <> '') x
      JOIN releases r USING (release_id))
SELECT c.release_id, b.release_id AS prev_release_id, c.park
FROM p c JOIN p b ON c.park = b.park AND c.year = b.year + 1
ORDER BY release_id, park
"""


def common_parks_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every release, the parks it shares with the release of the year before,
    parsed or raw. Columns: release_id, prev_release_id, park."""
    from_parsed = frequency.distinct_values(tables.injections(spark, data_dir), PARK, by=["release_id"], alias="park")
    from_raw = raw.present_parks(tables.injection_lines(spark, data_dir)).distinct()
    parks = from_parsed.unionByName(from_raw)
    pairs = compare.pair_with_previous(parks, tables.releases(spark, data_dir), "park")
    return pairs.orderBy("release_id", "park")


MERGED_COLUMNS = [*RECORD_KEY, *FIELD_NAMES, "source"]
MERGED_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in RECORD_KEY]
    + [T.StructField(c, T.StringType()) for c in [*FIELD_NAMES, "source"]]
)

RELEASE_MERGE_SQL = f"""
WITH {raw.RECORDS_CTE}
SELECT DISTINCT release_id, line_no, {", ".join(FIELD_NAMES)}, 'parsed' AS source FROM injections
UNION ALL
SELECT *, 'raw' AS source FROM rec
"""


def parsed_for_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed releases' rows in the curated layout, each record once."""
    inj = one_per_record(tables.injections(spark, data_dir).select(*RECORD_KEY, *FIELD_NAMES))
    return inj.withColumn("source", F.lit("parsed"))


def raw_for_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw releases' records in the curated layout."""
    recs = raw.ingested(tables.injection_lines(spark, data_dir))
    return recs.select(*RECORD_KEY, *FIELD_NAMES, F.lit("raw").alias("source"))


def merge_into(table: str, batch: DataFrame) -> None:
    """Adds those of a batch of curated rows (one per record) that the table at
    ``table`` lacks."""
    upsert(batch.select(*MERGED_COLUMNS), table, RECORD_KEY, partition_by="release_id")


def release_merge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Upserts the parsed and the raw releases into one curated table keyed by
    (release_id, line_no) and returns the table. Columns: release_id, line_no,
    the 13 fields, source.

    Running it again on the same ``out`` adds no rows.
    """
    path = out or fresh_path(spark, "release_merge")
    merge_into(path, parsed_for_merge(spark, data_dir))
    merge_into(path, raw_for_merge(spark, data_dir))
    return read_merged(spark, path, MERGED_SCHEMA)
