"""Data-quality reports over the parsed releases: late deliveries and park-name
spellings that probably mean the same park."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.functions.keys import is_present
from keytally.functions.parsing import parse_date
from keytally.operators import frequency, records
from keytally.operators.joins import join_small
from keytally.plans import parsed
from keytally.sources import tables

# A record is late when it reached the table more than this many days after its
# release was published.
LATE_AFTER_DAYS = 7
# Relative error of the approximate median delay (a bounded sketch per release).
DELAY_ACCURACY = 10_000


def release_lateness(spark: SparkSession, data_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per release: records, how many arrived more than ``late_after_days`` after
    publication, their share, and the median and largest delay in days.
    Columns: release_id, n_records, n_late, late_share, median_delay_days,
    max_delay_days. Of a release that isn't in the list of releases only the records are
    counted; the rest is null.

    The delay of each record is its arrival minus its release's publication; the
    release list is broadcast after a size check. The median is approximate
    (a fixed-size sketch per release), so a release of any size costs the same.
    """
    inj = tables.injections(spark, data_dir).select(*records.RECORD_KEY, "loaded_at")
    published = tables.releases(spark, data_dir).select("release_id", "published_at")
    recs = join_small(records.one_per_record(inj), published, "release_id", "left")
    delay = (F.unix_micros("loaded_at") - F.unix_micros("published_at")) / F.lit(86_400_000_000.0)
    per = recs.groupBy("release_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum((delay > late_after_days).cast("int")).alias("n_late"),
        F.percentile_approx(delay, 0.5, DELAY_ACCURACY).alias("median_delay_days"),
        F.max(delay).alias("max_delay_days"),
    )
    out = per.withColumn("late_share", F.col("n_late") / F.col("n_records"))
    return out.select(
        "release_id", "n_records", "n_late", "late_share", "median_delay_days", "max_delay_days"
    ).orderBy("release_id")


def name_key(c):
    """The spelling-insensitive form of a park name: outer spaces removed, one
    space after each comma and none before, compared without regard to case
    and with composed and decomposed accents equal (ICU collation)."""
    spaced = F.regexp_replace(F.trim(c), r"\s*,\s*", ", ")
    return F.collate(spaced, "UNICODE_CI")


def park_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Park names that differ only in case, outer spaces, spacing around commas
    or accent composition, grouped. Columns: name_group (the group's first
    spelling in code-point order), park, n (records over all releases),
    n_variants. Only groups with two or more spellings.

    The distinct names and their counts are computed first (partial aggregation
    folds a hot park to one row per task), so the grouping of spellings works on
    the park list, not on the records.
    """
    counts = parsed.park_counts(tables.injections(spark, data_dir)).groupBy("park").agg(F.sum("n").alias("n"))
    keyed = counts.withColumn("_key", name_key(F.col("park")))
    group = Window.partitionBy("_key")
    grouped = keyed.select(
        F.min("park").over(group).alias("name_group"),
        "park",
        F.col("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).over(group).alias("n_variants"),
    )
    return grouped.where(F.col("n_variants") > 1).orderBy("name_group", "park")



TREATMENT_DATE_OUTLIERS_SQL = r"""
WITH d AS (
  SELECT DISTINCT release_id, line_no,
    CASE WHEN regexp_full_match(treated_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?')
           THEN TRY_CAST(try_strptime(left(treated_on, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(treated_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN TRY_CAST(try_strptime(treated_on, '%d/%m/%Y') AS DATE) END AS treated
  FROM injections),
o AS (SELECT d.release_id, CAST(year(d.treated) - r.year AS INTEGER) AS years_off
      FROM d LEFT JOIN releases r USING (release_id))
SELECT release_id, years_off, count(*) AS n FROM o WHERE years_off IS NULL OR years_off <> 0
GROUP BY ALL ORDER BY release_id, years_off NULLS LAST
"""


def treatment_date_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release, records whose treatment date falls in another year than the
    release's, by how many years off (negative: earlier). Records without a
    readable date, or of a release whose year isn't known, are counted with ``years_off`` null. Columns: release_id,
    years_off, n.

    The release years are broadcast after a size check; the count is a grouped
    aggregate with a partial step.
    """
    inj = tables.injections(spark, data_dir).select(*records.RECORD_KEY, "treated_on")
    years = tables.releases(spark, data_dir).select("release_id", "year")
    recs = join_small(records.one_per_record(inj), years, "release_id", "left")
    off = (F.year(parse_date(F.col("treated_on"))) - F.col("year")).alias("years_off")
    counted = recs.select("release_id", off).where(F.col("years_off").isNull() | (F.col("years_off") != 0))
    per = counted.groupBy("release_id", "years_off").agg(F.count(F.lit(1)).alias("n"))
    return per.orderBy("release_id", F.col("years_off").asc_nulls_last())


SPECIES_COUNTS_BY_PARK_SQL = """
SELECT release_id, park_name AS park, species, count(*) AS n
FROM (SELECT DISTINCT release_id, line_no, park_name, species FROM injections
      WHERE park_name <> '' AND species <> '')
GROUP BY ALL ORDER BY release_id, park, species
"""


def park_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (park, species) in every release, both present, in no order."""
    inj = tables.injections(spark, data_dir)
    both = inj.where(is_present("park_name") & is_present("species"))
    recs = records.one_per_record(both.select(*records.RECORD_KEY, "park_name", "species"))
    return frequency.value_counts(recs.withColumnRenamed("park_name", "park"), "species", by=["release_id", "park"])


def species_counts_by_park(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (park, species) in every release, both present. Columns:
    release_id, park, species, n."""
    return park_species_counts(spark, data_dir).orderBy("release_id", "park", "species")


PARK_SPECIES_DIVERSITY_SQL = f"""
WITH c AS ({SPECIES_COUNTS_BY_PARK_SQL.replace("ORDER BY release_id, park, species", "")}),
r AS (SELECT *, row_number() OVER (PARTITION BY release_id, park ORDER BY n DESC, species) AS k FROM c)
SELECT release_id, park, count(*) AS n_species, sum(n)::BIGINT AS n_trees,
       max(CASE WHEN k = 1 THEN species END) AS top_species,
       max(CASE WHEN k = 1 THEN n END) / sum(n) AS top_share
FROM r GROUP BY release_id, park ORDER BY release_id, park
"""


def park_species_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per park and release: how many species its trees belong to, how many trees,
    the most common species (ties: first in code-point order) and its share.
    Columns: release_id, park, n_species, n_trees, top_species, top_share.

    Built on the (park, species) frequency table, one row per pair, so a park
    with a third of all trees is one group of a few species rows.
    """
    counts = park_species_counts(spark, data_dir)
    per = counts.groupBy("release_id", "park").agg(
        F.count(F.lit(1)).alias("n_species"),
        F.sum("n").alias("n_trees"),
        F.min_by("species", F.struct((-F.col("n")).alias("m"), F.col("species").alias("s"))).alias("top_species"),
        F.max("n").alias("top_n"),
    )
    out = per.withColumn("top_share", F.col("top_n") / F.col("n_trees"))
    return out.select("release_id", "park", "n_species", "n_trees", "top_species", "top_share").orderBy(
        "release_id", "park"
    )
