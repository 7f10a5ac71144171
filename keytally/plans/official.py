"""Park names of the yearly files matched with the city's official park list.

Names are written in many ways, so they are compared folded: accents composed, lower
case, no white space at the ends or around commas. Records are counted per spelling
first; folding and matching then work on the names, not on the records.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.keys import present_or_null
from keytally.plans.history import all_records
from keytally.sources import sinks, tables
from keytally.sources.tables import PARK

MAX_EDITS = 2
# Unicode's white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def fold(name: str) -> str:
    """The form in which names are compared."""
    return ",".join(part.strip(WHITE_SPACE) for part in unicodedata.normalize("NFC", name).lower().split(","))


def folded(name: Column | str) -> Column:
    """``fold`` as a column expression; null stays null."""

    def run(names: pd.Series) -> pd.Series:
        return names.map(fold, na_action="ignore")

    return F.pandas_udf(run, "string")(name)


def official_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """park_id, official_name, borough (upper case) and the folded name of every park."""
    parks = tables.read_table(spark, data_dir, "parks")
    return parks.select("park_id", "official_name", F.upper("borough_code").alias("borough"), folded("official_name").alias("name"))


def official_park_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated trees per official park in every release, however the park is written.

    Columns: release_id, park_id, official_name, n. Every park has a row for every
    release, with 0 if it had no tree. Of several parks with a name, a record belongs to
    the only one in its borough. Records whose park can't be told are counted in one row
    per release without park_id, so a release's rows add up to all its trees in parks.
    """
    found = all_records(spark, data_dir, [PARK, "borough_code"])
    spellings = found.groupBy("release_id", present_or_null(PARK).alias("park"), F.upper("borough_code").alias("borough")).agg(F.count("*").alias("n"))
    spellings = sinks.materialize(spellings)
    parks = official_parks(spark, data_dir)
    alone = parks.groupBy("name").agg(F.min("park_id").alias("only"), F.count("*").alias("parks")).where("parks = 1").drop("parks")
    in_borough = parks.groupBy("name", "borough").agg(F.min("park_id").alias("nearby"), F.count("*").alias("parks")).where("parks = 1").drop("parks")
    named = spellings.where("park is not null").withColumn("name", folded("park"))
    owned = named.join(alone, "name", "left").join(in_borough, ["name", "borough"], "left")
    counts = owned.select("release_id", F.coalesce("only", "nearby").alias("park_id"), F.lit(None).cast("string").alias("official_name"), "n")

    # One release per yearly file, so the list is short.
    releases = tables.releases(spark, data_dir).select("release_id").union(spellings.select("release_id")).distinct()
    ids = F.array(*[F.lit(row.release_id) for row in releases.collect()]).cast("array<long>")
    nobody = spark.range(1).select(F.lit(None).cast("long").alias("park_id"), F.lit(None).cast("string").alias("official_name"))
    empty = parks.select("park_id", "official_name").union(nobody).select(F.explode(ids).alias("release_id"), "park_id", "official_name", F.lit(0).cast("long").alias("n"))
    return empty.union(counts).groupBy("release_id", "park_id").agg(F.max("official_name").alias("official_name"), F.sum("n").alias("n"))


def _piece(length: Column, number: Column | int, pieces: int) -> Column:
    """Where a piece starts in a name of ``length`` that is cut into equal ones."""
    return F.floor(length * number / pieces).cast("int")


def similar_names(names: DataFrame, known: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of a ``name`` in ``names`` and a ``known`` one in ``known`` that at most
    ``max_edits`` inserted, deleted or replaced characters turn into each other, with the
    fewest ``edits``.

    A known name is cut into one piece more than there may be edits, so one piece is left
    as it was, moved by at most ``max_edits`` places. Names meet in such a piece; this
    finds all pairs without comparing every name with every other.
    """
    pieces = max_edits + 1
    numbers = F.explode(F.array(*[F.lit(n) for n in range(pieces)])).alias("number")
    start, end = _piece(F.col("length"), F.col("number"), pieces), _piece(F.col("length"), F.col("number") + 1, pieces)
    cut = known.select("known", F.length("known").alias("length")).distinct().select("*", numbers)
    cut = cut.withColumn("piece", F.substring("known", start + 1, end - start))
    own = F.length("name")
    lengths = F.explode(F.sequence(F.greatest(own - max_edits, F.lit(0)), own + max_edits)).alias("length")
    tried = names.select("name").distinct().select("name", lengths).select("*", numbers)
    tried = tried.select("*", F.explode(F.sequence(start - max_edits, start + max_edits)).alias("at"))
    tried = tried.where((F.col("at") >= 0) & (F.col("at") + end - start <= own))
    tried = tried.select("name", "length", "number", F.substring("name", F.col("at") + 1, end - start).alias("piece")).distinct()
    pairs = tried.join(cut, ["length", "number", "piece"]).select("name", "known").distinct()
    return pairs.withColumn("edits", F.levenshtein("name", "known", max_edits)).where("edits >= 0")


def park_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For park names that match no official park, the official parks at most two typing
    errors away, so that they can be corrected.

    Columns: name (folded), n (its records in all releases), park_id, official_name,
    edits. A name without such a park has one row with nulls.
    """
    found = all_records(spark, data_dir, [PARK]).groupBy(present_or_null(PARK).alias("park")).agg(F.count("*").alias("n"))
    parks = official_parks(spark, data_dir).withColumnRenamed("name", "known")
    names = found.where("park is not null").groupBy(folded("park").alias("name")).agg(F.sum("n").alias("n"))
    unknown = sinks.materialize(names.join(parks, F.col("name") == F.col("known"), "left_anti"))
    near = similar_names(unknown, parks).join(parks, "known").select("name", "park_id", "official_name", "edits")
    return unknown.join(near, "name", "left").select("name", "n", "park_id", "official_name", "edits")
