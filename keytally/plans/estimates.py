"""One-pass estimates over the parsed releases, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.keys import is_present
from keytally.operators import records, sketches
from keytally.sources import tables
from keytally.sources.tables import PARK

# A park is reported when it holds at least this share of its release's
# records in a park ...
HEAVY_SUPPORT = 0.01
# ... using sketches that track this many parks per release, which bounds each
# estimate's error by 0.07% of those records.
TRACKED_PARKS = 4000


def approx_distinct_parks_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct parks per release (within a few percent). Columns:
    release_id, est_parks."""
    inj = tables.injections(spark, data_dir)
    return sketches.approx_distinct(inj, PARK, ["release_id"], name="est_parks").orderBy("release_id")


def approx_distinct_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct parks over all releases. Columns: est_parks."""
    return sketches.approx_distinct(tables.injections(spark, data_dir), PARK, name="est_parks")


def approx_top_parks(
    spark: SparkSession, data_dir: str, support: float = HEAVY_SUPPORT, capacity: int = TRACKED_PARKS
) -> DataFrame:
    """Parks holding at least ``support`` of their release's park records, with
    estimated counts. Columns: release_id, park, est_n."""
    inj = tables.injections(spark, data_dir).where(is_present(PARK)).select(*records.RECORD_KEY, PARK)
    recs = records.one_per_record(inj)
    hitters = sketches.heavy_hitters(recs, PARK, ["release_id"], support=support, capacity=capacity)
    out = hitters.select("release_id", F.col(PARK).alias("park"), F.col("est").alias("est_n"))
    return out.orderBy("release_id", F.col("est_n").desc(), "park")
