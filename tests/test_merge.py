"""The curated table: one row per record, unchanged by re-runs, independent of
merge order and split."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from keytally.plans import combined
from tests.conftest import data_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_is_idempotent_and_order_free(spark, tmp_path):
    where = data_dir("odd")
    first = str(tmp_path / "a")
    table = rows(combined.release_merge(spark, where, out=first))
    keys = {(r[0], r[1]) for r in table}
    assert len(keys) == len(table)
    # Merging everything again, or one release again, adds nothing.
    again = rows(combined.release_merge(spark, where, out=first))
    assert again == table
    one = combined.parsed_for_merge(spark, where).where(F.col("release_id") == 201601)
    combined.merge_into(first, one)
    assert rows(combined.read_merged(spark, first, combined.MERGED_SCHEMA)) == table
    # Raw first, then the parsed releases in two halves, gives the same table.
    second = str(tmp_path / "b")
    combined.merge_into(second, combined.raw_for_merge(spark, where))
    parsed_rows = combined.parsed_for_merge(spark, where)
    combined.merge_into(second, parsed_rows.where(F.col("release_id") >= 201601))
    combined.merge_into(second, parsed_rows.where(F.col("release_id") < 201601))
    assert rows(combined.read_merged(spark, second, combined.MERGED_SCHEMA)) == table


def test_merge_adds_exactly_a_new_release(spark, tmp_path):
    where = data_dir("odd")
    path = str(tmp_path / "t")
    parsed_rows = combined.parsed_for_merge(spark, where)
    combined.merge_into(path, parsed_rows.where(F.col("release_id") != 201901))
    before = combined.read_merged(spark, path, combined.MERGED_SCHEMA).count()
    combined.merge_into(path, parsed_rows.where(F.col("release_id") == 201901))
    after = combined.read_merged(spark, path, combined.MERGED_SCHEMA)
    added = parsed_rows.where(F.col("release_id") == 201901).dropDuplicates(["release_id", "line_no"]).count()
    assert after.count() == before + added


def test_a_stopped_merge_can_be_run_again(spark, tmp_path):
    where, whole, stopped = data_dir("odd"), tmp_path / "whole", tmp_path / "stopped"
    table = rows(combined.release_merge(spark, where, out=str(whole)))
    # A stop while files are moved into place leaves some of them.
    files = sorted(whole.glob("release_id=*/*.parquet"))
    for file in files[::2]:
        (stopped / file.parent.name).mkdir(parents=True, exist_ok=True)
        shutil.copy(file, stopped / file.parent.name)
    left = spark.read.parquet(str(stopped)).count()
    assert 0 < left < len(table)
    assert rows(combined.release_merge(spark, where, out=str(stopped))) == table
    assert all((stopped / file.parent.name / file.name).exists() for file in files[::2])


def test_a_late_record_is_added_alone(spark, tmp_path):
    path, parsed_rows = str(tmp_path / "t"), combined.parsed_for_merge(spark, data_dir("odd"))
    late = parsed_rows.where("release_id = 201601").agg(F.max("line_no")).first()[0]
    combined.merge_into(path, parsed_rows.where(F.col("line_no") != late))
    before = set((tmp_path / "t").glob("release_id=*/*.parquet"))
    combined.merge_into(path, parsed_rows.where("release_id = 201601"))
    added = set((tmp_path / "t").glob("release_id=*/*.parquet")) - before
    assert before and sum(spark.read.parquet(str(file)).count() for file in added) == 1
