"""Physical plans: no Python evaluation, filters and columns pushed to the scan,
per-partition limits before shuffles, and broadcasts of the small sides only."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from keytally.plans import checks, combined, estimates, parsed, raw
from keytally.sources import tables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


# Jobs that return a plan over the input tables (not a saved result).
LAZY_JOBS = [
    parsed.park_counts_by_release,
    parsed.top_parks_by_release,
    parsed.tree_counts_by_release,
    parsed.distinct_parks_by_release,
    parsed.common_parks_consecutive_releases,
    parsed.parks_in_every_release,
    parsed.park_release_span,
    parsed.park_count_change,
    parsed.all_time_top_parks,
    parsed.park_rows,
    parsed.first_parks_alphabetical,
    parsed.tree_count,
    parsed.park_tree_count,
    parsed.drop_incomplete_rows,
    parsed.unquoted_park_names,
    parsed.park_join_counts,
    parsed.borough_tree_counts,
    parsed.street_top_values,
    checks.column_profile,
    raw.file_line_counts,
    raw.header_free_lines,
    raw.header_check,
    raw.release_ingest_inferred,
    combined.common_parks_all_years,
    combined.park_counts_all_releases,
    estimates.approx_distinct_parks_by_release,
    estimates.approx_distinct_parks,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_in_plan(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_heavy_hitters_run_without_python(spark):
    text = plan(estimates.approx_top_parks(spark, data_dir("sf0.001")))
    assert "approx_top_k" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_raw_jobs_scan_the_lines_once(spark):
    text = plan(raw.ingested(tables.injection_lines(spark, data_dir("sf0.001"))))
    assert text.count("Batched: ") == 1


def test_release_filter_and_columns_reach_the_scan(spark):
    inj = tables.injections(spark, data_dir("sf0.001")).where(F.col("release_id") == parsed.DEFAULT_RELEASE)
    text = plan(parsed.park_records(inj))
    assert "EqualTo(release_id,201601)" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scan == ["ReadSchema: struct<release_id:bigint,line_no:bigint,park_name:string>"]


def test_grouped_counts_aggregate_before_the_shuffle(spark):
    text = plan(parsed.park_counts_by_release(spark, data_dir("sf0.001")))
    assert "partial_count" in text


def test_top_k_limits_each_partition(spark):
    text = plan(parsed.top_parks_by_release(spark, data_dir("sf0.001")))
    assert text.count("WindowGroupLimit") >= 2


def test_raw_lines_are_not_shuffled_to_meet_their_header(spark):
    lines = tables.injection_lines(spark, data_dir("sf0.001"))
    text = plan(raw.ingested(lines))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "Exchange hashpartitioning" not in text


@pytest.mark.parametrize(
    "job", [parsed.all_time_top_parks, parsed.first_parks_alphabetical, parsed.street_top_values]
)
def test_global_top_k_keeps_k_rows_per_partition(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text
