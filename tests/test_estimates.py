"""Estimates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keytally.operators import sketches
from keytally.plans import estimates, parsed
from tests.conftest import data_dir


def exact_distinct(spark, where):
    return {r.release_id: r.n_parks for r in parsed.distinct_parks_by_release(spark, where).collect()}


def test_distinct_parks_within_five_percent(spark):
    for folder in ("sf0.01", "odd"):
        where = data_dir(folder)
        exact = exact_distinct(spark, where)
        est = {r.release_id: r.est_parks for r in estimates.approx_distinct_parks_by_release(spark, where).collect()}
        assert est.keys() == exact.keys()
        for release, n in exact.items():
            assert abs(est[release] - n) <= 0.05 * n
        total = parsed.all_time_park_counts(spark, where).count()
        (whole,) = estimates.approx_distinct_parks(spark, where).collect()
        assert abs(whole.est_parks - total) <= 0.05 * total


def test_distinct_estimate_ignores_repeated_rows(spark):
    inj = spark.read.parquet(os.path.join(data_dir("odd"), "injections.parquet"))
    once = sketches.approx_distinct(inj, "park_name").first()[0]
    thrice = sketches.approx_distinct(inj.unionByName(inj).unionByName(inj), "park_name").first()[0]
    assert once == thrice


def check_heavy(spark, where, support=0.01, capacity=4000):
    exact = parsed.park_counts(spark.read.parquet(os.path.join(where, "injections.parquet"))).collect()
    totals: dict[int, int] = {}
    counts: dict[tuple, int] = {}
    for r in exact:
        totals[r.release_id] = totals.get(r.release_id, 0) + r.n
        counts[(r.release_id, r.park)] = r.n
    rows = estimates.approx_top_parks(spark, where, support=support, capacity=capacity).collect()
    got = {(r.release_id, r.park): r.est_n for r in rows}
    for (release, park), n in counts.items():
        p = totals[release]
        if n >= 0.01 * p:
            assert (release, park) in got
        if (release, park) in got:
            assert n >= 0.005 * p
            assert abs(got[(release, park)] - n) <= 0.001 * p
    order = [(r.release_id, -r.est_n, r.park) for r in rows]
    assert order == sorted(order)


def test_heavy_parks_bounds(spark):
    check_heavy(spark, data_dir("sf0.01"))
    check_heavy(spark, data_dir("odd"))


def test_heavy_hitters_tight_capacity_against_brute_force(spark):
    # Made-up occurrences: one item holds a third of the rows, the rest a long tail.
    items = ["hot"] * 3000 + [f"tail{i % 700}" for i in range(6000)] + ["warm"] * 400
    pdf = pd.DataFrame({"g": [i % 2 for i in range(len(items))], "item": items})
    df = spark.createDataFrame(pdf).repartition(5)
    capacity = 150
    got = {(r.g, r.item): r for r in sketches.heavy_hitters(df, "item", ["g"], support=0.05, capacity=capacity).collect()}
    exact = pdf.groupby(["g", "item"]).size()
    per_group = pdf.groupby("g").size()
    for (g, item), n in exact.items():
        total = per_group[g]
        if n >= 0.05 * total:
            assert (g, item) in got
        if (g, item) in got:
            est = got[(g, item)].est
            assert n <= est <= n + sketches.heavy_error(capacity) * total
            assert got[(g, item)].n_total == total


def test_heavy_hitters_without_groups(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 500, "a").otherwise(F.concat(F.lit("b"), F.col("id"))).alias("k"))
    rows = sketches.heavy_hitters(df, "k", support=0.1, capacity=60).collect()
    assert [(r.k, r.n_total) for r in rows] == [("a", 1000)]
    assert 500 <= rows[0].est <= 500 + 1000 * sketches.heavy_error(60)
    with pytest.raises(ValueError):
        sketches.heavy_hitters(df, "k", support=0.1, capacity=20)
