"""Data-quality reports against brute-force versions computed here."""

from __future__ import annotations

import os
import re
import unicodedata

import pandas as pd
import pytest

from keytally.plans import parsed, quality
from tests.conftest import data_dir
from tests.oracle import assert_same

PAIRS = sorted((name[: -len("_SQL")].lower(), getattr(quality, name)) for name in dir(quality) if name.endswith("_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, job, sql, folder):
    where = data_dir(folder)
    assert_same(getattr(quality, job)(spark, where), where, sql)


def load(where, name):
    return pd.read_parquet(os.path.join(where, f"{name}.parquet"))


def test_release_lateness_matches_brute_force(spark):
    for folder in ("odd", "sf0.01"):
        where = data_dir(folder)
        inj = load(where, "injections").drop_duplicates(["release_id", "line_no"])
        rel = load(where, "releases")[["release_id", "published_at"]]
        both = inj.merge(rel, on="release_id")
        both["delay"] = (both["loaded_at"] - both["published_at"]).dt.total_seconds() / 86400
        got = {r.release_id: r for r in quality.release_lateness(spark, where).collect()}
        assert sorted(got) == sorted(both["release_id"].unique())
        for release, part in both.groupby("release_id"):
            r = got[release]
            delays = part["delay"].sort_values().to_numpy()
            assert r.n_records == len(part)
            assert r.n_late == int((delays > quality.LATE_AFTER_DAYS).sum())
            assert abs(r.late_share - r.n_late / r.n_records) < 1e-12
            assert abs(r.max_delay_days - delays[-1]) < 1e-6
            # The approximate median is a value of the data near the middle rank.
            rank = (delays <= r.median_delay_days + 1e-9).sum()
            assert abs(rank - len(delays) / 2) <= len(delays) / quality.DELAY_ACCURACY + 2


def spelling_key(name: str) -> str:
    spaced = re.sub(r"\s*,\s*", ", ", name.strip(" "))
    return unicodedata.normalize("NFC", spaced).casefold()


def test_park_name_variants_match_brute_force(spark):
    for folder in ("odd", "sf0.01"):
        where = data_dir(folder)
        inj = load(where, "injections").drop_duplicates(["release_id", "line_no"])
        parks = inj[inj["park_name"].notna() & (inj["park_name"] != "")]
        counts = parks.groupby("park_name").size()
        groups: dict[str, list[str]] = {}
        for name in counts.index:
            groups.setdefault(spelling_key(name), []).append(name)
        expected = []
        for names in groups.values():
            if len(names) > 1:
                first = min(names)
                expected += [(first, n, int(counts[n]), len(names)) for n in names]
        got = [tuple(r) for r in quality.park_name_variants(spark, where).collect()]
        assert got == sorted(expected)


def test_records_of_an_unlisted_release_are_kept(spark, tmp_path):
    where, short = data_dir("odd"), str(tmp_path)
    spark.read.parquet(f"{where}/injections.parquet").write.parquet(f"{short}/injections.parquet")
    spark.read.parquet(f"{where}/releases.parquet").where("release_id <> 201401").write.parquet(f"{short}/releases.parquet")
    late = {r.release_id: r for r in quality.release_lateness(spark, short).collect()}
    want = {r.release_id: r for r in quality.release_lateness(spark, where).collect()}
    assert late.keys() == want.keys() and late[201401].n_records == want[201401].n_records
    assert late[201401].n_late is None and late[201301] == want[201301]
    outliers = {r.years_off: r.n for r in quality.treatment_date_outliers(spark, short).where("release_id = 201401").collect()}
    assert outliers == {None: want[201401].n_records}
    spans = [(r.park, r.n_releases, r.n_trees) for r in parsed.park_release_span(spark, short).collect()]
    assert spans == [(r.park, r.n_releases, r.n_trees) for r in parsed.park_release_span(spark, where).collect()]
