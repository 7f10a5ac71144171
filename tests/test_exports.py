"""Written results: text lines in result order, one folder per release, and
tables that hold exactly the returned rows."""

from __future__ import annotations

import glob
import os

from keytally.plans import checks, parsed, raw
from tests.conftest import data_dir


def read_lines(folder: str) -> list[str]:
    """All lines of the part files of one folder, in part-file name order."""
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, "rb") as f:
            data = f.read().decode("utf-8")
        assert data == "" or data.endswith("\n")
        assert "\r\n" not in data
        out += data.split("\n")[:-1] if data else []
    return out


def text(value) -> str:
    return "None" if value is None else str(value)


def test_park_tree_counts_lines_follow_result(spark, tmp_path):
    out = str(tmp_path / "counts")
    rows = parsed.park_tree_counts(spark, data_dir("odd"), out=out).collect()
    assert rows
    assert read_lines(out) == [f"{r.park},{r.n}" for r in rows]
    # Lines are unquoted; read back by splitting at the last comma.
    assert [tuple(line.rsplit(",", 1)) for line in read_lines(out)] == [(r.park, str(r.n)) for r in rows]


def test_top_parks_lines_in_rank_order(spark, tmp_path):
    out = str(tmp_path / "top")
    rows = parsed.top_parks(spark, data_dir("sf0.01"), out=out).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert read_lines(out) == [f"{r.park},{r.n}" for r in rows]


def test_park_list_and_common_parks_lines(spark, tmp_path):
    for job in (parsed.park_list, parsed.common_parks):
        out = str(tmp_path / job.__name__)
        rows = job(spark, data_dir("odd"), out=out).collect()
        assert read_lines(out) == [r.park for r in rows]


def test_per_release_folders(spark, tmp_path):
    cases = [
        (raw.file_park_counts, lambda r: f"{r.park},{r.n}"),
        (raw.file_park_lists, lambda r: r.park),
        (raw.file_top_parks, lambda r: f"{r.park},{r.n}"),
        (raw.file_common_parks, lambda r: r.park),
    ]
    for job, line in cases:
        out = str(tmp_path / job.__name__)
        rows = job(spark, data_dir("sf0.01"), out=out).collect()
        by_release: dict[int, list[str]] = {}
        for r in rows:
            by_release.setdefault(r.release_id, []).append(line(r))
        folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "release_id=*")))
        assert folders == [f"release_id={k}" for k in sorted(by_release)]
        for release, expected in by_release.items():
            assert read_lines(os.path.join(out, f"release_id={release}")) == expected


def test_file_counts_lines(spark, tmp_path):
    for job in (raw.file_tree_counts, raw.file_present_counts):
        out = str(tmp_path / job.__name__)
        rows = job(spark, data_dir("odd"), out=out).collect()
        assert read_lines(out) == [f"{r.release_id},{r.n}" for r in rows]


def test_record_lines_export_writes_every_row(spark, tmp_path):
    out = str(tmp_path / "lines")
    where = data_dir("odd")
    lines = parsed.record_lines_export(spark, where, out=out)
    inj = spark.read.parquet(os.path.join(where, "injections.parquet"))
    expected = sorted(f"{r.release_id},{r.line_no},{text(r.park_name)}" for r in inj.collect())
    assert sorted(read_lines(out)) == expected
    assert sorted(r.value for r in lines.collect()) == expected


def test_ingest_and_quarantine_tables_are_stored(spark, tmp_path):
    where = data_dir("odd")
    ingest = str(tmp_path / "ingest")
    stored = raw.release_ingest(spark, where, out=ingest)
    assert os.path.isdir(os.path.join(ingest, "release_id=202101"))
    assert stored.count() == spark.read.parquet(ingest).count() > 0
    quarantine = str(tmp_path / "short")
    rows = raw.short_row_quarantine(spark, where, out=quarantine).collect()
    assert rows and all(r.n_fields != r.expected for r in rows)
    assert sorted(tuple(r) for r in spark.read.parquet(quarantine).collect()) == sorted(tuple(r) for r in rows)


def test_typed_read_quarantines_unparsable_values(spark, tmp_path):
    where = data_dir("odd")
    out = str(tmp_path / "typed")
    typed = {(r.release_id, r.line_no): r for r in checks.typed_injections(spark, where, out=out).collect()}
    failures = checks.typed_quarantine(spark, out + "-quarantine").collect()
    assert failures
    for f in failures:
        assert f.raw not in (None, "")
        assert getattr(typed[(f.release_id, f.line_no)], f.column) is None
    # Every null typed value with filled input text is in the quarantine.
    inj = spark.read.parquet(os.path.join(where, "injections.parquet")).dropDuplicates(["release_id", "line_no"])
    seen = {(f.release_id, f.line_no, f.column) for f in failures}
    for r in inj.collect():
        for column in checks.TYPED_COLUMNS:
            value = r[column]
            if value not in (None, "") and getattr(typed[(r.release_id, r.line_no)], column) is None:
                assert (r.release_id, r.line_no, column) in seen
