"""CSV and text readers, and the key operators, on a made-up edge-case file."""

from __future__ import annotations

from pyspark.sql import functions as F

from keytally.operators import compare, frequency, joins, records
from keytally.sources import files, sinks

# Made-up rows with the key at position 6; the blank line and the short row are
# deliberate.
EDGE_CSV = """c0,c1,c2,c3,c4,c5,site
1,"12, rue A",,,,,"ZONE 1, PARC"
2,,,,,,"ZONE 1, PARC"
3,,,,,,ÉRABLE
4,,,,,,ÉRABLE
5,,,,,,Espace
6,,,,,,ESPACE
7,,,,,,
8,,,,,,""
9,,,,,,NA
10,,,,,,"LE ""GRAND"", PARC"
11,,,,,,007

12,short
13,,,,,,ZONE 1
14,,,,,,ZONE 1 (B)
"""

EDGE_COUNT_LINES = [
    "007,1",
    "ESPACE,1",
    "Espace,1",
    'LE "GRAND", PARC,1',
    "NA,1",
    "ZONE 1,1",
    "ZONE 1 (B),1",
    "ZONE 1, PARC,2",
    "ÉRABLE,2",
]


def edge_file(tmp_path, name="edge.csv", text=EDGE_CSV):
    path = tmp_path / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_edge_case_counts(spark, tmp_path):
    df = files.csv_scan(spark, edge_file(tmp_path))
    assert df.columns == ["c0", "c1", "c2", "c3", "c4", "c5", "site"]
    assert frequency.row_count(df).first().n == 14
    assert frequency.present_count(df, "site").first().n == 11
    counts = frequency.value_counts(df, "site")
    top = frequency.top_values(counts, "site", 3).orderBy("rank").collect()
    assert [r.site for r in top] == ["ZONE 1, PARC", "ÉRABLE", "007"]
    lines = [r.value for r in sinks.format_lines(counts.orderBy("site"), ["site", "n"]).collect()]
    assert lines == EDGE_COUNT_LINES


def test_counts_invariants(spark, tmp_path):
    df = files.csv_scan(spark, edge_file(tmp_path))
    counts = frequency.value_counts(df, "site")
    distinct = frequency.distinct_values(df, "site")
    assert frequency.total_of_counts(counts).first().n == frequency.present_count(df, "site").first().n
    assert sorted(r.site for r in counts.collect()) == sorted(r.site for r in distinct.collect())
    again = frequency.value_counts(df.repartition(7), "site")
    assert sorted(counts.collect()) == sorted(again.collect())
    empty = df.where(F.lit(False))
    assert frequency.row_count(empty).first().n == 0
    assert frequency.total_of_counts(frequency.value_counts(empty, "site")).first().n == 0


def test_common_values_symmetric_and_equal_to_join(spark, tmp_path):
    a = files.csv_scan(spark, edge_file(tmp_path))
    b = a.where(F.col("c0").cast("int") % 2 == 0).unionByName(a.where(F.col("c0") == "13"))
    ab = sorted(r.site for r in compare.common_values(a, b, "site").collect())
    ba = sorted(r.site for r in compare.common_values(b, a, "site").collect())
    joined = joins.inner_join(frequency.distinct_values(a, "site"), frequency.distinct_values(b, "site"), "site")
    assert ab == ba == sorted(r.site for r in joined.collect())
    # Missing keys are never shared, though both sides have them.
    assert None not in ab and "" not in ab


def test_header_only_file(spark, tmp_path):
    df = files.csv_scan(spark, edge_file(tmp_path, "head.csv", "c0,site\n"))
    assert frequency.row_count(df).first().n == 0
    assert frequency.present_count(df, "site").first().n == 0
    assert frequency.value_counts(df, "site").count() == 0


def test_quoted_newline_needs_multiline(spark, tmp_path):
    text = 'id,site\n1,"A\nB"\n'
    path = edge_file(tmp_path, "nl.csv", text)
    assert files.csv_scan(spark, path, multi_line=True).count() == 1
    assert files.csv_scan(spark, path).count() == 2


def test_repeated_header_is_a_row_until_dropped(spark, tmp_path):
    text = "id,site\n1,A\nid,site\n2,B\n"
    path = edge_file(tmp_path, "rep.csv", text)
    assert frequency.row_count(files.csv_scan(spark, path)).first().n == 3
    lines = files.drop_header_lines(files.text_scan(spark, path), "id,site")
    assert [r.value for r in lines.collect()] == ["1,A", "2,B"]


def test_keys_stay_strings_unless_typed(spark, tmp_path):
    path = edge_file(tmp_path, "num.csv", "id,site\n1,007\n2,7\n3,10\n")
    as_text = frequency.distinct_values(files.csv_scan(spark, path), "site")
    assert sorted(r.site for r in as_text.collect()) == ["007", "10", "7"]
    typed = files.csv_scan_columns(spark, path, ["id", "site"], ["bigint", "bigint"])
    assert sorted(r.site for r in typed.select("site").distinct().collect()) == [7, 10]
    inferred = files.csv_scan_inferred(spark, path)
    assert dict(inferred.dtypes)["site"] == "int"


def test_projection_and_missing_filters(spark, tmp_path):
    df = files.csv_scan(spark, edge_file(tmp_path))
    picked = records.select_columns(df, ["c0", 6], ["id", "place"])
    assert picked.columns == ["id", "place"]
    assert records.filter_present(df, "site").count() == 11
    # Spark's CSV reader gives null for both the empty and the quoted empty
    # field, so both rows go, as does the short row.
    assert records.drop_missing(df, ["site"]).count() == 11
    # With how="all" the short row stays: its c1 is filled.
    assert records.drop_missing(df, ["c1", "site"], how="all").count() == 12
