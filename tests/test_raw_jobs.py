"""Jobs over the raw release lines agree with the SQL statements of their results, in order."""

from __future__ import annotations

import pytest

from keytally.plans import raw
from tests.conftest import data_dir
from tests.oracle import assert_same

# Jobs whose result has no defined row order.
UNORDERED = {"release_ingest", "header_free_lines"}

PAIRS = sorted((name[: -len("_SQL")].lower(), getattr(raw, name)) for name in dir(raw) if name.endswith("_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, job, sql, folder):
    where = data_dir(folder)
    df = getattr(raw, job)(spark, where)
    assert_same(df, where, sql, ordered=job not in UNORDERED)


def test_release_with_other_header_names_is_rejected(spark):
    # Made-up lines: release 1 has the expected names (in another order), release 2
    # names its park field differently and must not be ingested.
    names = ["borough_code", "borough", "site_type", "civic_no", "street", "side", "park_name", "species",
             "dbh_cm", "treated_on", "product", "y", "x"]
    other = [("parc" if n == "park_name" else n) for n in names]
    record = ",".join(["OED", "B", "Parc", "1", "rue", "N", '"A, PARC"', "F", "27", "2020-05-01", "P", "2", "1"])
    rows = [
        (1, 1, ",".join(names)), (1, 2, record), (1, 3, ""), (1, 4, ",".join(names)),
        (2, 1, ",".join(other)), (2, 2, record),
    ]
    lines = spark.createDataFrame(
        [(r, n, None, v) for r, n, v in rows], "release_id bigint, line_no bigint, received_at timestamp, value string"
    )
    checks = {r.release_id: r for r in raw.check_headers(lines).collect()}
    assert checks[1].same_names and not checks[1].same_order and checks[1].park_position == 6
    assert not checks[2].same_names and checks[2].park_position is None
    got = raw.ingested(lines).collect()
    assert [(r.release_id, r.line_no, r.park_name, r.x, r.y) for r in got] == [(1, 2, "A, PARC", "1", "2")]
