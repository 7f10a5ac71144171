"""Jobs over the parsed releases agree with the SQL statements of their results, in order."""

from __future__ import annotations

import pytest

from keytally.plans import parsed
from tests.conftest import data_dir
from tests.oracle import assert_same

# Jobs whose result has no defined row order.
UNORDERED = {"park_rows", "drop_incomplete_rows", "unquoted_park_names", "record_lines_export"}

PAIRS = sorted(
    (name[: -len("_SQL")].lower(), getattr(parsed, name)) for name in dir(parsed) if name.endswith("_SQL")
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, job, sql, folder):
    where = data_dir(folder)
    df = getattr(parsed, job)(spark, where)
    assert_same(df, where, sql, ordered=job not in UNORDERED)
