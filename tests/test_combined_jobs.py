"""Jobs over parsed and raw releases together, and the data checks, agree with
the SQL statements of their results."""

from __future__ import annotations

import pytest

from keytally.plans import checks, combined
from tests.conftest import data_dir
from tests.oracle import assert_same

# Jobs whose result has no defined row order.
UNORDERED = {"release_merge", "typed_injections"}

PAIRS = sorted(
    (name[: -len("_SQL")].lower(), module, getattr(module, name))
    for module in (combined, checks)
    for name in dir(module)
    if name.endswith("_SQL")
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,module,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, job, module, sql, folder):
    where = data_dir(folder)
    df = getattr(module, job)(spark, where)
    assert_same(df, where, sql, ordered=job not in UNORDERED)
