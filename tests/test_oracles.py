"""Every job that has a SQL statement of its result agrees with DuckDB on the same tables."""

import pytest

from tests.compare import assert_same, duck
from sparktab.plans import listings, passengers, scores, uploads

MODULES = [passengers, scores, listings, uploads]


def _pairs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and callable(getattr(mod, attr[:-4].lower(), None)):
                out.append((mod, attr[:-4].lower(), getattr(mod, attr)))
    return out


PAIRS = _pairs()


def test_statements_found():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("mod,name,sql", PAIRS, ids=[p[1] for p in PAIRS])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, mod, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(mod, name)(spark, data_dir), duck(data_dir, sql))
