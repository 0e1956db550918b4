"""Jobs that DuckDB SQL can state exactly, compared row for row."""

import pytest

from poststream.plans import clusters, feed, index, log, sentiment
from poststream.plans.sql import oracle_queries
from tests.oracle import duck_rows, multiset

PLANS = [feed, index, log, sentiment, clusters]
SQL = oracle_queries()


def _job(name):
    for m in PLANS:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_equals_sql(spark, data_root, name, scale):
    d = str(data_root / scale)
    cols, expected = duck_rows(d, SQL[name])
    df = _job(name)(spark, d)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = multiset(df.collect())
    want = multiset(expected)
    assert got == want, (name, list((got - want).items())[:5], list((want - got).items())[:5])
