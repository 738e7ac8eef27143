"""Each job agrees with its reference SQL, on the sf0.01 tables and the odd tables."""

import pytest

import compare
from rollbook import jobs
from rollbook.operators import calendars_sql, loads_sql
from rollbook.plans import absence_reports_sql, attendance_sql, audits_sql, presence_sql
from rollbook.sources import reports_sql

MODULES = (absence_reports_sql, attendance_sql, audits_sql, presence_sql, reports_sql, loads_sql, calendars_sql)
QUERIES = {n[:-4].lower(): getattr(m, n) for m in MODULES for n in dir(m) if n.endswith("_SQL")}


@pytest.fixture(scope="module")
def connections(sf001, odd):
    return {"sf0.01": (sf001, compare.duck(sf001)), "odd": (odd, compare.duck(odd))}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, connections, which, name):
    folder, con = connections[which]
    report = compare.diff(getattr(jobs, name)(spark, folder), con, QUERIES[name])
    assert report == "", report
