"""Every job that has reference SQL beside it returns the same rows as that
SQL run by DuckDB, on the small tables and on the tables with NULLs,
repeated rows and repeated keys."""

import os

import pytest

from oracle import PLANS_DIR, compare, reference_sql

from hoistline.plans import incidents, inspections, licences, modelling, orders, profiles, registry

JOBS = {}
for module in (incidents, inspections, licences, modelling, orders, profiles, registry):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

SQL_NAMES = sorted(f[:-4] for f in os.listdir(PLANS_DIR) if f.endswith(".sql"))


def test_every_reference_sql_has_a_job():
    assert SQL_NAMES
    missing = [n for n in SQL_NAMES if not callable(JOBS.get(n))]
    assert not missing


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", SQL_NAMES)
def test_job_matches_reference_sql(spark, data_root, tables, name):
    data_dir = os.path.join(data_root, tables)
    ok, message = compare(JOBS[name](spark, data_dir), reference_sql(name), data_dir)
    assert ok, message
