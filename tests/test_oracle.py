"""Every job that plain SQL can state agrees with its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from tessera import jobs
from tessera.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, sf01, name):
    con = duck(sf01)
    assert_same(getattr(jobs, name)(spark, sf01), con, ORACLE_SQL[name])


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    con = duck(odd)
    assert_same(getattr(jobs, name)(spark, odd), con, ORACLE_SQL[name])
