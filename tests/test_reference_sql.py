"""Each query that has reference SQL returns exactly what the SQL returns."""

import os

import pytest

from orderflux.plans import reference_sql
from tests.helpers import assert_same, data_dir, duck, find_job

SQL = reference_sql()


@pytest.fixture(scope="module")
def sf001():
    folder = data_dir("sf0.01")
    return folder, duck(folder)


@pytest.fixture(scope="module")
def odd():
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    folder, con = sf001
    assert_same(find_job(name)(spark, folder), con, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    folder, con = odd
    assert_same(find_job(name)(spark, folder), con, SQL[name])
