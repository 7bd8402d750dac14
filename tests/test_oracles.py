"""Every job that has reference SQL beside it must match DuckDB on the odd tables
(nulls, repeated rows and repeated keys) and on sf0.001."""

import importlib
import os
import pkgutil

import pytest

import quanta.plans
from tests.oracle import assert_matches


def _cases():
    out = []
    for info in pkgutil.iter_modules(quanta.plans.__path__):
        mod = importlib.import_module(f"quanta.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("fn,sql", _cases())
def test_job_matches_reference_sql(spark, odd, fn, sql):
    assert_matches(fn(spark, odd), sql, odd)


@pytest.mark.parametrize("fn,sql", _cases())
def test_job_matches_reference_sql_small(spark, fn, sql):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert_matches(fn(spark, small), sql, small)
