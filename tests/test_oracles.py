"""Every query that has reference SQL agrees with DuckDB over the same tables, small and odd."""

import importlib
import pkgutil

import pytest

import tidemark.plans
import tidemark.streaming
from tests.oracle import assert_same


def _pairs():
    out = []
    for pkg in (tidemark.plans, tidemark.streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{info.name}")
            for name in dir(mod):
                if name.endswith("_SQL") and not name.startswith("_"):
                    fn = getattr(mod, name[:-4].lower(), None)
                    if callable(fn):
                        out.append(pytest.param(fn, getattr(mod, name), id=f"{info.name}.{name[:-4].lower()}"))
    return out


@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_reference_sql_small(spark, small, fn, sql):
    assert_same(fn(spark, small), small, sql, digits=7)


@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_reference_sql_odd(spark, odd, fn, sql):
    assert_same(fn(spark, odd), odd, sql, digits=7)
