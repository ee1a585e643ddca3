"""Every job with a SQL statement beside it gives the same rows as DuckDB running it over the same tables."""

import importlib
import inspect

import pytest

from conftest import sf_dir
from oracle import assert_same, duck

MODULES = ["cleaning", "hashtags", "metrics", "duplicates", "audience", "activity", "archive", "batches", "streaming", "similarity", "graph", "networks", "warehouse"]


def _cases():
    out = []
    for mod in MODULES:
        try:
            m = importlib.import_module(f"trendlens.plans.{mod}")
        except ImportError:
            continue
        for name, value in inspect.getmembers(m):
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                fn = name[: -len("_SQL")].lower()
                if hasattr(m, fn):
                    out.append(pytest.param(m, fn, value, id=f"{mod}.{fn}"))
    return out


_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(sf_dir(folder))
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,fn,sql", _cases())
def test_matches_its_sql(spark, module, fn, sql, folder):
    df = getattr(module, fn)(spark, sf_dir(folder))
    assert_same(df, _con(folder), sql)
