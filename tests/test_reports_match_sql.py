"""Every report with a result SQL statement returns the same rows as that SQL.

The SQL runs in DuckDB over the same Parquet tables; rows are compared as
multisets with exact decimals.  Both the regular sample store and the odd
store (nulls, repeated rows, repeated keys) are checked.
"""

from __future__ import annotations

import importlib

import pytest

from conftest import sf_dir
from oracle import assert_same_rows, duck
from storelens.sources.tables import load_store

MODULES = ("explore", "quality", "revenue", "products", "customers", "views")


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(f"storelens.plans.{mod_name}")
        for attr in sorted(vars(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, fn, None)):
                    yield pytest.param(mod_name, fn, id=f"{mod_name}.{fn}")


_STORES = {}


def _store(spark, sf):
    if sf not in _STORES:
        _STORES[sf] = (load_store(spark, sf_dir(sf)), duck(sf_dir(sf)))
    return _STORES[sf]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod_name,fn", list(_cases()))
def test_report_matches_result_sql(spark, sf, mod_name, fn):
    mod = importlib.import_module(f"storelens.plans.{mod_name}")
    store, con = _store(spark, sf)
    assert_same_rows(getattr(mod, fn)(store), con, getattr(mod, fn.upper() + "_SQL"))
