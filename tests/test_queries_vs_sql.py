"""Every query that has SQL beside it returns exactly what the SQL returns."""

import importlib

import pytest

from tests.conftest import assert_same_rows, data_dir, duck

MODULES = ["aggregates", "calendar", "changes", "deliveries", "loads", "marts", "orders", "profiles", "relations", "reports", "streams",
           "upkeep"]

CASES = []
for _m in MODULES:
    _mod = importlib.import_module(f"lakeloom.plans.{_m}")
    for _name in sorted(dir(_mod)):
        if _name.endswith("_SQL") and hasattr(_mod, _name[:-4].lower()):
            CASES.append((_m, _name[:-4].lower()))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf(request):
    return request.param


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
def test_query_matches_sql(spark, sf, con, module, query):
    mod = importlib.import_module(f"lakeloom.plans.{module}")
    df = getattr(mod, query)(spark, data_dir(sf))
    assert_same_rows(df, con, getattr(mod, query.upper() + "_SQL"))
