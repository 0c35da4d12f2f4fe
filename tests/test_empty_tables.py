"""Check that every query handles empty input tables, e.g. after a filter that matches no rows."""

import inspect
from importlib import import_module
from pkgutil import iter_modules

import pytest

from routeloom import queries
from routeloom.schemas import TABLE_SCHEMAS
from tests.building import read_rows, write_tables

MODULES = [
    import_module(f"routeloom.queries.{module_info.name}")
    for module_info in iter_modules(queries.__path__)
]
QUERIES = [
    function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and not module.__name__.endswith("_sql")
]

# These reports derive their rows from options or stored models, so they return rows even on empty input.
EXPECTED_ROW_COUNTS = {
    "break_mismatch_count": 1,
    "check_missing_values": 26,
    "choose_k": 6,
    "fare_limit_sensitivity": 12,
    "feature_correlations": 91,
    "feature_drift": 19,
    "intercluster_distance": 10,
    "refine_saved_model": 95,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, messy_dir) -> str:
    tables = dict.fromkeys(TABLE_SCHEMAS, ()) | {
        "saved_models": read_rows(messy_dir, "saved_models")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_empty_input(spark, empty_dir, query):
    assert len(query(spark, empty_dir).collect()) == EXPECTED_ROW_COUNTS.get(
        query.__name__, 0
    )
