"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

import changelake.plans as plans
from changelake.plans import bus, changes, checks, layers, sales, shop, streams
from tests.compare import duckdb_rows, rows

SQL_DIR = Path(plans.__file__).parent / "sql"
MODULES = (shop, sales, changes, layers, checks, bus, streams)


def query_named(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("sql_file", sorted(SQL_DIR.glob("*.sql")), ids=lambda p: p.stem)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, sql_file, folder):
    root = f"{data_dir}/{folder}"
    got = rows(query_named(sql_file.stem)(spark, root).collect())
    want = duckdb_rows(root, sql_file.read_text())
    assert len(got) == len(want)
    assert got == want
