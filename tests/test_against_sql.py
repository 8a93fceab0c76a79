"""Check that each query with a reference SQL file returns the same rows as that SQL in DuckDB."""

from importlib import import_module
from pathlib import Path

import pytest

import auditlake
from tests.support.compare import assert_matches_sql

PACKAGES = [Path(auditlake.__file__).parent / name for name in ("plans", "reports")]
SQL_FILES = sorted(file for package in PACKAGES for file in package.glob("sql/*.sql"))


def get_query_for_sql_file(sql_file: Path):
    package = sql_file.parent.parent
    modules = [
        import_module(f"auditlake.{package.name}.{file.stem}")
        for file in package.glob("[a-z]*.py")
    ]
    (query,) = {
        getattr(module, sql_file.stem)
        for module in modules
        if hasattr(module, sql_file.stem)
    }
    return query


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda file: file.stem)
def test_query_matches_reference_sql(spark, tables, sql_file):
    result = get_query_for_sql_file(sql_file)(spark, tables)
    assert_matches_sql(result, tables, sql_file.read_text(encoding="utf-8"))
