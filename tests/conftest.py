"""Fixtures for all tests."""

from tests.support.fixtures import (
    crowded_tables,
    given_tables,
    made_up_tables,
    name,
    spark,
    tables,
    wide_tables,
)

__all__ = [
    "crowded_tables",
    "given_tables",
    "made_up_tables",
    "name",
    "spark",
    "tables",
    "wide_tables",
]
