"""Small helpers for building expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def once(value: Column) -> Column:
    """Wrap an expensive projection so that predicate pushdown does not re-evaluate it.

    Catalyst inlines a projected expression into each filter that it pushes below the projection.
    It cannot do that with the output of a generator.
    """
    return F.explode(F.array(value))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def array_sum(values: Column) -> Column:
    """Sum an array of integers; return 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def split_lines(text: Column) -> Column:
    """Split text into lines on LF only. A trailing LF does not add an empty line."""
    n_trailing_empty = (text.endswith("\n") | (text == "")).cast("int")
    return let(
        F.split(text, "\n"),
        lambda parts: F.slice(parts, 1, F.size(parts) - n_trailing_empty),
    )


def quote_name(name: str) -> str:
    """Quote a column name for SQL, so that dots in it are not parsed as field access."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Format a Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name, such as ``userIdentity.type``."""
    return F.col(quote_name(name))
