"""Helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def within(value: ColumnOrName, low: Any = None, high: Any = None) -> Column:
    """Check that a value is non-null and within inclusive bounds. Either bound may be omitted."""
    value = as_column(value)
    in_range = value.isNotNull()
    if low is not None:
        in_range &= value >= F.lit(low)
    if high is not None:
        in_range &= value <= F.lit(high)
    return in_range


def index_of(array: ColumnOrName, value: Column | str) -> Column:
    """Return the zero-based index of the first ``value`` in an array, or -1 if absent (``F.get`` then returns null)."""
    return (F.array_position(array, value) - 1).cast("int")
