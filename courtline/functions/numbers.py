"""Safe casts that return null for invalid input instead of an error, NaN or a silently wrong value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.columns import ColumnOrName, as_column

_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def decimal_number(text: ColumnOrName) -> Column:
    """Parse text as a finite double. Unlike a plain cast, this rejects ``nan``, ``inf``, ``1f`` and ``0x1p3``."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def integer_or_null(number: ColumnOrName, kind: str) -> Column:
    """Cast a double to the integer type ``kind``; null if it has a fractional part or overflows."""
    number = as_column(number)
    return F.when(number % 1 == 0, number.try_cast(kind))


def whole_number(text: ColumnOrName, kind: str = "smallint") -> Column:
    """Parse text such as ``116`` or ``116.0`` as the integer type ``kind``."""
    text = as_column(text)
    return F.when(
        text.rlike(_DECIMAL_PATTERN), integer_or_null(text.try_cast("double"), kind)
    )


def truth_value(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case. A plain cast also accepts ``n``, ``y`` and ``0``."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized == "true", True).when(normalized == "false", False)


def error_metrics(error: ColumnOrName, prefix: str = "") -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``bias`` aggregates for an error column, ignoring nulls."""
    error = as_column(error)
    return [
        F.avg(F.abs(error)).alias(f"{prefix}mae"),
        F.sqrt(F.avg(error * error)).alias(f"{prefix}rmse"),
        F.avg(error).alias(f"{prefix}bias"),
    ]
