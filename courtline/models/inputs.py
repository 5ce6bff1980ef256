"""Model input validation and assembly. Features are listed explicitly, never inferred from a table's columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.schemas import LABEL, require_columns

PREDICTION_COLUMNS = [
    "predictor",
    "fold",
    "game_id",
    "game_date",
    "team",
    LABEL,
    "prediction",
]


class LabelLeakError(ValueError):
    """Raised when the label is included in a model's features."""


def check_features(
    games: DataFrame, features: Sequence[str], label: str = LABEL
) -> None:
    """Raise if ``features`` includes the label or a column missing from ``games``."""
    if label in features:
        raise LabelLeakError(f"the label {label} is among the features")
    require_columns(games, features, "model inputs")


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine columns or SQL expressions into an array of doubles."""
    return F.expr(f"CAST(array({', '.join(columns)}) AS ARRAY<DOUBLE>)")


def with_feature_vector(
    games: DataFrame, features: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Assemble the listed columns into an MLlib vector column named ``features``."""
    check_features(games, features, label)
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        games
    )
