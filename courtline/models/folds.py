"""Expanding-window folds for walk-forward validation.

Folds are defined by date ranges rather than row lists. Planning collects only the game count per date,
so its size is bounded by the number of dates, and assigning games to folds requires no shuffle.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.relational import create_small_dataframe
from courtline.schemas import DATE, INT, LONG, make_struct

log = logging.getLogger(__name__)

FOLD_SCHEMA = make_struct(
    fold=INT,
    train_start=DATE,
    train_end=DATE,
    test_start=DATE,
    test_end=DATE,
    n_train=LONG,
    n_test=LONG,
)


@dataclass(frozen=True)
class FoldSettings:
    """Fold count and window sizes. Days count dates with games, not calendar days."""

    n_splits: int = 6
    test_days: int = 30
    min_train_days: int = 240

    def __post_init__(self) -> None:
        if min(self.n_splits, self.test_days, self.min_train_days) < 1:
            raise ValueError(f"all fold settings must be positive, got {self}")


@dataclass(frozen=True)
class Fold:
    """Inclusive date ranges and game counts for one fold's training and test sets."""

    fold: int
    train_start: date
    train_end: date
    test_start: date
    test_end: date
    n_train: int
    n_test: int

    @property
    def trains_on(self) -> Column:
        """Predicate matching this fold's training games."""
        return F.col("game_date") < self.test_start

    @property
    def tests_on(self) -> Column:
        """Predicate matching this fold's test games."""
        return F.col("game_date").between(self.test_start, self.test_end)


def plan_folds(games: DataFrame, settings: FoldSettings = FoldSettings()) -> list[Fold]:
    """Return folds with evenly spaced test windows after the minimum training period.

    Windows may overlap or leave gaps. Logs a warning and returns no folds if there are too few game dates.
    """
    daily_counts = _count_games_by_date(games)
    last_start_index = len(daily_counts) - settings.test_days
    if last_start_index <= settings.min_train_days:
        required_days = settings.min_train_days + settings.test_days + 1
        log.warning(
            "the timeline is too short for folds: %d game dates, %d needed",
            len(daily_counts),
            required_days,
        )
        return []
    start_indices = (
        np.linspace(settings.min_train_days, last_start_index, settings.n_splits)
        .astype(int)
        .tolist()
    )
    return _build_folds(daily_counts, start_indices, settings.test_days)


def plan_gapless_folds(
    games: DataFrame, test_days: int, min_train_days: int
) -> list[Fold]:
    """Return folds that test each date after the first ``min_train_days`` exactly once. The last may be shorter."""
    daily_counts = _count_games_by_date(games)
    return _build_folds(
        daily_counts, range(min_train_days, len(daily_counts), test_days), test_days
    )


def _count_games_by_date(games: DataFrame) -> list[tuple[date, int]]:
    return sorted(
        games.dropna(subset=["game_date"]).groupBy("game_date").count().collect()
    )


def _build_folds(
    daily_counts: Sequence[tuple[date, int]],
    start_indices: Sequence[int],
    test_days: int,
) -> list[Fold]:
    dates = [day for day, _ in daily_counts]
    counts = [count for _, count in daily_counts]
    return [
        Fold(
            fold=fold_number,
            train_start=dates[0],
            train_end=dates[start - 1],
            test_start=dates[start],
            test_end=dates[: start + test_days][-1],
            n_train=sum(counts[:start]),
            n_test=sum(counts[start : start + test_days]),
        )
        for fold_number, start in enumerate(start_indices, 1)
    ]


def create_fold_table(spark: SparkSession, folds: Sequence[Fold]) -> DataFrame:
    """Create a DataFrame with one row per fold."""
    return create_small_dataframe(spark, map(asdict, folds), FOLD_SCHEMA)


def assign_fold_roles(games: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return one row per game and ``fold`` that includes it, with ``fold_role`` set to ``train`` or ``test``."""
    roles = [
        F.struct(
            F.lit(fold.fold),
            F.when(fold.trains_on, "train").when(fold.tests_on, "test"),
        )
        for fold in folds
    ]
    role_array = F.array(*roles).cast("array<struct<fold:int,fold_role:string>>")
    return games.select("*", F.inline(role_array)).filter(
        F.col("fold_role").isNotNull()
    )


def select_test_games(games: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return one row per game and ``fold`` whose test window contains it."""
    fold_numbers = F.array(*(F.when(fold.tests_on, fold.fold) for fold in folds)).cast(
        "array<int>"
    )
    is_test_game = reduce(operator.or_, (fold.tests_on for fold in folds), F.lit(False))
    return (
        games.filter(is_test_game)
        .withColumn("fold", F.explode(fold_numbers))
        .filter(F.col("fold").isNotNull())
    )
