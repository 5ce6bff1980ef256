"""Parse, validate and deduplicate team game logs, which have one row per team and game."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import within
from courtline.functions.numbers import (
    decimal_number,
    finite_or_null,
    truth_value,
    whole_number,
)
from courtline.functions.times import leading_date
from courtline.operators.relational import first_per_key, parse_columns
from courtline.operators.timeline import number_rows
from courtline.schemas import LOG_COLUMNS, LOG_KEY, STATS, require_columns

# Games on or after this date are held out for the final evaluation.
HOLDOUT_START = date(2025, 4, 14)
GAME_ORDER = ["game_date", "game_id"]
IDENTIFIER_COLUMNS = ["game_id", "game_date", "team", "opp", "home"]

_COLUMNS_BY_PARSER = {
    whole_number: ["game", "tm_score", "opp_score", "home_margin"],
    truth_value: ["home", "ot"],
    decimal_number: STATS,
}


class HoldoutSplit(NamedTuple):
    """Game logs split into modelling, holdout and invalid (missing key, date or opponent) sets."""

    model: DataFrame
    holdout: DataFrame
    invalid: DataFrame


def conform_game_logs(
    raw_logs: DataFrame, since: date | None = None, until: date | None = None
) -> DataFrame:
    """Parse exported text rows into the table schema and deduplicate by key, keeping the lowest ``row_id``.

    Rows with a null key, an invalid date or a date outside the optional inclusive range are dropped first.
    Other unparseable values and missing columns become null.
    """
    require_columns(raw_logs, ["game_date", *LOG_KEY, "row_id"], "game-log lines")
    valid_logs = raw_logs.dropna(subset=LOG_KEY).filter(
        within(leading_date("game_date"), since, until)
    )
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in LOG_COLUMNS
        if name not in raw_logs.columns
    }
    logs = first_per_key(valid_logs, LOG_KEY, ["row_id"]).withColumns(
        {**missing_cols, "game_date": leading_date("game_date")}
    )
    for parser, columns in _COLUMNS_BY_PARSER.items():
        logs = parse_columns(logs, F.array(*columns), parser, columns)
    return logs.select(*LOG_COLUMNS, "row_id")


def has_date_and_opponent() -> Column:
    """Return a predicate for logs with a non-null date and opponent, both required for team history."""
    return F.col("game_date").isNotNull() & F.col("opp").isNotNull()


def split_holdout(logs: DataFrame, holdout_start: date = HOLDOUT_START) -> HoldoutSplit:
    """Split logs into model, holdout and invalid sets. Rows are assigned independently and keep all columns."""
    return HoldoutSplit(
        **{
            name: logs.filter(condition)
            for name, condition in _split_rules(logs, holdout_start).items()
        }
    )


def with_split(logs: DataFrame, holdout_start: date = HOLDOUT_START) -> DataFrame:
    """Add a ``split`` column naming the :func:`split_holdout` set that each row belongs to."""
    labels = [
        F.when(condition, name)
        for name, condition in _split_rules(logs, holdout_start).items()
    ]
    return logs.withColumn("split", F.coalesce(*labels))


def require_side(logs: DataFrame, *, home: bool) -> None:
    """Raise if ``logs`` has no rows for the given side. The scan stops at the first match."""
    require_columns(logs, ["home"], "game logs")
    if logs.filter(F.col("home") == home).isEmpty():
        raise ValueError(f"the game logs have no {'home' if home else 'away'} rows")


def home_games(logs: DataFrame) -> DataFrame:
    """Return one home log per game, breaking ties by the lowest team code."""
    require_columns(logs, [*LOG_KEY, "home"], "game logs")
    return first_per_key(logs.filter("home"), ["game_id"], ["team"])


def with_game_order(games: DataFrame) -> DataFrame:
    """Add ``game_order``, a chronological row number with null dates last."""
    return number_rows(games, GAME_ORDER, "game_order")


def find_revisions(
    incoming: DataFrame, stored: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return score and stat differences between incoming and stored logs, which an insert-only load ignores."""
    compare_cols = ["tm_score", "opp_score", "home_margin", *STATS]
    values = F.array(*compare_cols).cast("array<double>")
    joined = incoming.select(*LOG_KEY, values.alias("incoming_value")).join(
        stored.select(*LOG_KEY, values.alias("stored_value")), LOG_KEY
    )
    unpivoted = joined.withColumn("column_name", F.lit(compare_cols)).select(
        *LOG_KEY,
        F.inline(F.arrays_zip("column_name", "stored_value", "incoming_value")),
    )
    old = finite_or_null("stored_value")
    new = finite_or_null("incoming_value")
    changed = unpivoted.filter(
        (old.isNull() != new.isNull()) | (F.abs(old - new) > tolerance)
    )
    return changed.withColumns({"stored_value": old, "incoming_value": new})


def _split_rules(logs: DataFrame, holdout_start: date) -> dict[str, Column]:
    require_columns(logs, IDENTIFIER_COLUMNS, "game logs")
    is_valid = (
        has_date_and_opponent()
        & F.col("game_id").isNotNull()
        & F.col("team").isNotNull()
    )
    before_cutoff = F.col("game_date") < holdout_start
    return {
        "model": is_valid & before_cutoff,
        "holdout": is_valid & ~before_cutoff,
        "invalid": ~is_valid,
    }
