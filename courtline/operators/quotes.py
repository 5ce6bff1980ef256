"""Convert flat two-sided odds to typed home-side quotes, and filter quotes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import within
from courtline.functions.naming import game_id
from courtline.functions.numbers import decimal_number, finite_or_null
from courtline.functions.text import trimmed
from courtline.functions.times import EASTERN, PACIFIC, day_bounds, instant, local_date
from courtline.operators.relational import first_per_key, union_by_name
from courtline.operators.skew import join_dimension
from courtline.schemas import QUOTE_COLUMNS, SNAPSHOT_TIMES, require_columns

_TIMESTAMP_COLUMNS = [
    *SNAPSHOT_TIMES,
    "feed_time",
    "commence_time",
    "bookmaker_last_update",
]
_TEAM_NAME_COLUMNS = ["home_team", "away_team", "outcome_name"]


def prepare_quotes(
    flat_odds: DataFrame, teams: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the home side of each quote with typed columns and its game log join key (``game_id``, ``team``).

    Games with an unknown team or an unparseable tip-off time have no id and are dropped. ``keep`` lists
    additional input columns to pass through.
    """
    if "feed_time" not in flat_odds.columns:
        flat_odds = flat_odds.withColumn("feed_time", F.lit(None).cast("string"))
    require_columns(
        flat_odds,
        [
            *_TEAM_NAME_COLUMNS,
            *_TIMESTAMP_COLUMNS,
            "bookmaker_key",
            "bookmaker_title",
            "price",
            "point",
        ],
        "flat odds",
    )
    dtypes = dict(flat_odds.dtypes)
    typed_columns = {
        name: instant(name) for name in _TIMESTAMP_COLUMNS if dtypes[name] == "string"
    }
    typed_columns |= {
        name: decimal_number(name) if dtypes[name] == "string" else finite_or_null(name)
        for name in ("price", "point")
    }

    home_quotes = (
        filter_home_outcomes(flat_odds)
        .withColumns(typed_columns)
        .filter(F.col("commence_time").isNotNull())
    )
    game_id_expr = game_id(local_date("commence_time", EASTERN), "team", "opp")
    return (
        with_team_codes(home_quotes, teams)
        .withColumn("game_id", game_id_expr)
        .select(*keep, *QUOTE_COLUMNS)
    )


def with_team_codes(
    games: DataFrame, teams: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``team`` and ``opp`` codes by looking up the already trimmed ``home_team`` and ``away_team`` names."""
    for name_column, code_column in (("home_team", "team"), ("away_team", "opp")):
        code_lookup = teams.select(
            F.col("full_name").alias(name_column), F.col("team").alias(code_column)
        )
        games = join_dimension(games, code_lookup, name_column, how)
    return games


def filter_home_outcomes(flat_odds: DataFrame) -> DataFrame:
    """Trim the three team name columns and keep only the home team's outcomes."""
    return flat_odds.withColumns(
        {name: trimmed(name) for name in _TEAM_NAME_COLUMNS}
    ).filter("outcome_name = home_team")


def tip_off_date() -> Column:
    """Return the Eastern game date of a flat odds row, or null if the tip-off time cannot be parsed."""
    return local_date(instant("commence_time"), EASTERN)


def filter_by_tip_off_date(
    flat_odds: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Filter flat odds by game date. Both bounds are optional and inclusive."""
    return flat_odds.filter(within(tip_off_date(), start_date, end_date))


def filter_by_snapshot_time(
    quotes: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return the quotes whose snapshot time is in ``[start, end)``. Both bounds are optional.

    The timestamp column is compared directly with literals to allow predicate pushdown. Tables
    partitioned by ``snapshot_day`` also get partition pruning.
    """
    snapshot_time = F.col("snapshot_time_pacific")
    in_range = (
        within(snapshot_time, low=start)
        if end is None
        else within(snapshot_time, low=start) & (snapshot_time < end)
    )
    if "snapshot_day" in quotes.columns:
        in_range &= within(
            "snapshot_day",
            *(bound and local_date(F.lit(bound), PACIFIC) for bound in (start, end)),
        )
    return quotes.filter(in_range)


def filter_by_snapshot_date(
    quotes: DataFrame,
    start_date: date | None,
    end_date: date | None,
    time_zone: str = PACIFIC,
) -> DataFrame:
    """Filter quotes by snapshot date in ``time_zone``. Both bounds are optional and inclusive."""
    return filter_by_snapshot_time(quotes, *day_bounds(start_date, end_date, time_zone))


def latest_quotes(odds: DataFrame) -> DataFrame:
    """Return each bookmaker's latest quote for each game, ordered by feed time, then snapshot time.

    Live quotes have no feed time, so any historical quote takes precedence. Quotes after tip-off are included.
    """
    keys = ["game_id", "bookmaker_key", "team"]
    require_columns(odds, [*keys, "snapshot_time_pacific"], "odds")
    time_columns = [
        name for name in ("feed_time", "snapshot_time_pacific") if name in odds.columns
    ]
    return first_per_key(odds, keys, [F.desc_nulls_last(name) for name in time_columns])


def filter_pregame_quotes(quotes: DataFrame) -> DataFrame:
    """Return the bettable quotes: those with a finite ``point`` and a snapshot time before tip-off."""
    require_columns(
        quotes, ["point", "snapshot_time_pacific", "commence_time"], "quotes"
    )
    return quotes.filter(
        finite_or_null("point").isNotNull()
        & (F.col("snapshot_time_pacific") < F.col("commence_time"))
    )


def count_team_names(feeds: Sequence[DataFrame], teams: DataFrame) -> DataFrame:
    """Count each team name in the feeds and look up its code and id. Games with unmapped names are dropped downstream."""
    raw_name = F.explode(F.array("home_team", "away_team")).alias("written")
    raw_name_counts = (
        union_by_name(feed.select(raw_name) for feed in feeds)
        .dropna()
        .groupBy("written")
        .count()
    )
    name_counts = raw_name_counts.groupBy(trimmed("written").alias("team_name")).agg(
        F.sum("count").alias("n_mentions")
    )
    return name_counts.join(
        teams.select(F.col("full_name").alias("team_name"), "team", "team_id"),
        "team_name",
        "left",
    )
