"""Margin model features: both teams' recent form and schedule, computed from prior games only.

Played and upcoming games share the same feature definitions to prevent training-serving skew.
Wide projections are written as SQL strings, which Spark parses in a single call.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.naming import extract_game_date, extract_game_teams
from courtline.operators.game_logs import (
    GAME_ORDER,
    HOLDOUT_START,
    IDENTIFIER_COLUMNS,
    has_date_and_opponent,
    split_holdout,
)
from courtline.operators.pruning import with_membership_flag, prune_to_batch
from courtline.operators.relational import first_per_key, join_aggregate
from courtline.operators.timeline import (
    Measure,
    Lag,
    RollingSum,
    CumulativeSum,
    with_window_measures,
)
from courtline.schemas import LABEL, STATS, require_columns
from courtline.storage.scratch import materialize

FORM_STATS = [LABEL, *STATS]
DIFFERENCED_STATS = [LABEL, "ortg", "drtg", "pace"]
SCHEDULE_FEATURES = ["rest_days", "b2b", "games_last4", "games_last6"]
GAME_COLUMNS = ["game_id", "game_date", "team", "opp"]
SIDES = ["home", "away"]

_TEAM_DATE_KEY = ["team", "game_date"]
# Schedule density lookback: the maximum number of prior games, and the window lengths in days ending on game day.
_DENSITY_GAMES = 5
_DENSITY_SPANS = (4, 6)


@dataclass(frozen=True)
class FeatureSettings:
    """Rolling window sizes, stats and holdout cutoff used to build features.

    ``home_margin`` is stored as home minus away on both logs of a game, and by default it is
    averaged as stored. ``team_signed_margin`` uses the team's perspective, so an away win is positive.

    Using a subset of ``stats`` reduces computation but selects the same games, so results stay comparable.
    """

    windows: tuple[int, ...] = (5, 10, 20)
    holdout_start: date = HOLDOUT_START
    team_signed_margin: bool = False
    stats: tuple[str, ...] = tuple(FORM_STATS)

    def __post_init__(self) -> None:
        if (
            not self.windows
            or min(self.windows) < 1
            or len(set(self.windows)) < len(self.windows)
        ):
            raise ValueError(
                f"windows must be distinct positive game counts, got {self.windows}"
            )
        if not set(self.stats) <= set(FORM_STATS):
            raise ValueError(f"stats must be among {FORM_STATS}, got {self.stats}")

    @property
    def side_features(self) -> list[str]:
        """Per-team feature names, without the home or away prefix."""
        return self._features_of(self.stats)

    @property
    def differenced_features(self) -> list[str]:
        """Per-team features that also have a home-minus-away difference feature."""
        return self._features_of(
            [stat for stat in self.stats if stat in DIFFERENCED_STATS]
        )

    @property
    def feature_names(self) -> list[str]:
        """Model input columns. No other column of a feature table may be used as a feature."""
        side_cols = [f"{side}_{name}" for side in SIDES for name in self.side_features]
        return side_cols + [f"diff_{name}" for name in self.differenced_features]

    def _features_of(self, stats: Sequence[str]) -> list[str]:
        return [
            *SCHEDULE_FEATURES,
            *(f"{stat}_roll{n_games}" for n_games in self.windows for stat in stats),
        ]


def build_schedule_features(logs: DataFrame) -> DataFrame:
    """Compute the prior game count, rest days, back-to-back flag and schedule density per team and game."""
    require_columns(logs, GAME_COLUMNS, "game logs")
    valid_logs = logs.filter(has_date_and_opponent()).select(
        "game_id", "team", "game_date"
    )
    history = with_window_measures(
        valid_logs,
        ["team"],
        GAME_ORDER,
        {"earlier": CumulativeSum("1"), **_recent_date_measures(1)},
    )
    prior_games_expr = "CAST(earlier AS INT) AS games_played_before"
    return history.selectExpr(
        *valid_logs.columns, prior_games_expr, *_schedule_sql("INT")
    )


def compute_pregame_form(
    logs: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return the label and the team's pregame features for each log with a date and an opponent.

    ``complete`` is true when the longest window is full and has no missing value in any stat.
    """
    history = _with_history_measures(logs, settings, include_current=False)
    complete_expr = f"gapless_games = {max(settings.windows)} AS complete"
    return history.selectExpr(
        *IDENTIFIER_COLUMNS, LABEL, complete_expr, *_form_sql(settings)
    )


def build_complete_games(
    form: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Pair rows from :func:`compute_pregame_form` into games, keeping those with a label and all features."""
    # Filter on one flag per side instead of ``dropna`` over all features: Catalyst infers a constraint for
    # every combination of aliases in a predicate, so query planning would never finish.
    complete_games = _pair_sides(form, settings).filter(
        f"home.complete AND away.complete AND home.{LABEL} IS NOT NULL"
    )
    return _flatten_features(complete_games, settings, [LABEL])


def build_training_table(
    logs: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return identifiers, label and features for each complete game before the holdout period.

    Holdout logs are filtered out at the scan, before any feature is computed.
    """
    return build_complete_games(
        compute_pregame_form(
            split_holdout(logs, settings.holdout_start).model, settings
        ),
        settings,
    )


def exclude_holdout(
    games: DataFrame, form: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Derive the :func:`build_training_table` result from precomputed features.

    ``form`` is the materialized form of all logs, and ``games`` is its :func:`build_complete_games` output.
    Only games whose logs span the holdout cutoff are rebuilt, since no other pairing can change.
    """
    before_cutoff = F.col("game_date") < settings.holdout_start
    game_flags = form.groupBy("game_id").agg(
        (F.bool_or(before_cutoff) & F.bool_or(~before_cutoff)).alias("straddles")
    )
    boundary_games = materialize(game_flags.filter("straddles"))
    n_boundary = boundary_games.count()
    if not n_boundary:
        return games.filter(before_cutoff)
    games, form = (
        with_membership_flag(
            df.filter(before_cutoff), boundary_games, "game_id", n_boundary, "_again"
        )
        for df in (games, form)
    )
    rebuilt_games = materialize(
        build_complete_games(form.filter("_again").drop("_again"), settings)
    )
    return games.filter("NOT _again").drop("_again").unionByName(rebuilt_games)


def find_upcoming_games(quotes: DataFrame, logs: DataFrame) -> DataFrame:
    """Return games that have quotes but no log yet, with the date and teams parsed from ``game_id``."""
    unplayed_ids = (
        quotes.select("game_id")
        .distinct()
        .join(logs.select("game_id").distinct(), "game_id", "left_anti")
    )
    team, opp = extract_game_teams("game_id")
    parsed_games = unplayed_ids.withColumns(
        {"game_date": extract_game_date("game_id"), "team": team, "opp": opp}
    )
    return parsed_games.dropna()


def build_upcoming_table(
    games: DataFrame, logs: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build the training features for unplayed games, treating each as the next game for both teams.

    Windows are computed only over the last few logs before each upcoming date, not the full history.
    """
    sides_expr = "stack(2, team, opp, true, opp, team, false) AS (team, opp, home)"
    sides = materialize(games.selectExpr("game_id", "game_date", sides_expr))
    lookback_dates = materialize(
        _select_lookback_dates(sides, logs, max(*settings.windows, _DENSITY_GAMES))
    )

    played_dates = lookback_dates.filter("NOT is_upcoming")
    recent_logs = materialize(
        prune_to_batch(logs, played_dates, "game_date").join(
            played_dates, _TEAM_DATE_KEY, "left_semi"
        )
    )
    daily_history = first_per_key(
        _with_history_measures(recent_logs, settings, include_current=True),
        _TEAM_DATE_KEY,
        [F.desc("game_id")],
    )
    history_lookup = daily_history.drop("game_id", "opp", "home").withColumnRenamed(
        "game_date", "last_played"
    )
    form = lookback_dates.filter("is_upcoming").join(
        history_lookup, ["team", "last_played"]
    )

    pregame_form = join_aggregate(sides, form, _TEAM_DATE_KEY).selectExpr(
        *IDENTIFIER_COLUMNS, *_form_sql(settings)
    )
    return _flatten_features(_pair_sides(pregame_form, settings), settings, [])


def _select_lookback_dates(
    upcoming: DataFrame, logs: DataFrame, lookback_games: int
) -> DataFrame:
    """Return each team's upcoming dates with ``last_played``, plus the dates of the prior ``lookback_games`` games.

    This as-of join windows over per-date counts, so window size depends on a team's dates, not its game count.
    """
    played_dates = logs.filter(has_date_and_opponent()).select(
        *_TEAM_DATE_KEY, F.lit(False).alias("is_upcoming")
    )
    daily_counts = (
        played_dates.union(upcoming.select(*_TEAM_DATE_KEY, F.lit(True)))
        .groupBy(*_TEAM_DATE_KEY, "is_upcoming")
        .agg(F.count_if(~F.col("is_upcoming")).alias("games"))
    )
    # Sort upcoming games first within a date to exclude same-day games from their history.
    asc_window = Window.partitionBy("team").orderBy("game_date", F.desc("is_upcoming"))
    desc_window = Window.partitionBy("team").orderBy(F.desc("game_date"), "is_upcoming")
    running_counts = daily_counts.withColumns(
        {
            "games_so_far": F.sum("games").over(asc_window),
            "last_played": F.max(
                F.when(~F.col("is_upcoming"), F.col("game_date"))
            ).over(asc_window),
        }
    )
    count_at_next_upcoming = F.min(
        F.when(F.col("is_upcoming"), F.col("games_so_far"))
    ).over(desc_window)
    offsets = running_counts.withColumn(
        "games_between", count_at_next_upcoming - F.col("games_so_far")
    )
    return offsets.filter(F.col("games_between") < lookback_games).select(
        *_TEAM_DATE_KEY, "is_upcoming", "last_played"
    )


def _recent_date_measures(start_offset: int) -> dict[str, Measure]:
    """Return lag measures for a team's recent game dates, starting ``start_offset`` rows back."""
    return {
        f"date{i}": Lag("game_date", start_offset + i) for i in range(_DENSITY_GAMES)
    }


def _schedule_sql(sql_type: str) -> list[str]:
    dates = f"array({', '.join(f'date{i}' for i in range(_DENSITY_GAMES))})"
    feature_exprs = {
        "rest_days": "datediff(game_date, date0)",
        "b2b": "datediff(game_date, date0) <=> 1",
    }
    for n_days in _DENSITY_SPANS:
        feature_exprs[f"games_last{n_days}"] = (
            f"size(filter({dates}, played -> datediff(game_date, played) < {n_days}))"
        )
    return [
        f"CAST({sql} AS {sql_type}) AS {name}" for name, sql in feature_exprs.items()
    ]


def _with_history_measures(
    logs: DataFrame, settings: FeatureSettings, *, include_current: bool
) -> DataFrame:
    """Add recent game dates and rolling sums to each log with a date and an opponent.

    ``include_current`` controls whether the windows include the current game.
    """
    require_columns(logs, [*IDENTIFIER_COLUMNS, *FORM_STATS], "game logs")
    stat_exprs = {stat: f"double({stat})" for stat in FORM_STATS}
    if settings.team_signed_margin:
        # Logs with a null ``home`` flag use the same margin sign convention as away logs.
        stat_exprs[LABEL] += " * if(home, 1, -1)"
    is_finite = {
        stat: f"abs({sql}) < double('inf')" for stat, sql in stat_exprs.items()
    }
    valid_logs = logs.filter(has_date_and_opponent()).selectExpr(
        *IDENTIFIER_COLUMNS,
        f"double({LABEL}) AS {LABEL}",
        f"if({' AND '.join(is_finite.values())}, 1, 0) AS gapless",
        # Missing values become NaN, which propagates only to the windows containing them and avoids a separate count.
        *(
            f"if({is_finite[stat]}, {stat_exprs[stat]}, double('nan')) AS _{stat}"
            for stat in settings.stats
        ),
    )

    measures = _recent_date_measures(0 if include_current else 1)
    measures["gapless_games"] = RollingSum(
        "gapless", max(settings.windows), include_current
    )
    for n_games in settings.windows:
        measures[f"games{n_games}"] = RollingSum("1", n_games, include_current)
        measures |= {
            f"{stat}_sum{n_games}": RollingSum(f"_{stat}", n_games, include_current)
            for stat in settings.stats
        }
    return with_window_measures(valid_logs, ["team"], GAME_ORDER, measures)


def _form_sql(settings: FeatureSettings) -> list[str]:
    """Build per-team feature SQL over :func:`_with_history_measures` output. Means are null for incomplete windows."""
    mean_exprs = [
        f"if(games{n_games} = {n_games}, nanvl({stat}_sum{n_games} / {n_games}, NULL), NULL) AS {stat}_roll{n_games}"
        for n_games in settings.windows
        for stat in settings.stats
    ]
    return [*_schedule_sql("DOUBLE"), *mean_exprs]


def _pair_sides(form: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return one row per game with ``home`` and ``away`` structs, keeping the lowest team code on each side.

    Grouping avoids a self-join, which would compute the upstream windows twice. Repartition first because a
    game's sides come from different tasks: map-side aggregation would sort every row and combine almost none.
    """
    row_struct = f"struct({', '.join(form.columns)})"
    by_game = form.repartition("game_id").groupBy("game_id")
    return by_game.agg(
        F.expr(f"min_by({row_struct}, if(home, team, NULL)) AS home"),
        F.expr(f"min_by({row_struct}, if(NOT home, team, NULL)) AS away"),
    )


def _flatten_features(
    paired_games: DataFrame, settings: FeatureSettings, result_cols: Sequence[str]
) -> DataFrame:
    return paired_games.selectExpr(
        "game_id",
        *(f"home.{name}" for name in ("game_date", "team", "opp", *result_cols)),
        *(
            f"{side}.{name} AS {side}_{name}"
            for side in SIDES
            for name in settings.side_features
        ),
        *(
            f"home.{name} - away.{name} AS diff_{name}"
            for name in settings.differenced_features
        ),
    )
