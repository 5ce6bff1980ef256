"""Team form for exploratory analysis: per-log means that tolerate missing values and short histories.

Unlike the model features, these tables keep games with incomplete history. They also include each game's
own results, so models must select their inputs by name to avoid label leakage.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from courtline.functions.numbers import finite_or_null
from courtline.functions.times import season_of
from courtline.operators.features import SIDES
from courtline.operators.game_logs import GAME_ORDER, require_side
from courtline.operators.pruning import with_membership_flag
from courtline.operators.relational import nullify_non_finite
from courtline.operators.skew import has_hot_key, shuffle_partition_count
from courtline.operators.timeline import (
    Measure,
    Lag,
    RollingSum,
    CumulativeSum,
    with_window_measures,
)
from courtline.schemas import LABEL, LOG_KEY, require_columns
from courtline.storage.scratch import materialize

REST_FEATURES = ["rest_days", "back_to_back", "games_played_before"]

_NON_STAT_COLUMNS = {"game", "season", "page_id", "row_id", "row_no", LABEL}
_INT_BITS, _LONG_BITS = 31, 63


@dataclass(frozen=True)
class FormSettings:
    """Rolling and expanding mean settings. ``stats`` defaults to all numeric columns except the label and ids."""

    windows: tuple[int, ...] = (5, 10, 20)
    min_count: int = 3
    stats: tuple[str, ...] | None = None
    expanding: bool = True

    def __post_init__(self) -> None:
        if min((self.min_count, *self.windows)) < 1:
            raise ValueError("windows and min_count must be positive")

    @property
    def means(self) -> dict[str, int | None]:
        """Mapping of column suffix to window size in games, or ``None`` for an expanding window."""
        return {f"roll{n_games}_mean": n_games for n_games in self.windows} | (
            {"exp_mean": None} if self.expanding else {}
        )

    def stats_of(self, logs: DataFrame) -> Sequence[str]:
        """Return the columns of ``logs`` to average."""
        if self.stats is not None:
            return self.stats
        return [
            f.name
            for f in logs.schema
            if isinstance(f.dataType, NumericType) and f.name not in _NON_STAT_COLUMNS
        ]


def feature_prefix(stat: str) -> str:
    """Normalise a stat name to a feature name prefix, e.g. ``FT/FGA`` to ``ft_fga``."""
    return "_".join(re.findall(r"[a-z0-9]+", stat.lower()))


def team_form(logs: DataFrame, settings: FormSettings = FormSettings()) -> DataFrame:
    """Add rest features and stat means over the team's prior games to each log. Windows span seasons."""
    stats = settings.stats_of(logs)
    require_columns(logs, [*LOG_KEY, "game_date", *stats], "game logs")
    measures: dict[str, Measure] = {
        "_previous_date": Lag("game_date"),
        "_earlier": CumulativeSum("1"),
    }
    feature_exprs = [
        "datediff(game_date, _previous_date) AS rest_days",
        "datediff(game_date, _previous_date) <=> 1 AS back_to_back",
        "CAST(_earlier AS INT) AS games_played_before",
    ]
    for suffix, n_games in settings.means.items():
        measures |= _packed_counts(
            stats, suffix, n_games, _count_bits(n_games, settings)
        )
    for stat_index, stat in enumerate(stats):
        for suffix, n_games in settings.means.items():
            name, bit_width = f"{feature_prefix(stat)}_{suffix}", _count_bits(
                n_games, settings
            )
            word_index, slot = divmod(stat_index, _LONG_BITS // bit_width)
            count_expr = f"(shiftright(_counts{word_index}_{suffix}, {slot * bit_width}) & {2**bit_width - 1})"
            measures[f"_sum_{name}"] = _sum_measure(f"`{stat}`", n_games)
            feature_exprs.append(_mean_sql(name, settings.min_count, count_expr))
    history = with_window_measures(
        nullify_non_finite(logs), ["team"], GAME_ORDER, measures
    )
    return history.selectExpr(*(f"`{name}`" for name in logs.columns), *feature_exprs)


def compute_game_form(
    logs: DataFrame, settings: FormSettings = FormSettings()
) -> DataFrame:
    """Return one home log per game, with both teams' :func:`team_form` features prefixed by side."""
    require_side(logs, home=True)
    require_side(logs, home=False)
    require_columns(
        logs, [*LOG_KEY, "game_date", *settings.stats_of(logs)], "game logs"
    )
    can_colocate = "opp" in logs.columns and not any(
        has_hot_key(logs, [name]) for name in ("team", "opp")
    )
    form = team_form(
        (
            logs.repartition(shuffle_partition_count(logs), "team")
            if can_colocate
            else logs
        ),
        settings,
    )
    log_cols = [f"`{name}`" for name in logs.columns]
    features = form.columns[len(log_cols) :]

    def get_earliest_log(condition: str) -> Column:
        return F.expr(
            f"min_by(log, if({condition}, struct(isnull(log.game_date), log.game_date, log.team), NULL))"
        )

    sides = form.dropna(subset=["home"]).selectExpr(
        "game_id", "team AS place", "struct(*) AS log"
    )
    by_game = (
        _colocate_game_sides(sides, logs).groupBy("place", "game_id")
        if can_colocate
        else sides.groupBy("game_id")
    )
    paired_games = by_game.agg(
        get_earliest_log("log.home").alias("home"),
        get_earliest_log("NOT log.home").alias("away"),
    )
    return paired_games.dropna(subset=["home"]).selectExpr(
        *(f"home.{name}" for name in log_cols),
        *(f"{side}.`{name}` AS {side}_{name}" for side in SIDES for name in features),
    )


def _colocate_game_sides(sides: DataFrame, logs: DataFrame) -> DataFrame:
    """Colocate each game's rows. ``sides`` is partitioned by ``place``, which initially holds the team.

    Form rows are several times wider than logs, so only away rows are shuffled, to their opponent's partition.
    If a game's logs disagree on the home team, all of its rows are partitioned by game id instead.
    """
    home_team = F.when(F.col("home"), F.col("team")).otherwise(F.col("opp"))
    home_teams = (
        logs.dropna(subset=["home"])
        .select("game_id", home_team.alias("host"))
        .repartition("game_id")
    )
    game_flags = home_teams.groupBy("game_id").agg(
        F.expr("count(host) = count(*) AND min(host) = max(host) AS is_agreed")
    )
    conflicts = materialize(game_flags.filter("NOT is_agreed"))
    flagged = with_membership_flag(
        sides, conflicts, "game_id", conflicts.count(), "is_disputed"
    )

    is_local = F.col("log.home") & ~F.col("is_disputed")
    shuffle_rows = flagged.filter(~is_local).withColumn(
        "place", F.expr("if(is_disputed, string(game_id), string(log.opp))")
    )
    local_rows = flagged.filter(is_local).withColumn(
        "place", F.col("place").cast("string")
    )
    return local_rows.drop("is_disputed").union(
        shuffle_rows.drop("is_disputed").repartition(
            shuffle_partition_count(logs), "place"
        )
    )


def compute_season_to_date(logs: DataFrame, min_count: int = 3) -> DataFrame:
    """Compute the team's pregame season-to-date record, mean margin and mean net rating for each log with a date."""
    require_columns(
        logs,
        [*LOG_KEY, "game_date", "tm_score", "opp_score", "ortg", "drtg"],
        "game logs",
    )
    games = logs.dropna(subset=["game_date"]).select(
        *LOG_KEY,
        "game_date",
        season_of("game_date").alias("season"),
        (F.col("tm_score").cast("int") - F.col("opp_score")).alias("team_margin"),
        (finite_or_null("ortg") - finite_or_null("drtg")).alias("net_rating"),
    )
    counts = {
        "games_before": CumulativeSum("1"),
        "wins_before": CumulativeSum("if(team_margin > 0, 1, 0)"),
    }
    sums, mean_exprs = {}, []
    for stat in ("team_margin", "net_rating"):
        sums |= _sum_and_count(f"mean_{stat}", stat)
        mean_exprs.append(_mean_sql(f"mean_{stat}", min_count, f"_count_mean_{stat}"))
    history = with_window_measures(games, ["team", "season"], GAME_ORDER, counts | sums)
    return history.selectExpr(
        *LOG_KEY, "season", *(f"CAST({name} AS INT)" for name in counts), *mean_exprs
    )


def _sum_and_count(name: str, stat: str) -> dict[str, Measure]:
    """Return the cumulative sum and non-null count measures of ``stat`` for the expanding mean ``name``."""
    return {
        f"_sum_{name}": CumulativeSum(f"`{stat}`"),
        f"_count_{name}": CumulativeSum(f"int(isnotnull(`{stat}`))"),
    }


def _sum_measure(expr: str, n_games: int | None) -> Measure:
    return CumulativeSum(expr) if n_games is None else RollingSum(expr, n_games)


def _count_bits(n_games: int | None, settings: FormSettings) -> int:
    """Return the bit width of a window's count. Rolling windows use the same width so they can share partial sums."""
    return _INT_BITS if n_games is None else max(settings.windows).bit_length()


def _packed_counts(
    stats: Sequence[str], suffix: str, n_games: int | None, bit_width: int
) -> dict[str, Measure]:
    """Bit-pack per-stat non-null counts into longs, ``bit_width`` bits each, to compute fewer window measures."""
    word_exprs = (
        " | ".join(
            f"if(isnull(`{stat}`), 0L, {1 << slot * bit_width}L)"
            for slot, stat in enumerate(batch)
        )
        for batch in batched(stats, _LONG_BITS // bit_width)
    )
    return {
        f"_counts{word_index}_{suffix}": _sum_measure(expr, n_games)
        for word_index, expr in enumerate(word_exprs)
    }


def _mean_sql(name: str, min_count: int, count_expr: str) -> str:
    return f"if({count_expr} >= {min_count}, double(_sum_{name}) / {count_expr}, NULL) AS `{name}`"
