"""Head-to-head and common-opponent features for a game's two teams.

Games are pre-aggregated by team pair and date, so each window partition has at most one row
per calendar day, regardless of how many games the pair has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.times import season_of
from courtline.operators.game_logs import home_games, has_date_and_opponent
from courtline.operators.relational import join_aggregate
from courtline.storage.scratch import materialize


def build_head_to_head_features(logs: DataFrame) -> DataFrame:
    """Compute each game's head-to-head record over earlier dates, from the home team's perspective."""
    pair_date_key = ["first", "second", "game_date"]
    games = (
        home_games(logs)
        .filter(has_date_and_opponent() & (F.col("opp") != F.col("team")))
        .withColumns(
            {
                "first": F.least("team", "opp"),
                "second": F.greatest("team", "opp"),
                "sign": F.when(F.col("team") < F.col("opp"), 1).otherwise(-1),
            }
        )
    )
    first_team_margin = F.col("sign") * F.col("home_margin")
    aggregates = {
        "n_meetings": F.count(first_team_margin),
        "first_wins": F.count_if(first_team_margin > 0),
        "second_wins": F.count_if(first_team_margin < 0),
        "margin_sum": F.sum(first_team_margin),
    }
    daily_totals = games.groupBy(pair_date_key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    prior_days_window = (
        Window.partitionBy("first", "second")
        .orderBy("game_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = daily_totals.select(
        *pair_date_key,
        F.max(F.when(F.col("n_meetings") > 0, F.col("game_date")))
        .over(prior_days_window)
        .alias("last_meeting"),
        *(
            F.coalesce(F.sum(name).over(prior_days_window), F.lit(0)).alias(name)
            for name in aggregates
        ),
    )
    return games.join(prior_totals, pair_date_key).select(
        "game_id",
        "n_meetings",
        F.when(F.col("sign") == 1, F.col("first_wins"))
        .otherwise(F.col("second_wins"))
        .alias("home_team_wins"),
        F.try_divide(F.col("sign") * F.col("margin_sum"), "n_meetings").alias(
            "mean_margin"
        ),
        "last_meeting",
    )


def build_common_opponent_features(logs: DataFrame) -> DataFrame:
    """For each game, compare the two teams' mean margins against common opponents earlier in the season.

    Each fixture is joined to the opponents of whichever team has fewer, and those are then looked up for
    the other team. This limits join fan-out when one team has a very large number of opponents.
    """
    fixture_key = ["game_date", "team", "opp"]
    games = materialize(
        home_games(logs).filter(has_date_and_opponent()).select("game_id", *fixture_key)
    )
    running_margins = materialize(_running_margins_by_opponent(logs))

    fixtures = games.select(
        *fixture_key, season_of("game_date").alias("season")
    ).distinct()
    team_row_counts = running_margins.groupBy("season", "club").count()
    for side in ("team", "opp"):
        fixtures = join_aggregate(
            fixtures,
            team_row_counts.toDF("season", side, f"{side}_size"),
            ["season", side],
            "inner",
        )
    home_is_smaller = F.col("team_size") <= F.col("opp_size")
    oriented_fixtures = fixtures.select(
        *fixture_key,
        "season",
        F.when(home_is_smaller, 1).otherwise(-1).alias("sign"),
        F.when(home_is_smaller, F.col("team")).otherwise(F.col("opp")).alias("smaller"),
        F.when(home_is_smaller, F.col("opp")).otherwise(F.col("team")).alias("larger"),
    )

    def join_margins_as_of(
        df: DataFrame, team_column: str, extra_keys: list[str]
    ) -> DataFrame:
        team_margins = running_margins.withColumnsRenamed(
            {"club": team_column, "mean_margin": f"{team_column}_mean"}
        )
        is_effective = (F.col("game_date") > F.col("after")) & (
            F.col("game_date") <= F.col("through")
        )
        return (
            df.join(team_margins, ["season", team_column, *extra_keys])
            .filter(is_effective)
            .drop("after", "through")
        )

    common_opponents = join_margins_as_of(
        join_margins_as_of(oriented_fixtures, "smaller", []), "larger", ["rival"]
    )
    margin_diff = F.col("sign") * (F.col("smaller_mean") - F.col("larger_mean"))
    features = common_opponents.groupBy(fixture_key).agg(
        F.count("*").alias("n_common"), F.avg(margin_diff).alias("common_margin_diff")
    )
    return (
        join_aggregate(games, features, fixture_key)
        .select("game_id", "n_common", "common_margin_diff")
        .fillna(0, ["n_common"])
    )


def _running_margins_by_opponent(logs: DataFrame) -> DataFrame:
    """Compute each team's season-to-date mean margin per opponent, effective for dates in (after, through].

    Rows where a team is its own opponent are dropped, so neither team in a game can count as a common opponent.
    """
    results = logs.select(
        season_of("game_date").alias("season"),
        F.col("team").alias("club"),
        F.col("opp").alias("rival"),
        F.col("game_date").alias("after"),
        (F.col("tm_score").cast("int") - F.col("opp_score")).alias("margin"),
    )
    pair_key = ["season", "club", "rival"]
    daily_totals = (
        results.dropna()
        .filter("club <> rival")
        .groupBy(*pair_key, "after")
        .agg(F.sum("margin").alias("margin"), F.count("*").alias("games"))
    )
    running_window = Window.partitionBy(pair_key).orderBy("after")
    return daily_totals.select(
        *pair_key,
        "after",
        F.coalesce(F.lead("after").over(running_window), F.lit(date.max)).alias(
            "through"
        ),
        (
            F.sum("margin").over(running_window) / F.sum("games").over(running_window)
        ).alias("mean_margin"),
    )
