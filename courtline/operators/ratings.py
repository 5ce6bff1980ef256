"""Season ratings that adjust each team's margins for strength of schedule.

A team's rating is the sum over its games of the margin plus the opponent's rating, divided by its
number of games plus a shrinkage term. Together these equations form a sparse, symmetric, positive definite
system. It is solved by preconditioned conjugate gradients in the single-reduction form of
Chronopoulos and Gear (1989): each iteration is one join and one aggregation over the schedule, and returns
only three scalars to the driver. A league converges in about ten iterations, whereas fixed-point (Jacobi)
iteration can need hundreds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from courtline.functions.times import season_of
from courtline.operators.game_logs import home_games, has_date_and_opponent
from courtline.storage.scratch import materialize

_TEAM_SEASON_KEY = ["season", "team"]
_STATE_COLUMNS = [
    "games",
    "margin_sum",
    "rating",
    "residual",
    "direction",
    "direction_image",
]


def compute_adjusted_ratings(
    logs: DataFrame,
    shrinkage: float = 5.0,
    tolerance: float = 1e-4,
    max_steps: int = 500,
) -> DataFrame:
    """Compute ``games``, ``mean_margin`` and the opponent-adjusted ``rating`` per season and team.

    Every rating satisfies its equation to within ``tolerance`` points. ``shrinkage`` is equivalent to adding
    that many tied games against an average team.
    """
    if shrinkage <= 0:
        raise ValueError("shrinkage must be positive, or the ratings are not unique")
    matchups = materialize(_aggregate_matchups(logs))
    totals = matchups.groupBy(_TEAM_SEASON_KEY).agg(
        F.sum("games").alias("games"), F.sum("margin").alias("margin_sum")
    )
    zeros = dict.fromkeys(["rating", "direction", "direction_image"], F.lit(0.0))
    state = totals.withColumns(
        {"residual": F.col("margin_sum").cast("double"), **zeros}
    )

    # The preconditioned residual is each rating's error against its equation. "_image" denotes a product with the system matrix.
    precond_residual = F.col("residual") / (F.col("games") + shrinkage)
    precond_residual_image = F.col("residual") - F.col("opponent_miss")
    metrics = [
        F.max(F.abs(precond_residual)).alias("worst"),
        F.sum(F.col("residual") * precond_residual).alias("size"),
        F.sum(precond_residual_image * precond_residual).alias("curvature"),
    ]
    previous_norm_sq, step_size = float("inf"), 1.0
    for _ in range(max_steps):
        observation = Observation()
        state = materialize(
            _with_opponent_residual_sum(state, matchups, precond_residual).observe(
                observation, *metrics
            )
        )
        max_residual, norm_sq, curvature = (
            observation.get[name] for name in ("worst", "size", "curvature")
        )
        if max_residual is None or max_residual <= tolerance:
            mean_margin = (F.col("margin_sum") / F.col("games")).alias("mean_margin")
            return state.select(*_TEAM_SEASON_KEY, "games", mean_margin, "rating")

        beta = norm_sq / previous_norm_sq
        previous_norm_sq = norm_sq
        step_size = norm_sq / (curvature - beta * norm_sq / step_size)
        direction = precond_residual + beta * F.col("direction")
        direction_image = precond_residual_image + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "rating": F.col("rating") + step_size * direction,
                "residual": F.col("residual") - step_size * direction_image,
                "direction": direction,
                "direction_image": direction_image,
            }
        )
    raise RuntimeError(f"the ratings did not settle within {max_steps} steps")


def _aggregate_matchups(logs: DataFrame) -> DataFrame:
    """Return the game count and the team's total margin per season, team and opponent."""
    games = home_games(logs).filter(
        has_date_and_opponent()
        & F.col("home_margin").isNotNull()
        & (F.col("opp") != F.col("team"))
    )
    both_sides = F.expr(
        "stack(2, team, opp, int(home_margin), opp, team, -int(home_margin)) AS (team, opp, margin)"
    )
    return (
        games.select(season_of("game_date").alias("season"), both_sides)
        .groupBy(*_TEAM_SEASON_KEY, "opp")
        .agg(F.count("*").alias("games"), F.sum("margin").alias("margin"))
    )


def _with_opponent_residual_sum(
    state: DataFrame, matchups: DataFrame, precond_residual: Column
) -> DataFrame:
    """Add ``opponent_miss``, the sum of the opponents' ``precond_residual`` over all of a team's games."""
    opponent_residuals = state.select(
        "season", F.col("team").alias("opp"), precond_residual.alias("miss")
    )
    contributions = matchups.join(opponent_residuals, ["season", "opp"]).select(
        *_TEAM_SEASON_KEY, (F.col("games") * F.col("miss")).alias("opponent_miss")
    )
    return (
        state.select(*_TEAM_SEASON_KEY, *_STATE_COLUMNS)
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy(_TEAM_SEASON_KEY)
        .agg(*(F.sum(name).alias(name) for name in [*_STATE_COLUMNS, "opponent_miss"]))
    )
