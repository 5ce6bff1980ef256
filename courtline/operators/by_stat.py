"""Unpivot wide feature tables to long format, with one row per stat, for inspection and plotting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from courtline.operators.features import SCHEDULE_FEATURES, SIDES, FeatureSettings
from courtline.operators.form import REST_FEATURES, FormSettings
from courtline.schemas import LABEL, LOG_KEY, STATS

_SCORES_AND_STATS = ("tm_score", "opp_score", *STATS)
_GAME_INFO_COLUMNS = ["game", "game_date", "home", "opp", "ot", LABEL]


def unpivot_features(
    games: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Unpivot a training or upcoming-games table to one row per game and stat."""
    column_map = {
        name: name
        for name in ("game_date", "team", "opp", LABEL)
        if name in games.columns
    }
    for prefix in (*SIDES, "diff"):
        column_map |= {
            f"{prefix}_{name}": f"{prefix}_{name}" for name in SCHEDULE_FEATURES
        }
        column_map |= {
            f"{prefix}_roll{n}": f"{prefix}_{{stat}}_roll{n}" for n in settings.windows
        }
    return _stack_stats(games, ["game_id"], settings.stats, column_map)


def unpivot_team_form(
    form: DataFrame, settings: FormSettings = FormSettings()
) -> DataFrame:
    """Unpivot a team form table to one row per game log and stat."""
    column_map = (
        {name: name for name in _GAME_INFO_COLUMNS}
        | {"stat_value": "{stat}"}
        | _side_columns("", settings)
    )
    return _stack_stats(form, LOG_KEY, settings.stats or _SCORES_AND_STATS, column_map)


def unpivot_game_form(
    games: DataFrame, settings: FormSettings = FormSettings()
) -> DataFrame:
    """Unpivot a game form table to one row per game and stat."""
    column_map = {name: name for name in ("team", *_GAME_INFO_COLUMNS)} | {
        "stat_value": "{stat}"
    }
    column_map |= _side_columns("home_", settings) | _side_columns("away_", settings)
    return _stack_stats(
        games, ["game_id"], settings.stats or _SCORES_AND_STATS, column_map
    )


def _stack_stats(
    df: DataFrame,
    keys: Sequence[str],
    stats: Sequence[str],
    column_map: Mapping[str, str],
) -> DataFrame:
    """Unpivot ``df`` to one row per input row and ``stat_name``.

    ``column_map`` maps output column names to source column names, which may contain a ``{stat}``
    placeholder. The value is null if the source column does not exist for a stat.
    """
    input_cols = set(df.columns)
    templates = {
        name: source for name, source in column_map.items() if "{stat}" in source
    }

    def build_stack_args(stat: str) -> str:
        sources = [source.format(stat=stat) for source in templates.values()]
        return ", ".join(
            [
                f"'{stat}'",
                *(
                    f"double({source if source in input_cols else 'NULL'})"
                    for source in sources
                ),
            ]
        )

    stack_expr = f"stack({len(stats)}, {', '.join(map(build_stack_args, stats))}) AS (stat_name, {', '.join(templates)})"
    shared_exprs = [
        f"{source} AS {name}"
        for name, source in column_map.items()
        if name not in templates
    ]
    return df.selectExpr(*keys, *shared_exprs, stack_expr).select(
        *keys, "stat_name", *column_map
    )


def _side_columns(prefix: str, settings: FormSettings) -> dict[str, str]:
    rest_feature_map = {f"{prefix}{name}": f"{prefix}{name}" for name in REST_FEATURES}
    return rest_feature_map | {
        f"{prefix}{suffix}": f"{prefix}{{stat}}_{suffix}" for suffix in settings.means
    }
