"""DuckDB reference SQL for the feature queries, excluding the iterative ratings."""

from courtline.plans.shared_sql import (
    FINITE_LOGS,
    GAMES,
    SEASON,
    expand_template,
    parse_date,
)
from courtline.schemas import GAME_LOG, STATS

_WINDOWS = [5, 10, 20]
_STRICT_FORM_STATS = ["home_margin", *STATS]
_DIFFERENCED_STATS = ["home_margin", "ortg", "drtg", "pace"]
_LENIENT_FORM_STATS = ["tm_score", "opp_score", *STATS]
_SCHEDULE_COLUMNS = ["rest_days", "b2b", "games_last4", "games_last6"]
_SIDE_COLUMNS = [*_SCHEDULE_COLUMNS, "roll5", "roll10", "roll20"]
_VALID_LOGS = (
    f"SELECT * FROM ({FINITE_LOGS}) WHERE game_date IS NOT NULL AND opp IS NOT NULL"
)


def _unpivot_stats_sql(logs_sql: str, stats: list[str]) -> str:
    names = expand_template("'@'", stats)
    values = expand_template("CAST(@ AS DOUBLE)", stats)
    return f"SELECT *, unnest([{names}]) AS stat_name, unnest([{values}]) AS stat_value FROM ({logs_sql})"


def _pivot_columns_sql(
    prefix: str, shared_cols: list[str], stat_means: list[tuple[str, str]]
) -> str:
    pivoted = [
        f"max({prefix}{mean}) FILTER (stat_name = '{stat}') AS {prefix}{stat}_{mean}"
        for stat, mean in stat_means
    ]
    return ", ".join([expand_template(prefix + "@", shared_cols), *pivoted])


def _with_schedule(logs_sql: str) -> str:
    return f"""
    SELECT *, row_number() OVER timeline - 1 AS games_played_before,
           game_date - lag(game_date) OVER timeline AS rest_days, CAST(rest_days IS NOT DISTINCT FROM 1 AS INT) AS b2b,
           coalesce(list(game_date) OVER (timeline ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), []) AS recent,
           len([played FOR played IN recent IF game_date - played <= 3]) AS games_last4,
           len([played FOR played IN recent IF game_date - played <= 5]) AS games_last6
    FROM ({logs_sql}) WINDOW timeline AS (PARTITION BY team ORDER BY game_date, game_id)
    """


_BOTH_SIDES_COLUMNS = f"""
{expand_template("CAST(host.@ AS DOUBLE) AS home_@", _SIDE_COLUMNS)}, {expand_template("CAST(guest.@ AS DOUBLE) AS away_@", _SIDE_COLUMNS)},
{expand_template("CAST(host.@ - guest.@ AS DOUBLE) AS diff_@", _SCHEDULE_COLUMNS)},
{expand_template(f"if(stat_name IN {tuple(_DIFFERENCED_STATS)}, host.roll@ - guest.roll@, NULL) AS diff_roll@", _WINDOWS)}
"""

SCHEDULE_FEATURES = f"""
SELECT game_id, team, game_date, {expand_template("CAST(@ AS INT) AS @", ["games_played_before", *_SCHEDULE_COLUMNS])}
FROM ({_with_schedule(_VALID_LOGS)})
"""

_WINDOW_FRAME = "OVER (series ROWS BETWEEN @ PRECEDING AND 1 PRECEDING)"
GAME_FEATURES_STRICT = f"""
WITH rolled AS (
  SELECT *, {expand_template(f"CASE WHEN count(stat_value) {_WINDOW_FRAME} = @ THEN avg(stat_value) {_WINDOW_FRAME} END AS roll@", _WINDOWS)}
  FROM ({_unpivot_stats_sql(_with_schedule(_VALID_LOGS + " AND game_date < DATE '2025-04-14'"), _STRICT_FORM_STATS)})
  WINDOW series AS (PARTITION BY team, stat_name ORDER BY game_date, game_id)),
sides AS MATERIALIZED (SELECT * FROM rolled QUALIFY team = min(team) OVER (PARTITION BY game_id, home))
SELECT game_id, stat_name, host.game_date, host.team, host.opp, CAST(host.home_margin AS DOUBLE) AS home_margin,
       {_BOTH_SIDES_COLUMNS}
FROM sides host JOIN sides guest USING (game_id, stat_name)
WHERE host.home AND NOT guest.home AND host.home_margin IS NOT NULL
QUALIFY bool_and({expand_template("host.@ + guest.@", _SIDE_COLUMNS, " + ")} IS NOT NULL) OVER (PARTITION BY game_id)
"""

_LAST_N_MEAN = "CASE WHEN count(stat_value) FILTER (age <= @) = @ THEN avg(stat_value) FILTER (age <= @) END AS roll@"
UPCOMING_GAME_FEATURES = rf"""
WITH unplayed AS (
  SELECT DISTINCT game_id AS fixture,
         regexp_extract(game_id, '^(.{{10}})-([^-]+)-([^-]+)$', ['day', 'host', 'guest']) AS part
  FROM odds_staging ANTI JOIN game_logs USING (game_id)),
clubs AS (
  SELECT fixture, {parse_date("part.day")} AS due,
         unnest([part.host, part.guest]) AS club, unnest([true, false]) AS hosts
  FROM unplayed),
history AS (
  SELECT *, row_number() OVER (PARTITION BY fixture, hosts ORDER BY game_date DESC, game_id DESC) AS age
  FROM clubs LEFT JOIN ({_VALID_LOGS}) ON team = club AND game_date < due
  WHERE due IS NOT NULL QUALIFY age <= 20),
sides AS (
  SELECT fixture, stat_name, due, club, hosts, due - max(game_date) AS rest_days,
         CAST(rest_days IS NOT DISTINCT FROM 1 AS INT) AS b2b,
         count(*) FILTER (age <= 5 AND due - game_date <= 3) AS games_last4,
         count(*) FILTER (age <= 5 AND due - game_date <= 5) AS games_last6, {expand_template(_LAST_N_MEAN, _WINDOWS)}
  FROM ({_unpivot_stats_sql("FROM history", _STRICT_FORM_STATS)}) GROUP BY fixture, stat_name, due, club, hosts)
SELECT fixture AS game_id, stat_name, host.due AS game_date, host.club AS team, guest.club AS opp, {_BOTH_SIDES_COLUMNS}
FROM sides host JOIN sides guest USING (fixture, stat_name)
WHERE host.hosts AND NOT guest.hosts
"""

_LENIENT_MEAN = f"CASE WHEN count(stat_value) {_WINDOW_FRAME} >= 3 THEN avg(stat_value) {_WINDOW_FRAME} END"
TEAM_PRIOR_FEATURES = f"""
SELECT game_id, team, stat_name, game, game_date, home, opp, ot, home_margin, stat_value,
       CAST(game_date - lag(game_date) OVER series AS INT) AS rest_days,
       rest_days IS NOT DISTINCT FROM 1 AS back_to_back,
       CAST(row_number() OVER series - 1 AS INT) AS games_played_before,
       {expand_template(_LENIENT_MEAN + " AS roll@_mean", _WINDOWS)}, {expand_template(_LENIENT_MEAN, ["UNBOUNDED"])} AS exp_mean
FROM ({_unpivot_stats_sql(FINITE_LOGS, _LENIENT_FORM_STATS)})
WINDOW series AS (PARTITION BY team, stat_name ORDER BY game_date NULLS LAST, game_id)
"""

_REST_COLUMNS = ["rest_days", "back_to_back", "games_played_before"]
_MEAN_COLUMNS = ["roll5_mean", "roll10_mean", "roll20_mean", "exp_mean"]
_FORM_COLUMNS = [*_REST_COLUMNS, *_MEAN_COLUMNS]
GAME_FEATURES_LENIENT = f"""
WITH sides AS MATERIALIZED (
  SELECT * FROM ({TEAM_PRIOR_FEATURES})
  QUALIFY row_number() OVER (PARTITION BY game_id, stat_name, home ORDER BY game_date NULLS LAST, team) = 1)
SELECT game_id, stat_name,
       {expand_template("host.@", ["team", "game", "game_date", "home", "opp", "ot", "home_margin", "stat_value"])},
       {expand_template("host.@ AS home_@", _FORM_COLUMNS)}, {expand_template("guest.@ AS away_@", _FORM_COLUMNS)}
FROM (FROM sides WHERE home) host LEFT JOIN (FROM sides WHERE NOT home) guest USING (game_id, stat_name)
"""

_STRICT_MEANS = [f"roll{window_size}" for window_size in _WINDOWS]
_ROLLING_STATS_BY_PREFIX = {
    "home_": _STRICT_FORM_STATS,
    "away_": _STRICT_FORM_STATS,
    "diff_": _DIFFERENCED_STATS,
}
_MATRIX_COLUMNS = ", ".join(
    _pivot_columns_sql(
        prefix,
        _SCHEDULE_COLUMNS,
        [(stat, mean) for mean in _STRICT_MEANS for stat in stats],
    )
    for prefix, stats in _ROLLING_STATS_BY_PREFIX.items()
)
MODEL_MATRIX = f"""
SELECT game_id, game_date, team, opp, home_margin, {_MATRIX_COLUMNS} FROM ({GAME_FEATURES_STRICT}) GROUP BY ALL
"""

_LENIENT_MEANS = [
    (stat, mean) for stat in _LENIENT_FORM_STATS for mean in _MEAN_COLUMNS
]
_LOG_COLUMNS = ", ".join(
    (
        f"CAST(max(stat_value) FILTER (stat_name = '{field.name}') AS {field.dataType.simpleString()}) AS {field.name}"
        if field.name in _LENIENT_FORM_STATS
        else field.name
    )
    for field in GAME_LOG
)
TEAM_FORM_TABLE = f"SELECT {_LOG_COLUMNS}, {_pivot_columns_sql('', _REST_COLUMNS, _LENIENT_MEANS)} FROM ({TEAM_PRIOR_FEATURES}) GROUP BY ALL"

GAME_FORM_TABLE = f"""
SELECT {_LOG_COLUMNS}, {_pivot_columns_sql("home_", _REST_COLUMNS, _LENIENT_MEANS)}, {_pivot_columns_sql("away_", _REST_COLUMNS, _LENIENT_MEANS)}
FROM ({GAME_FEATURES_LENIENT}) GROUP BY ALL
"""

_SEASON_MEAN = (
    "CASE WHEN count(@) OVER earlier >= 3 THEN avg(@) OVER earlier END AS mean_@"
)
SEASON_TO_DATE_FORM = f"""
SELECT game_id, team, season, CAST(count(*) OVER earlier AS INT) AS games_before,
       CAST(count(*) FILTER (team_margin > 0) OVER earlier AS INT) AS wins_before,
       {expand_template(_SEASON_MEAN, ["team_margin", "net_rating"])}
FROM (SELECT *, {SEASON} AS season, CAST(tm_score AS INT) - opp_score AS team_margin, ortg - drtg AS net_rating
      FROM ({FINITE_LOGS}) WHERE game_date IS NOT NULL)
WINDOW earlier AS (
  PARTITION BY team, season ORDER BY game_date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

HEAD_TO_HEAD_FEATURES = f"""
WITH games AS (SELECT * FROM ({GAMES}) WHERE game_date IS NOT NULL AND opp <> team),
meetings AS (
  SELECT team AS club, opp AS rival, game_date AS played, CAST(home_margin AS INT) AS margin FROM games
  UNION ALL
  SELECT opp, team, game_date, -CAST(home_margin AS INT) FROM games)
SELECT game_id, count(margin) AS n_meetings, count(*) FILTER (margin > 0) AS home_team_wins, avg(margin) AS mean_margin,
       max(played) AS last_meeting
FROM games LEFT JOIN meetings ON club = team AND rival = opp AND played < game_date AND margin IS NOT NULL
GROUP BY game_id
"""

COMMON_OPPONENT_FEATURES = f"""
WITH games AS (SELECT *, {SEASON} AS season FROM ({GAMES}) WHERE game_date IS NOT NULL AND opp IS NOT NULL),
results AS (
  SELECT {SEASON} AS season, team AS club, opp AS rival, game_date AS played,
         CAST(tm_score AS INT) - opp_score AS margin
  FROM game_logs),
rivals AS (
  SELECT game_id, rival, avg(margin) FILTER (club = team) - avg(margin) FILTER (club = opp) AS difference
  FROM (SELECT DISTINCT game_id, season, game_date, team, opp, unnest([team, opp]) AS club FROM games)
  JOIN results USING (season, club)
  WHERE played < game_date AND rival NOT IN (team, opp) GROUP BY game_id, rival)
SELECT game_id, count(difference) AS n_common, avg(difference) AS common_margin_diff
FROM games LEFT JOIN rivals USING (game_id) GROUP BY game_id
"""
