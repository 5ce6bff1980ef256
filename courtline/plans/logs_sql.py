"""DuckDB reference SQL for the game-log queries, excluding those that parse HTML."""

from courtline.plans.shared_sql import (
    EXPORTED_DATE,
    FINITE_LOGS,
    GAMES,
    SEASON,
    TYPED_LOG_LINES,
    expand_template,
)
from courtline.schemas import STATS

CONFORM_GAME_LOGS = f"SELECT * FROM ({TYPED_LOG_LINES}) QUALIFY row_id = min(row_id) OVER (PARTITION BY game_id, team)"

EXPORT_GAME_LOGS_CSV = f"""
SELECT * REPLACE ({expand_template("nullif(@, '') AS @", ["game_id", "team", "opp"])}), {SEASON} AS season FROM ({FINITE_LOGS})
"""

SPLIT_HOLDOUT = """
SELECT game_id, team, game_date, opp, home, home_margin,
       CASE WHEN game_date IS NULL OR opp IS NULL THEN 'invalid'
            WHEN game_date >= DATE '2025-04-14' THEN 'holdout' ELSE 'model' END AS split
FROM game_logs
"""

HOME_GAMES = f"""
SELECT game_id, row_number() OVER (ORDER BY game_date NULLS LAST, game_id) AS game_order,
       game_date, team, opp, tm_score, opp_score, home_margin
FROM ({GAMES})
"""

CHECK_JOIN_CARDINALITY = """
SELECT *, CASE WHEN n_home > 1 OR n_away > 1 THEN 'repeated_side'
               WHEN n_home = 0 OR n_away = 0 THEN 'missing_side' ELSE 'unknown_side' END AS problem
FROM (SELECT game_id, count(*) FILTER (home) AS n_home, count(*) FILTER (NOT home) AS n_away,
             count(*) FILTER (home IS NULL) AS n_unknown
      FROM game_logs GROUP BY game_id)
WHERE [n_home, n_away, n_unknown] <> [1, 1, 0]
"""

CHECK_DATE_ORDER = f"""
WITH dated AS (SELECT row_id, {EXPORTED_DATE} AS played FROM game_log_csv),
steps AS (SELECT row_id, played < lag(played) OVER (ORDER BY row_id) AS falls FROM dated WHERE played IS NOT NULL)
SELECT count(*) AS n_rows, count(*) FILTER (falls) AS n_descents, min(row_id) FILTER (falls) AS first_descent_row_id,
       count(*) FILTER (falls) = 0 AS dates_monotonic_increasing
FROM steps
"""

_COMPARED_COLUMNS = ["tm_score", "opp_score", "home_margin", *STATS]
GAME_LOG_REVISIONS = f"""
SELECT * FROM (
  SELECT game_id, team, unnest([{expand_template("'@'", _COMPARED_COLUMNS)}]) AS column_name,
         unnest([{expand_template("CAST(kept.@ AS DOUBLE)", _COMPARED_COLUMNS)}]) AS stored_value,
         unnest([{expand_template("CAST(offered.@ AS DOUBLE)", _COMPARED_COLUMNS)}]) AS incoming_value
  FROM ({FINITE_LOGS}) kept JOIN ({CONFORM_GAME_LOGS}) offered USING (game_id, team))
WHERE (stored_value IS NULL) <> (incoming_value IS NULL) OR abs(stored_value - incoming_value) > 0.000001
"""
