"""DuckDB reference SQL for the final output of the streaming queries, excluding those that parse pages or payloads."""

from courtline.plans.market_sql import QUOTE_STEPS
from courtline.plans.shared_sql import (
    KEY_NOT_NULL,
    FINITE_LOGS,
    QUOTE_KEY_SQL,
    QUOTE_COLUMNS_SQL,
    expand_template,
    finite_or_null,
    local_date,
)

STREAM_DEDUPE_QUOTES = f"""
SELECT * FROM odds_staging WHERE {KEY_NOT_NULL} QUALIFY stage_id = min(stage_id) OVER (PARTITION BY {QUOTE_KEY_SQL})
"""

STREAM_PROMOTE_ODDS = f"SELECT {QUOTE_COLUMNS_SQL} FROM ({STREAM_DEDUPE_QUOTES}) SEMI JOIN game_logs USING (game_id, team)"

STREAM_LATEST_QUOTES = f"""
SELECT game_id, bookmaker_key, team, stage_id, snapshot_time_pacific, {expand_template(finite_or_null("@") + " AS @", ["price", "point"])}
FROM odds_staging WHERE {KEY_NOT_NULL}
QUALIFY row_number() OVER (PARTITION BY game_id, bookmaker_key, team ORDER BY snapshot_time_pacific DESC, stage_id) = 1
"""

STREAM_DAILY_COUNTS = f"""
SELECT {local_date("snapshot_time_pacific")} AS snapshot_day, bookmaker_key, count(*) AS n_quotes,
       count(*) - count({finite_or_null("point")}) AS n_no_point,
       min(snapshot_time_pacific) AS first_snapshot, max(snapshot_time_pacific) AS last_snapshot
FROM odds_staging WHERE {KEY_NOT_NULL} GROUP BY ALL
"""

STREAM_LINE_MOVES = f"SELECT * FROM ({QUOTE_STEPS}) WHERE point <> previous_point"

_ROLL10_TEMPLATE = "CASE WHEN count(@) FILTER (age <= 10) = 10 THEN avg(@) FILTER (age <= 10) END AS @_roll10"
STREAM_TEAM_FORM = f"""
SELECT team, count(*) AS games_played, max(game_date) AS last_game_date,
       {expand_template(_ROLL10_TEMPLATE, ["home_margin", "ortg", "drtg", "pace"])}
FROM (SELECT *, row_number() OVER (PARTITION BY team ORDER BY game_date DESC, game_id DESC) AS age
      FROM ({FINITE_LOGS}) WHERE game_date IS NOT NULL AND opp IS NOT NULL)
GROUP BY team
"""
