"""DuckDB reference SQL for the load queries, excluding those that parse pages or payloads."""

from courtline.plans.logs_sql import CONFORM_GAME_LOGS
from courtline.plans.shared_sql import (
    KEY_NOT_NULL,
    FINITE_LOGS,
    QUOTE_KEY_SQL,
    LOG_COLUMNS_SQL,
    PREPARED_SEASON_ODDS,
    QUOTE_COLUMNS_SQL,
    TYPED_LOG_LINES,
    expand_template,
    finite_or_null,
    parse_timestamp,
    local_date,
)

INSERT_IF_ABSENT = f"""
SELECT {LOG_COLUMNS_SQL}, false AS inserted FROM ({FINITE_LOGS})
UNION ALL
SELECT {LOG_COLUMNS_SQL}, true FROM ({CONFORM_GAME_LOGS}) ANTI JOIN game_logs USING (game_id, team)
"""

APPEND_STRICT = f"""
WITH candidates AS (
  SELECT file_name, NOT ({KEY_NOT_NULL}) OR is_stored IS NOT NULL OR count(*) OVER (PARTITION BY {QUOTE_KEY_SQL}) > 1 AS clashes
  FROM ({PREPARED_SEASON_ODDS}) SEMI JOIN game_logs USING (game_id, team)
  LEFT JOIN (SELECT {QUOTE_KEY_SQL}, true AS is_stored FROM odds) USING ({QUOTE_KEY_SQL}))
SELECT file_name, count(clashes) AS n_quotes, count(*) FILTER (clashes) AS n_clashes, n_clashes = 0 AS accepted,
       CASE WHEN accepted THEN n_quotes ELSE 0 END AS n_appended
FROM (SELECT DISTINCT file_name FROM season_odds) LEFT JOIN candidates USING (file_name)
GROUP BY file_name
"""

PROMOTE_STAGED_ODDS = f"""
SELECT {QUOTE_COLUMNS_SQL} FROM odds_staging SEMI JOIN game_logs USING (game_id, team) ANTI JOIN odds USING ({QUOTE_KEY_SQL})
WHERE {KEY_NOT_NULL}
QUALIFY stage_id = min(stage_id) OVER (PARTITION BY {QUOTE_KEY_SQL})
"""

BULK_LOAD = f"""
WITH tips AS (SELECT {local_date(parse_timestamp("commence_time"), "America/New_York")} AS tip_date FROM season_odds),
loaded_logs AS (
  SELECT game_id, team, game_date, home_margin FROM ({TYPED_LOG_LINES})
  WHERE game_date BETWEEN (SELECT min(tip_date) FROM tips) AND (SELECT max(tip_date) FROM tips)
  QUALIFY row_id = min(row_id) OVER (PARTITION BY game_id, team))
SELECT {QUOTE_COLUMNS_SQL}, game_date, home_margin
FROM ({PREPARED_SEASON_ODDS}) JOIN loaded_logs USING (game_id, team)
WHERE {KEY_NOT_NULL}
QUALIFY row_id = min(row_id) OVER (PARTITION BY {QUOTE_KEY_SQL})
"""

DATABASE_LOAD_AND_SCAN = f"""
SELECT {LOG_COLUMNS_SQL}, coalesce(n_quotes, 0) AS n_quotes, mean_point
FROM ({FINITE_LOGS})
LEFT JOIN (SELECT game_id, team, count(*) AS n_quotes, avg({finite_or_null("point")}) AS mean_point FROM odds GROUP BY ALL)
USING (game_id, team)
"""

FK_VALID_ODDS = "SELECT * FROM odds_staging SEMI JOIN game_logs USING (game_id, team)"

FK_MISSING_KEYS = """
SELECT game_id, team, count(*) AS n_quotes, row_number() OVER (ORDER BY game_id, team) <= 10 AS is_example
FROM odds_staging ANTI JOIN game_logs USING (game_id, team)
GROUP BY game_id, team
"""

STAGING_BACKLOG = f"""
WITH classified AS (
  SELECT {local_date("snapshot_time_pacific")} AS snapshot_day,
         CASE WHEN NOT ({KEY_NOT_NULL}) THEN 'incomplete' WHEN is_stored THEN 'stored'
              WHEN has_log IS NULL THEN 'waiting' ELSE 'stranded' END AS state
  FROM odds_staging
  LEFT JOIN (SELECT {QUOTE_KEY_SQL}, true AS is_stored FROM odds) USING ({QUOTE_KEY_SQL})
  LEFT JOIN (SELECT game_id, team, true AS has_log FROM game_logs) USING (game_id, team))
SELECT snapshot_day, count(*) AS n_staged,
       {expand_template("count(*) FILTER (state = '@') AS n_@", ["incomplete", "stored", "waiting", "stranded"])}
FROM classified GROUP BY snapshot_day
"""
