"""DuckDB reference SQL for the feed queries, excluding those that decode Python literals."""

from courtline.plans.shared_sql import (
    PREPARED_SEASON_ODDS,
    QUOTE_COLUMNS_SQL,
    expand_template,
    parse_timestamp,
    local_date,
    parse_date,
    trim_whitespace,
)
from courtline.schemas import SEASON_ODDS_LINE

LAND_LIVE_SNAPSHOTS = f"""
WITH parsed AS (SELECT *, try_cast(body AS JSON) AS document FROM api_responses WHERE endpoint = 'odds_live'),
listed AS (SELECT *, json_extract(document, '$[*]') AS games FROM parsed WHERE json_type(document) = 'ARRAY'),
lines AS (
  SELECT *, unnest(games) AS game, generate_subscripts(games, 1) AS line_no
  FROM listed WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN games]))
SELECT response_id, CAST(line_no AS INT) AS line_no,
       league || strftime(timezone('America/Los_Angeles', fetched_at), 'odds_%Y-%m-%d_%H%M.csv') AS file_name,
       game ->> 'id' AS event_id, {expand_template("game ->> '@' AS @", ["sport_key", "commence_time", "home_team", "away_team"])},
       CAST(coalesce(json_array_length(game, 'bookmakers'), 0) AS INT) AS n_bookmakers,
       fetched_at AS snapshot_time_pacific, date_trunc('second', fetched_at) AS snapshot_time_utc
FROM lines
"""

LAND_HISTORICAL_SNAPSHOTS = """
WITH parsed AS (
  SELECT *, try_cast(body AS JSON) AS document,
         timezone('UTC', timezone('America/Los_Angeles', request_day + TIME '09:00')) AS utc_clock
  FROM api_responses WHERE endpoint = 'odds_historical' AND request_day IS NOT NULL)
SELECT response_id, league || 'odds_' || request_day || '_0900.csv' AS file_name,
       document ->> 'timestamp' AS feed_time, document ->> 'previous_timestamp' AS previous_feed_time,
       document ->> 'next_timestamp' AS next_feed_time, CAST(json_array_length(document, 'data') AS INT) AS n_games,
       request_day || printf('T09:00:00-%02d:00', hour(utc_clock) - 9) AS snapshot_time_pacific,
       strftime(utc_clock, '%Y-%m-%dT%H:%M:%SZ') AS snapshot_time_utc
FROM parsed WHERE json_array_length(document, 'data') > 0
"""

SELECT_SNAPSHOT_FILES = rf"""
WITH files AS (
  SELECT 'historical' AS source, file_name, count(*) AS n_rows FROM historical_snapshots GROUP BY file_name
  UNION ALL
  SELECT 'live', file_name, count(*) FROM live_snapshots GROUP BY file_name),
named AS (
  SELECT *, regexp_extract(file_name, '^(.*)odds_(.{{10}})_(\d{{4}})\.csv$', ['league', 'day', 'time']) AS part,
         {parse_date("part['day']")} AS file_day
  FROM files)
SELECT source, file_name, CASE WHEN file_day IS NOT NULL THEN part.league END AS league, file_day,
       CASE WHEN file_day IS NOT NULL THEN part.time END AS file_time,
       coalesce(file_day BETWEEN DATE '2026-04-07' AND DATE '2026-04-13', false) AS selected, n_rows
FROM named
"""

PREPARE_ODDS = f"SELECT row_id, {QUOTE_COLUMNS_SQL} FROM ({PREPARED_SEASON_ODDS})"

LOOKUP_TEAM_CODES = f"""
WITH mentions AS (
  SELECT unnest([home_team, away_team]) AS written FROM season_odds
  UNION ALL
  SELECT unnest([home_team, away_team]) FROM live_snapshots),
counted AS (
  SELECT {trim_whitespace("written")} AS team_name, count(*) AS n_mentions FROM mentions WHERE written IS NOT NULL GROUP BY 1)
SELECT team_name, n_mentions, team, team_id FROM counted LEFT JOIN teams ON full_name = team_name
"""

PROFILE_COLUMNS = expand_template(
    "SELECT '@' AS column_name, count(*) - count(@) AS n_null, count(DISTINCT @) AS n_distinct FROM season_odds",
    SEASON_ODDS_LINE.names,
    "\nUNION ALL\n",
)

ODDS_COVERAGE = f"""
SELECT file_name, count(*) AS n_rows, min(tip) AS first_tip, max(tip) AS last_tip,
       {local_date("min(tip)", "America/New_York")} AS first_date,
       {local_date("max(tip)", "America/New_York")} AS last_date,
       count(DISTINCT fetch_date) AS fetch_days
FROM (SELECT *, {parse_timestamp("commence_time")} AS tip FROM season_odds)
GROUP BY file_name
"""
