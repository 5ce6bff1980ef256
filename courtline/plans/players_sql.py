"""DuckDB reference SQL for the player and injury queries, excluding the one that parses HTML."""

from courtline.plans.shared_sql import expand_template, parse_date, trim_whitespace

_PLAYER_RECORDS = """
WITH parsed AS (
  SELECT *, try_cast(body AS JSON) AS document FROM api_responses
  WHERE endpoint IN ('player_advanced', 'player_totals', 'player_playoff_totals', 'team_advanced')),
listed AS (SELECT *, json_extract(document, '$[*]') AS players FROM parsed WHERE json_type(document) = 'ARRAY')
SELECT response_id, endpoint, season AS requested, unnest(players) AS player, generate_subscripts(players, 1) AS place
FROM listed WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN players])
"""
_JSON_DOUBLE_TEMPLATE = "CASE WHEN json_type(player, '@') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(player ->> '@' AS DOUBLE) END"
_JSON_INT_TEMPLATE = f"CASE WHEN {_JSON_DOUBLE_TEMPLATE} % 1 = 0 THEN try_cast({_JSON_DOUBLE_TEMPLATE} AS INT) END"

CONSOLIDATE_PLAYER_STATS = f"""
SELECT response_id, CAST(place AS INT) AS record_no, endpoint,
       player ->> 'playerName' AS player_name, player ->> 'team' AS team,
       {expand_template(_JSON_INT_TEMPLATE + " AS @", ["season", "games", "minutes", "points", "assists"])},
       {expand_template(_JSON_DOUBLE_TEMPLATE + " AS @", ["efficiency", "usage"])}
FROM ({_PLAYER_RECORDS})
WHERE endpoint = 'team_advanced' OR requested BETWEEN 1993 AND 2025
"""

LOOKUP_PLAYER_IDS = rf"""
SELECT written AS player_name, row_id IS NOT NULL AS found, ref_id, regexp_replace(stats_id, '\.0$', '') AS stats_id
FROM (SELECT DISTINCT player ->> 'playerName' AS written FROM ({_PLAYER_RECORDS}))
LEFT JOIN player_ids ON lower(player_ids.player_name) = lower(written)
WHERE written IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY written ORDER BY row_id DESC) = 1
"""

_REPORT_ROWS = f"""
SELECT report_id, report_time, page_no, fragment_id, [{trim_whitespace("heading")} FOR heading IN header_names] AS headings,
       unnest(cells) AS line, generate_subscripts(cells, 1) AS place
FROM injury_fragments WHERE len(header_names) > 0
"""

CONSOLIDATE_INJURY_REPORTS = f"""
WITH stacked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY report_id ORDER BY page_no, fragment_id, place) AS INT) AS row_no
  FROM ({_REPORT_ROWS})),
named AS (SELECT DISTINCT report_id, unnest(headings) AS column_name FROM stacked)
SELECT report_id, row_no, column_name, line[list_position(headings, column_name)] AS cell_text
FROM stacked JOIN named USING (report_id)
WHERE column_name IS NOT NULL
QUALIFY count(cell_text) OVER (PARTITION BY report_id, column_name) > 0
"""

_CELL_TEMPLATE = (
    "nullif("
    + trim_whitespace("line[list_position(headings, '@')]")
    + """, '') AS "@" """
)
INJURY_COUNTS = f"""
WITH lines AS (
  SELECT report_id, report_time, {expand_template(_CELL_TEMPLATE, ["Game Date", "Team", "Player Name", "Current Status"])}
  FROM ({_REPORT_ROWS})),
listed AS (
  SELECT report_id, report_time, teams.team, {parse_date('"Game Date"')} AS game_date,
         "Player Name" AS player, lower("Current Status") = 'out' AS is_out
  FROM lines JOIN teams ON full_name = lines."Team" WHERE "Player Name" IS NOT NULL),
latest AS (
  SELECT * FROM listed
  QUALIFY report_id = first(report_id) OVER (PARTITION BY team, game_date ORDER BY report_time DESC, report_id DESC))
SELECT game_id, team, report_id, count(DISTINCT player) AS n_listed, count(DISTINCT player) FILTER (is_out) AS n_out
FROM game_logs JOIN latest USING (team, game_date)
GROUP BY ALL
"""
