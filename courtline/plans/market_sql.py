"""DuckDB reference SQL for the market queries, excluding the approximate quantiles."""

from courtline.plans.shared_sql import (
    GAMES,
    QUOTE_KEY_SQL,
    PREGAME_QUOTES,
    SEASON,
    parse_double,
    expand_template,
    error_metrics,
    finite_or_null,
    trim_whitespace,
)

LATEST_QUOTES = f"""
SELECT * REPLACE ({expand_template(finite_or_null("@") + " AS @", ["price", "point"])}) FROM odds
QUALIFY row_number() OVER (
  PARTITION BY game_id, bookmaker_key, team ORDER BY feed_time DESC NULLS LAST, snapshot_time_pacific DESC) = 1
"""

_RESIDUALS = f"""
SELECT game_id, bookmaker_key, game_date, team, opp, home_margin, point AS spread,
       home_margin + point AS residual, abs(home_margin + point) AS abs_residual
FROM ({GAMES}) JOIN ({LATEST_QUOTES}) USING (game_id, team)
"""
_NON_NULL_RESIDUALS = f"SELECT * FROM ({_RESIDUALS}) WHERE residual IS NOT NULL"
_ACCURACY_METRICS = "count(residual) AS n, avg(residual) AS bias, avg(abs_residual) AS mae, sqrt(avg(pow(residual, 2))) AS rmse"

SPREAD_RESIDUALS = f"SELECT * EXCLUDE (opp) FROM ({_RESIDUALS})"

BOOKMAKER_ACCURACY = f"SELECT bookmaker_key, {_ACCURACY_METRICS} FROM ({_RESIDUALS}) GROUP BY 1 ORDER BY n DESC, bookmaker_key"

MARKET_BENCHMARK = f"SELECT {_ACCURACY_METRICS} FROM ({_RESIDUALS}) HAVING n > 0"

QUALIFIED_BOOKMAKERS = f"""
SELECT bookmaker_key, CAST(row_number() OVER (ORDER BY bias, bookmaker_key) AS INT) AS bias_rank, n, bias, mae, rmse
FROM ({BOOKMAKER_ACCURACY}) WHERE n >= 500
"""

CALIBRATION_POINTS = f"""
SELECT game_id, bookmaker_key, spread, home_margin, abs_residual, avg(abs_residual) OVER () AS global_mae,
       min(least(spread, home_margin)) OVER () - 2 AS axis_min,
       max(greatest(spread, home_margin)) OVER () + 2 AS axis_max
FROM ({_RESIDUALS})
"""

SAMPLE_RESIDUALS = f"""
{SPREAD_RESIDUALS} ORDER BY md5('7|' || game_id || '|' || bookmaker_key), game_id, bookmaker_key LIMIT 20
"""

SPREAD_CALIBRATION = f"""
SELECT CAST(floor(spread) AS BIGINT) AS spread_floor, count(*) AS n, avg(spread) AS mean_spread,
       avg(home_margin) AS mean_margin, avg(abs_residual) AS mae,
       count(*) FILTER (residual > 0) AS n_covers, count(*) FILTER (residual = 0) AS n_pushes,
       n_covers / nullif(n - n_pushes, 0) AS cover_rate
FROM ({_NON_NULL_RESIDUALS}) GROUP BY 1
"""

TEAM_COVER_RATES = f"""
WITH lined AS (
  SELECT game_id, team, opp, {SEASON} AS season, any_value(home_margin) + avg(spread) AS cover
  FROM ({_NON_NULL_RESIDUALS}) WHERE game_date IS NOT NULL GROUP BY ALL),
sides AS (SELECT team, season, cover FROM lined UNION ALL SELECT opp, season, -cover FROM lined WHERE opp IS NOT NULL)
SELECT team, season, count(*) AS games, count(*) FILTER (cover > 0) AS covers, count(*) FILTER (cover = 0) AS pushes,
       count(*) FILTER (cover < 0) AS misses, avg(cover) AS mean_cover_margin
FROM sides GROUP BY ALL
"""

LARGE_MARKET_BIAS = f"""
WITH flagged AS (
  SELECT *, EXISTS (FROM teams WHERE teams.team = scored.team AND large_market) AS home_large,
            EXISTS (FROM teams WHERE teams.team = scored.opp AND large_market) AS away_large
  FROM ({_NON_NULL_RESIDUALS}) scored)
SELECT bookmaker_key, home_large, away_large, count(*) AS n, avg(residual) AS bias, avg(abs_residual) AS mae
FROM flagged GROUP BY ALL
"""

GRADED_QUOTES = f"""
SELECT {QUOTE_KEY_SQL}, (epoch_us(commence_time) - epoch_us(snapshot_time_pacific)) // 60000000 AS minutes_to_tip,
       point, home_margin,
       CASE sign(home_margin + point) WHEN 1 THEN 'home' WHEN 0 THEN 'push' WHEN -1 THEN 'away' END AS cover,
       first(point) OVER (PARTITION BY game_id, bookmaker_key ORDER BY snapshot_time_pacific DESC) AS closing_point,
       point - closing_point AS line_value
FROM ({PREGAME_QUOTES}) JOIN ({GAMES}) USING (game_id, team)
"""

CLOSING_LINE_ACCURACY = f"""
WITH lines AS (
  SELECT game_id, bookmaker_key, {SEASON} AS season,
         arg_min(home_margin + point, snapshot_time_pacific) AS opening,
         arg_max(home_margin + point, snapshot_time_pacific) AS closing
  FROM ({PREGAME_QUOTES}) JOIN ({GAMES}) USING (game_id, team)
  WHERE game_date IS NOT NULL AND home_margin IS NOT NULL GROUP BY ALL)
SELECT bookmaker_key, season, n, open_mae, close_mae, close_bias, close_rmse
FROM (SELECT bookmaker_key, season, count(*) AS n, {error_metrics("opening", "open_")}, {error_metrics("closing", "close_")}
      FROM lines GROUP BY ALL)
"""

QUOTE_STEPS = f"""
SELECT {QUOTE_KEY_SQL}, point, lag(snapshot_time_pacific) OVER line AS previous_time, lag(point) OVER line AS previous_point,
       point - previous_point AS point_change
FROM ({PREGAME_QUOTES}) WINDOW line AS (PARTITION BY game_id, bookmaker_key ORDER BY snapshot_time_pacific)
"""

LINE_MOVEMENT = f"""
SELECT game_id, bookmaker_key, count(*) AS n_quotes,
       min(snapshot_time_pacific) AS open_time, arg_min(point, snapshot_time_pacific) AS open_point,
       max(snapshot_time_pacific) AS close_time, arg_max(point, snapshot_time_pacific) AS close_point,
       close_point - open_point AS movement, count(*) FILTER (point_change <> 0) AS n_moves,
       coalesce(max(abs(point_change)), 0) AS largest_move
FROM ({QUOTE_STEPS}) GROUP BY game_id, bookmaker_key
"""

CONSENSUS_LINES = """
SELECT game_id, snapshot_time_pacific, count(*) AS n_books, median(point) AS median_point,
       max(point) AS best_home_point, first(bookmaker_key ORDER BY point DESC, bookmaker_key) AS best_home_book,
       0 - min(point) AS best_away_point, first(bookmaker_key ORDER BY point, bookmaker_key) AS best_away_book
FROM odds WHERE isfinite(point) GROUP BY ALL
"""

BOOKMAKER_JUICE = f"""
WITH sides AS (
  SELECT event_id, bookmaker_key, snapshot_time_utc, {parse_double("price")} AS offered,
         CASE {trim_whitespace("outcome_name")} WHEN {trim_whitespace("home_team")} THEN 'home'
                                        WHEN {trim_whitespace("away_team")} THEN 'away' END AS side
  FROM season_odds
  QUALIFY row_id = min(row_id) OVER (PARTITION BY event_id, bookmaker_key, snapshot_time_utc, side)),
markets AS (
  SELECT bookmaker_key, 1 / host.offered + 1 / guest.offered - 1 AS juice
  FROM sides host JOIN sides guest USING (event_id, bookmaker_key, snapshot_time_utc)
  WHERE host.side = 'home' AND guest.side = 'away' AND host.offered > 1 AND guest.offered > 1)
SELECT bookmaker_key, count(*) AS n_markets, avg(juice) AS mean_juice, min(juice) AS min_juice, max(juice) AS max_juice
FROM markets GROUP BY ALL
"""
