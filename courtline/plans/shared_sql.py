"""Shared DuckDB expressions and subqueries for the reference SQL."""

from __future__ import annotations

from collections.abc import Iterable

from courtline.schemas import LOG_COLUMNS, QUOTE_COLUMNS, QUOTE_KEY, STATS


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_double(expr: str) -> str:
    """Return SQL that parses a string as a double, yielding null if it is invalid or non-finite."""
    return finite_or_null(f"try_cast({expr} AS DOUBLE)")


def trim_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return (
        rf"regexp_replace({expr}, '^[\s\v\x{{85}}\pZ]+|[\s\v\x{{85}}\pZ]+$', '', 'g')"
    )


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp, yielding null if it is invalid or has no time zone."""
    has_time_zone = rf"regexp_matches({expr}, 'T.*(Z|[+-]\d\d:?\d\d) *$')"
    return f"CASE WHEN {has_time_zone} THEN try_cast(trim({expr}) AS TIMESTAMPTZ) END"


def parse_date(expr: str) -> str:
    """Return SQL that strictly parses a ``yyyy-MM-dd`` date, yielding null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN try_cast({expr} AS DATE) END"


def local_date(timestamp_expr: str, time_zone: str = "America/Los_Angeles") -> str:
    """Return SQL that converts a timestamp to its calendar date in ``time_zone``."""
    return f"CAST(timezone('{time_zone}', {timestamp_expr}) AS DATE)"


def error_metrics(error_expr: str, prefix: str = "") -> str:
    """Return the SQL aggregates for MAE, RMSE and bias."""
    return f"avg(abs({error_expr})) AS {prefix}mae, sqrt(avg(pow({error_expr}, 2))) AS {prefix}rmse, avg({error_expr}) AS {prefix}bias"


QUOTE_COLUMNS_SQL = expand_template("@", QUOTE_COLUMNS)
QUOTE_KEY_SQL = expand_template("@", QUOTE_KEY)
LOG_COLUMNS_SQL = expand_template("@", LOG_COLUMNS)
SEASON = "CAST(year(game_date + INTERVAL 6 MONTH) AS INT)"
KEY_NOT_NULL = "bookmaker_key IS NOT NULL AND snapshot_time_pacific IS NOT NULL"
EXPORTED_DATE = parse_date(r"regexp_extract(trim(game_date), '^[^ T]*')")

FINITE_LOGS = f"SELECT * REPLACE ({expand_template(finite_or_null('@') + ' AS @', STATS)}) FROM game_logs"

GAMES = "SELECT * FROM game_logs WHERE home QUALIFY team = min(team) OVER (PARTITION BY game_id)"

PREGAME_QUOTES = (
    "SELECT * FROM odds WHERE isfinite(point) AND snapshot_time_pacific < commence_time"
)

_SMALLINT_CAST_TEMPLATE = "CASE WHEN try_cast(@ AS DOUBLE) % 1 = 0 THEN try_cast(try_cast(@ AS DOUBLE) AS SMALLINT) END AS @"
TYPED_LOG_LINES = f"""
SELECT {LOG_COLUMNS_SQL}, row_id
FROM (SELECT * REPLACE (
        {EXPORTED_DATE} AS game_date,
        {expand_template("CASE lower(trim(@)) WHEN 'true' THEN true WHEN 'false' THEN false END AS @", ["home", "ot"])},
        {expand_template(_SMALLINT_CAST_TEMPLATE, ["game", "tm_score", "opp_score", "home_margin"])},
        {expand_template(parse_double("@") + " AS @", STATS)})
      FROM game_log_csv)
WHERE game_id IS NOT NULL AND team IS NOT NULL AND game_date IS NOT NULL
"""

_TIMESTAMP_COLUMNS = [
    "snapshot_time_pacific",
    "snapshot_time_utc",
    "feed_time",
    "commence_time",
    "bookmaker_last_update",
]
PREPARED_SEASON_ODDS = f"""
SELECT typed.*, host.team,
       {local_date("commence_time", "America/New_York")} || '-' || host.team || '-' || guest.team AS game_id
FROM (SELECT * REPLACE (
        {expand_template(trim_whitespace("@") + " AS @", ["home_team", "away_team", "outcome_name"])},
        {expand_template(parse_timestamp("@") + " AS @", _TIMESTAMP_COLUMNS)},
        {expand_template(parse_double("@") + " AS @", ["price", "point"])})
      FROM season_odds) typed
JOIN teams host ON host.full_name = home_team
JOIN teams guest ON guest.full_name = away_team
WHERE outcome_name = home_team AND commence_time IS NOT NULL
"""
