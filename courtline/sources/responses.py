"""Parsers for saved JSON responses from the odds feed and the player-statistics service.

Every parser keeps one row per response and adds a ``status`` column (``ok``, ``empty``, ``undecodable``
or ``missing``), so a job can report failed fetches without parsing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.functions.nested import (
    parse_json_records,
    parse_json_value,
    payload_status,
)
from courtline.operators.relational import evaluate_once
from courtline.schemas import (
    DOUBLE,
    GAME_FIELDS,
    concat_structs,
    make_struct,
    require_columns,
    make_string_struct,
)

LIVE_ENDPOINT = "odds_live"
SEASON_ENDPOINTS = ["player_advanced", "player_totals", "player_playoff_totals"]
TEAM_ENDPOINT = "team_advanced"
PLAYER_COUNTS = ["season", "games", "minutes", "points", "assists"]
PLAYER_RATES = ["efficiency", "usage"]

# Nested arrays are declared as strings to preserve the raw JSON, including fields not yet in any schema.
_LIVE_GAME = make_string_struct("id", *GAME_FIELDS, "bookmakers")
_ENVELOPE = make_string_struct(
    "timestamp", "previous_timestamp", "next_timestamp", "data"
)
_PLAYER = concat_structs(
    make_string_struct("playerName", "team"),
    make_struct(**dict.fromkeys(PLAYER_COUNTS + PLAYER_RATES, DOUBLE)),
)


def parse_live_odds_responses(responses_df: DataFrame) -> DataFrame:
    """Parse live odds responses into a ``records`` array of games."""
    return _parse_record_arrays(
        _filter_by_endpoints(responses_df, LIVE_ENDPOINT), _LIVE_GAME
    )


def parse_player_responses(responses_df: DataFrame) -> DataFrame:
    """Parse per-season and per-team player-statistics responses into a ``records`` array of players."""
    return _parse_record_arrays(
        _filter_by_endpoints(responses_df, *SEASON_ENDPOINTS, TEAM_ENDPOINT), _PLAYER
    )


def parse_historical_odds_responses(responses_df: DataFrame) -> DataFrame:
    """Parse historical odds responses into an ``envelope`` struct and a game count, ``n_games``."""
    parsed_df = evaluate_once(
        _filter_by_endpoints(responses_df, "odds_historical"),
        envelope=parse_json_value("body", _ENVELOPE),
    )
    counted_df = evaluate_once(parsed_df, n_games=F.json_array_length("envelope.data"))
    return counted_df.withColumn(
        "status", payload_status("body", F.col("n_games"))
    ).drop("body")


def _filter_by_endpoints(responses_df: DataFrame, *endpoints: str) -> DataFrame:
    require_columns(responses_df, ["response_id", "endpoint", "body"], "responses")
    return responses_df.filter(F.col("endpoint").isin(*endpoints))


def _parse_record_arrays(
    responses_df: DataFrame, record_schema: StructType
) -> DataFrame:
    parsed_df = evaluate_once(
        responses_df, records=parse_json_records("body", record_schema)
    )
    return parsed_df.withColumn(
        "status", payload_status("body", F.array_size("records"))
    ).drop("body")
