"""Column lists, keys and schemas for the raw feeds and stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
SHORT = ShortType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


class MissingColumnsError(ValueError):
    """Raised when an operator's input is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> None:
    """Raise :class:`MissingColumnsError` if ``df`` lacks any required column. Does not trigger a Spark job."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{input_name} lack the required columns {missing_columns}"
        )


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def make_string_struct(*names: str) -> StructType:
    """Build a struct of nullable string fields."""
    return make_struct(**dict.fromkeys(names, STRING))


def concat_structs(*structs: StructType) -> StructType:
    """Concatenate the fields of several structs, preserving their order."""
    return StructType([field for struct in structs for field in struct])


LABEL = "home_margin"
LOG_KEY = ["game_id", "team"]
QUOTE_KEY = ["game_id", "bookmaker_key", "snapshot_time_pacific"]

# Maps each of a team's own advanced statistics to its column header on a game-log page.
TEAM_STAT_HEADERS = {
    "ortg": "ORtg",
    "drtg": "DRtg",
    "pace": "Pace",
    "ftr": "FTr",
    "three_par": "3PAr",
    "ts_pct": "TS%",
    "trb_pct": "TRB%",
    "ast_pct": "AST%",
    "stl_pct": "STL%",
    "blk_pct": "BLK%",
    "efg_pct": "eFG%",
    "tov_pct": "TOV%",
    "orb_pct": "ORB%",
    "ft_fga": "FT/FGA",
}
OPPONENT_STATS = ["opp_efg_pct", "opp_tov_pct", "opp_orb_pct", "opp_ft_fga"]
STATS = [*TEAM_STAT_HEADERS, *OPPONENT_STATS]

GAME_LOG = make_struct(
    game_id=STRING,
    team=STRING,
    game=SHORT,
    game_date=DATE,
    home=BOOLEAN,
    opp=STRING,
    tm_score=SHORT,
    opp_score=SHORT,
    ot=BOOLEAN,
    **dict.fromkeys(STATS, DOUBLE),
    home_margin=SHORT,
)
LOG_COLUMNS = GAME_LOG.fieldNames()

QUOTE = make_struct(
    game_id=STRING,
    bookmaker_key=STRING,
    snapshot_time_pacific=TIMESTAMP,
    snapshot_time_utc=TIMESTAMP,
    feed_time=TIMESTAMP,
    commence_time=TIMESTAMP,
    home_team=STRING,
    away_team=STRING,
    bookmaker_title=STRING,
    bookmaker_last_update=TIMESTAMP,
    team=STRING,
    price=DOUBLE,
    point=DOUBLE,
)
QUOTE_COLUMNS = QUOTE.fieldNames()
STAGED_QUOTE = concat_structs(make_struct(stage_id=LONG), QUOTE)
AWAY_PRICE = make_struct(
    game_id=STRING,
    bookmaker_key=STRING,
    snapshot_time_pacific=TIMESTAMP,
    away_price=DOUBLE,
)

TEAM = make_struct(full_name=STRING, team=STRING, team_id=LONG, large_market=BOOLEAN)

# The odds feed nests outcomes in markets, markets in bookmakers and bookmakers in games.
OUTCOME = make_struct(name=STRING, price=DOUBLE, point=DOUBLE)
MARKET = make_struct(key=STRING, last_update=STRING, outcomes=ArrayType(OUTCOME))
BOOKMAKER = make_struct(
    key=STRING, title=STRING, last_update=STRING, markets=ArrayType(MARKET)
)
GAME_FIELDS = ["sport_key", "sport_title", "commence_time", "home_team", "away_team"]
GAME = concat_structs(
    make_string_struct("id", *GAME_FIELDS), make_struct(bookmakers=ArrayType(BOOKMAKER))
)

FEED_TIMES = ["feed_time", "previous_feed_time", "next_feed_time"]
SNAPSHOT_TIMES = ["snapshot_time_pacific", "snapshot_time_utc"]

HISTORICAL_SNAPSHOT = make_string_struct(
    "file_name", *FEED_TIMES, "payload", *SNAPSHOT_TIMES
)
LIVE_SNAPSHOT = concat_structs(
    make_struct(file_name=STRING, line_no=INT),
    make_string_struct("event_id", *GAME_FIELDS, "bookmakers", *SNAPSHOT_TIMES),
)

EVENT_COLUMNS = ["event_id", "commence_time", "home_team", "away_team"]
OUTCOME_COLUMNS = [
    "bookmaker_key",
    "bookmaker_title",
    "bookmaker_last_update",
    "market_last_update",
    "outcome_name",
    "price",
    "point",
]
FLAT_ODDS_COLUMNS = [*FEED_TIMES, *SNAPSHOT_TIMES, *EVENT_COLUMNS, *OUTCOME_COLUMNS]

_LINEAGE_FIELDS = make_struct(row_id=LONG, file_name=STRING)
SEASON_ODDS_LINE = concat_structs(
    _LINEAGE_FIELDS, make_string_struct(*FLAT_ODDS_COLUMNS, "fetch_date")
)
GAME_LOG_LINE = concat_structs(_LINEAGE_FIELDS, make_string_struct(*LOG_COLUMNS))

STAT_PAGE = make_struct(
    page_id=LONG,
    kind=STRING,
    subject=STRING,
    season=INT,
    playoffs=BOOLEAN,
    fetched_at=TIMESTAMP,
    html=STRING,
)
API_RESPONSE = make_struct(
    response_id=LONG,
    endpoint=STRING,
    league=STRING,
    request_day=DATE,
    season=INT,
    team=STRING,
    fetched_at=TIMESTAMP,
    body=STRING,
)
PLAYER_ID = make_struct(row_id=LONG, player_name=STRING, ref_id=STRING, stats_id=STRING)
INJURY_FRAGMENT = make_struct(
    fragment_id=LONG,
    report_id=LONG,
    report_time=TIMESTAMP,
    page_no=INT,
    header_names=ArrayType(STRING),
    cells=ArrayType(ArrayType(STRING)),
)
