"""Decode and flatten raw odds snapshots.

Exploding never drops a row: an empty, null or undecodable array yields one row whose nested fields are
null. Flattening needs no shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import within
from courtline.functions.naming import parse_snapshot_file_name
from courtline.functions.nested import parse_python_records, payload_status
from courtline.functions.numbers import finite_or_null
from courtline.functions.times import PACIFIC, instant, local_date
from courtline.operators.relational import evaluate_once
from courtline.schemas import BOOKMAKER, GAME, GAME_FIELDS, require_columns

_PAYLOAD_ORDER = ["bookmaker_no", "market_no", "outcome_no"]
# Sort columns that put flattened live quotes in source file order.
LISTING_ORDER = ["file_name", "line_no", *_PAYLOAD_ORDER]


def decode_historical(snapshots: DataFrame) -> DataFrame:
    """Replace ``payload`` with the decoded ``games``, their count ``n_items`` and a ``status``."""
    require_columns(snapshots, ["payload"], "historical snapshots")
    return _with_status(
        evaluate_once(snapshots, games=parse_python_records("payload", GAME)),
        "payload",
        "games",
    )


def decode_live(snapshots: DataFrame) -> DataFrame:
    """Replace ``bookmakers`` with the decoded ``books``, their count ``n_items`` and a ``status``."""
    require_columns(snapshots, ["bookmakers"], "live snapshots")
    return _with_status(
        evaluate_once(snapshots, books=parse_python_records("bookmakers", BOOKMAKER)),
        "bookmakers",
        "books",
    )


def explode_games(decoded: DataFrame) -> DataFrame:
    """Explode decoded historical snapshots to one row per game, in the layout of decoded live snapshots."""
    games = _explode_with_position(decoded, F.col("games"), "game")
    fields = {name: F.col(f"game.{name}") for name in GAME_FIELDS}
    flattened = games.withColumns(
        {"event_id": F.col("game.id"), **fields, "books": F.col("game.bookmakers")}
    )
    return flattened.drop("games", "game")


def explode_outcomes(games: DataFrame) -> DataFrame:
    """Explode each game's ``books`` to one row per bookmaker, market and outcome."""
    books = _explode_with_position(games, F.col("books"), "bookmaker")
    markets = _explode_with_position(books, F.col("bookmaker.markets"), "market")
    outcomes = _explode_with_position(markets, F.col("market.outcomes"), "outcome")
    fields = {
        "bookmaker_key": F.col("bookmaker.key"),
        "bookmaker_title": F.col("bookmaker.title"),
        "bookmaker_last_update": F.col("bookmaker.last_update"),
        "market_last_update": F.col("market.last_update"),
        "outcome_name": F.col("outcome.name"),
        "price": finite_or_null("outcome.price"),
        "point": finite_or_null("outcome.point"),
        "unique_key": F.concat(
            "event_id", F.lit("_"), "bookmaker.key", F.lit("_"), "outcome.name"
        ),
    }
    return outcomes.withColumns(fields).drop("books", "bookmaker", "market", "outcome")


def flatten_live(snapshots: DataFrame) -> DataFrame:
    """Flatten live snapshots into two-sided odds."""
    return explode_outcomes(decode_live(snapshots))


def flatten_historical(snapshots: DataFrame) -> DataFrame:
    """Flatten historical snapshots into two-sided odds."""
    return explode_outcomes(explode_games(decode_historical(snapshots)))


def count_rows_by_level(flat_odds: DataFrame) -> DataFrame:
    """Return one row with the row counts before and after each explode, computed from flat odds in one pass.

    Each parent row is counted once, through the flattened row that comes first at every level below it.
    """
    if "game_no" not in flat_odds.columns:
        flat_odds = flat_odds.withColumn("game_no", F.lit(1))
    position_cols = ["game_no", *_PAYLOAD_ORDER]
    counts = [
        F.count_if(F.greatest(F.lit(1), *position_cols[depth:]) == 1).alias(
            f"{level}_rows"
        )
        for depth, level in enumerate(["input", "game", "bookmaker", "market"])
    ]
    return flat_odds.agg(*counts, F.count("*").alias("outcome_rows"))


def snapshot_day() -> Column:
    """Return the Pacific date of a raw snapshot row, or null if its timestamp cannot be parsed."""
    return local_date(instant("snapshot_time_pacific"), PACIFIC)


def summarise_snapshot_files(
    snapshots: DataFrame, since: date | None, until: date | None
) -> DataFrame:
    """Return one row per file with its parsed name, ``n_rows`` and whether its date is in range (``selected``)."""
    files = snapshots.groupBy("file_name").agg(F.count("*").alias("n_rows"))
    return files.withColumns(parse_snapshot_file_name("file_name")).withColumn(
        "selected", within("file_day", since, until)
    )


def _with_status(decoded: DataFrame, payload_col: str, items_col: str) -> DataFrame:
    n_items = F.array_size(items_col)
    return decoded.withColumns(
        {"n_items": n_items, "status": payload_status(payload_col, n_items)}
    ).drop(payload_col)


def _explode_with_position(df: DataFrame, items: Column, name: str) -> DataFrame:
    """Explode ``items`` with a 1-based position in ``<name>_no``; a null or empty array yields one row at position 0."""
    position_col = f"{name}_no"
    exploded = df.select("*", F.posexplode_outer(items).alias(position_col, name))
    return exploded.withColumn(
        position_col, F.coalesce(F.col(position_col) + 1, F.lit(0))
    )
