"""Test copies of the input tables with synthetic corruption and key skew."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_NULL_COLUMNS = {
    "teams": {"full_name", "team", "team_id", "large_market"},
    "game_logs": {"game_id", "team"},
    "odds": {"game_id", "bookmaker_key", "snapshot_time_pacific", "team"},
    "away_prices": {"game_id", "bookmaker_key", "snapshot_time_pacific"},
    "odds_staging": {"stage_id", "game_id", "team"},
    "historical_snapshots": {"file_name"},
    "live_snapshots": {"file_name", "line_no"},
    "season_odds": {"row_id", "file_name"},
    "game_log_csv": {"row_id", "file_name"},
    "stat_pages": {"page_id", "kind", "subject", "season", "playoffs", "fetched_at"},
    "api_responses": {"response_id", "endpoint", "league", "fetched_at"},
    "player_ids": {"row_id"},
    "injury_fragments": {"fragment_id", "report_id", "report_time", "page_no"},
}
# To create skew, every third row takes the first row's values in these columns.
SKEWED_COLUMNS = {
    "game_logs": ["team"],
    "odds": ["game_id", "bookmaker_key", "team", "commence_time"],
    "odds_staging": ["game_id", "bookmaker_key", "snapshot_time_pacific", "team"],
    "season_odds": ["file_name", "event_id", "bookmaker_key"],
    "game_log_csv": ["game_id", "team"],
    "stat_pages": ["subject"],
    "player_ids": ["player_name"],
    "injury_fragments": ["report_id"],
}
UNIQUE_KEYS = {
    "game_logs": ["game_id", "team"],
    "odds": ["game_id", "bookmaker_key", "snapshot_time_pacific"],
}


def write_messy_tables(source_dir: Path, target_dir: Path) -> None:
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        first_row = dict(rows[0])
        for i, row in list(enumerate(rows))[::3]:
            row.update(
                {column: first_row[column] for column in SKEWED_COLUMNS.get(name, [])}
            )
            if name == "odds":
                row["snapshot_time_pacific"] = first_row[
                    "snapshot_time_pacific"
                ] - timedelta(seconds=i)
        rows = [
            _corrupt_row(
                row, non_null_columns, rate=0.0005 if name == "game_logs" else 0.02
            )
            for row in rows
        ]
        if name in UNIQUE_KEYS:
            rows = list(
                {
                    tuple(row[column] for column in UNIQUE_KEYS[name]): row
                    for row in rows
                }.values()
            )
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    for name in NON_NULL_COLUMNS:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )


def _corrupt_row(row: dict, non_null_columns: set[str], rate: float) -> dict:
    """Randomly corrupt nullable columns, seeding from the row's contents so duplicate rows stay identical."""
    rng = random.Random(repr(row))

    def corrupt_value(value):
        return (
            rng.choice([None, float("nan"), float("inf")])
            if isinstance(value, float)
            else None
        )

    return {
        name: (
            corrupt_value(value)
            if name not in non_null_columns and rng.random() < rate
            else value
        )
        for name, value in row.items()
    }
