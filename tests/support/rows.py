"""Builders for small test inputs. All teams, bookmakers, games and pages are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from courtline import schemas
from courtline.operators.relational import create_small_dataframe

OPENING_DAY = date(2024, 1, 1)
TEAMS = [
    {"full_name": "Ash Owls", "team": "ASH", "team_id": 1, "large_market": True},
    {"full_name": "Ashford Owls", "team": "ASH", "team_id": 1, "large_market": True},
    {"full_name": "Bay Elks", "team": "BAY", "team_id": 2, "large_market": False},
    {"full_name": "Cove Rays", "team": "COV", "team_id": 3, "large_market": False},
]
TEAM_HEADER = [
    "Rk",
    "Gtm",
    "Date",
    "",
    "Opp",
    "Rslt",
    "Tm",
    "Opp",
    "OT",
    *schemas.TEAM_STAT_HEADERS.values(),
]
TEAM_HEADER += ["eFG%", "TOV%", "ORB%", "FT/FGA"]


def day(number: int) -> date:
    return OPENING_DAY + timedelta(days=number)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_small_dataframe(spark, rows, schema)


def evaluate(spark, column_fn, values, data_type=schemas.STRING) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(
        spark,
        schemas.make_struct(value=data_type),
        [{"value": value} for value in values],
    )
    return df.select(column_fn("value").alias("result")).toArrow()["result"].to_pylist()


def write_table(data_dir: Path, name: str, schema, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)),
        data_dir / f"{name}.parquet",
    )


def teams(spark):
    return make_df(spark, schemas.TEAM, TEAMS)


def game(
    number: int, host: str = "ASH", guest: str = "BAY", margin: int | None = 5, **stats
) -> list[dict]:
    """Build the home and away logs for a game; ``stats`` overrides fields of the home log only."""
    common = {
        "game_id": f"{day(number)}-{host}-{guest}",
        "game_date": day(number),
        "home_margin": margin,
    }
    common |= {"game": 1, "ot": False, **dict.fromkeys(schemas.STATS, 1.0)}
    home_score = None if margin is None else 100 + margin
    return [
        common
        | {
            "team": host,
            "opp": guest,
            "home": True,
            "tm_score": home_score,
            "opp_score": 100,
        }
        | stats,
        common
        | {
            "team": guest,
            "opp": host,
            "home": False,
            "tm_score": 100,
            "opp_score": home_score,
        },
    ]


def logs(spark, *games: list[dict]):
    return make_df(spark, schemas.GAME_LOG, [row for rows in games for row in rows])


def random_games(num_days: int, seed: int = 0) -> list[list[dict]]:
    """Generate two games per day among four teams, with random margins and stats."""
    rng = random.Random(seed)
    games = []
    for day_offset in range(num_days):
        team_codes = rng.sample(["ASH", "BAY", "COV", "DUN"], 4)
        for home_team, away_team in (team_codes[:2], team_codes[2:]):
            rows = game(day_offset, home_team, away_team, rng.randint(-20, 20))
            games.append(
                [
                    row | {stat: rng.uniform(0, 100) for stat in schemas.STATS}
                    for row in rows
                ]
            )
    return games


def quote(
    number: int = 0,
    book: str = "alpha",
    minute: int = 0,
    point: float | None = -3.5,
    **overrides,
) -> dict:
    """Build a quote for day ``number``, captured ``minute`` minutes after 17:00 UTC; tip-off is at 23:00 UTC."""
    snapshot_time = utc(f"{day(number)}T17:00") + timedelta(minutes=minute)
    return {
        "game_id": f"{day(number)}-ASH-BAY",
        "team": "ASH",
        "bookmaker_key": book,
        "snapshot_time_pacific": snapshot_time,
        "snapshot_time_utc": snapshot_time,
        "commence_time": utc(f"{day(number)}T23:00"),
        "price": 1.91,
        "point": point,
    } | overrides


def quotes(spark, *rows: dict, first_stage_id: int = 1):
    return make_df(
        spark,
        schemas.STAGED_QUOTE,
        [row | {"stage_id": n} for n, row in enumerate(rows, first_stage_id)],
    )


def bookmaker(key: str | None = "alpha", point: float = -3.5) -> dict:
    outcomes = [
        {"name": "Bay Elks", "price": 1.87, "point": -point},
        {"name": "Ash Owls", "price": 1.95, "point": point},
    ]
    return {
        "key": key,
        "title": "A Book",
        "markets": [{"key": "spreads", "outcomes": outcomes}],
    }


def feed_game(number: int = 0, *books: dict) -> dict:
    team_names = {"home_team": "Ash Owls", "away_team": "Bay Elks"}
    return {
        "id": f"e{number}",
        "commence_time": f"{day(number)}T23:00:00Z",
        **team_names,
        "bookmakers": list(books),
    }


def live_line(
    number: int = 0, *books: dict, fetched_on: int | None = None, **overrides
) -> dict:
    fetch_date = day(number if fetched_on is None else fetched_on)
    return feed_game(number) | {
        "file_name": f"odds_{fetch_date}_0900.csv",
        "line_no": 1,
        "event_id": f"e{number}",
        "bookmakers": repr(list(books or [bookmaker()])),
        "snapshot_time_pacific": f"{fetch_date}T09:00:00-08:00",
        "snapshot_time_utc": f"{fetch_date}T17:00:00Z",
        **overrides,
    }


def flat_line(row_id: int, number: int = 0, **overrides) -> dict:
    outcome = {
        "bookmaker_key": "alpha",
        "outcome_name": "Ash Owls",
        "price": "1.91",
        "point": "-3.5",
    }
    return (
        live_line(number)
        | outcome
        | {"row_id": row_id, "file_name": "odds_a.csv"}
        | overrides
    )


def log_line(row_id: int, number: int = 0, **overrides) -> dict:
    string_fields = {name: str(value) for name, value in game(number)[0].items()}
    return string_fields | {"row_id": row_id, "file_name": "logs.csv"} | overrides


def table_html(
    header: list[str], rows: list[list], table_id: str = "team_game_log_adv_reg"
) -> str:
    def render_row(tag, cells):
        return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"

    thead = (
        f"<thead><tr><th colspan=5>Group</th></tr>{render_row('th', header)}</thead>"
    )
    return f'<table id="{table_id}"><col><col>{thead}<tbody>{"".join(render_row("td", row) for row in rows)}</tbody></table>'


def page_row(
    number: int,
    venue: str = "",
    score: object = 105,
    overtime: str = "",
    opponent: str = "BAY",
) -> list:
    return [
        1,
        1,
        day(number),
        venue,
        opponent,
        "W",
        score,
        100,
        overtime,
        *range(1, 19),
    ]


def page(
    page_id: int,
    *rows: list,
    header: list[str] = TEAM_HEADER,
    fetched_on: int = 0,
    **overrides,
) -> dict:
    return {
        "page_id": page_id,
        "kind": "team",
        "subject": "ASH",
        "season": 2024,
        "playoffs": False,
        "fetched_at": utc(f"{day(fetched_on)}T20:00"),
        "html": table_html(header, list(rows)),
    } | overrides


def pages(spark, *rows: dict):
    return make_df(spark, schemas.STAT_PAGE, rows)
