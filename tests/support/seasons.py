"""Synthetic four-team league data with just enough dates for the default folds, plus edge-case rows."""

from __future__ import annotations

import random
from pathlib import Path

from courtline import schemas
from tests.support import rows as make

DAYS = 480
EDGE_CASE_LOGS = {
    100: {"pace": float("nan")},
    301: {"home_margin": None},
    500: {"home": None},
    603: {"home": False},
    700: {"game_date": None},
    801: {"opp": None},
    900: {"ortg": float("inf")},
}


def write_small_league(data_dir: Path) -> None:
    rng = random.Random(0)
    games = make.random_games(DAYS)
    for index, overrides in EDGE_CASE_LOGS.items():
        games[index][0] |= overrides
    del games[400][1]

    def generate_quotes(game_id: str, day_offset: int):
        for book, minute in rng.sample(
            [(book, minute) for book in "xy" for minute in (0, 60, 360)], 4
        ):
            point = rng.choice([*range(-6, 7), 0.5, None, float("nan")])
            price = rng.choice([1.87, 1.95, None, 0.0])
            yield make.quote(
                day_offset,
                book,
                minute,
                point,
                game_id=game_id,
                team=game_id.split("-")[3],
                price=price,
            )

    odds = [
        quote
        for index, (home, *_) in enumerate(games)
        for quote in generate_quotes(home["game_id"], index // 2)
    ]
    upcoming_ids = [
        f"{make.day(DAYS)}-{matchup}" for matchup in ("ASH-BAY", "COV-DUN", "ASH-NEW")
    ]
    staged = [
        quote
        for game_id in upcoming_ids * 3
        for quote in generate_quotes(game_id, DAYS)
    ] + odds[:5]

    make.write_table(
        data_dir, "game_logs", schemas.GAME_LOG, [log for game in games for log in game]
    )
    make.write_table(data_dir, "odds", schemas.QUOTE, odds)
    away_prices = [
        quote | {"away_price": rng.choice([1.9, 2.05, 1.0, float("nan"), None])}
        for quote in odds[::2]
    ]
    make.write_table(data_dir, "away_prices", schemas.AWAY_PRICE, away_prices)
    staged_with_ids = [
        quote | {"stage_id": index} for index, quote in enumerate(staged)
    ]
    make.write_table(data_dir, "odds_staging", schemas.STAGED_QUOTE, staged_with_ids)

    def make_line(line_no: int) -> dict:
        books = (
            make.bookmaker(rng.choice(["x", "y", None]), rng.randrange(-40, 40))
            for _ in range(3)
        )
        return make.live_line(
            DAYS + line_no % 2,
            *books,
            fetched_on=DAYS + rng.randrange(-3, 3),
            line_no=line_no,
        )

    make.write_table(data_dir, "teams", schemas.TEAM, make.TEAMS)
    make.write_table(
        data_dir,
        "live_snapshots",
        schemas.LIVE_SNAPSHOT,
        [make_line(line_no) for line_no in range(40)] * 2,
    )


def write_mispriced_league(data_dir: Path) -> None:
    """Write a league with the same teams and one bookmaker whose spreads are far from the expected margins."""
    rng = random.Random(1)
    games = make.random_games(DAYS)
    odds = [
        make.quote(
            index // 2,
            "x",
            minute,
            rng.uniform(-25, 25),
            game_id=home["game_id"],
            team=home["team"],
        )
        for index, (home, _) in enumerate(games)
        for minute in (0, 60)
    ]
    make.write_table(
        data_dir, "game_logs", schemas.GAME_LOG, [log for game in games for log in game]
    )
    make.write_table(data_dir, "odds", schemas.QUOTE, odds)
    make.write_table(
        data_dir,
        "away_prices",
        schemas.AWAY_PRICE,
        [quote | {"away_price": 1.91} for quote in odds],
    )
