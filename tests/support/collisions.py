"""Small random tables with low-cardinality columns, so key collisions, ties and edge cases are common.

All values are synthetic, and many are deliberately invalid.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

from courtline import schemas
from tests.support.rows import utc, write_table

NAN, INFINITY = float("nan"), float("inf")
TEAM_CODES = ["A", "B", "a", "É"]
TEAM_NAMES = ["A Town", "B Town", "a Town", "É Town"]
DAYS = [
    date(2025, 4, 14) + timedelta(days=offset)
    for offset in (-290, -288, -287, -286, -9, -6, -5, -3, -1, 0, 1)
]
GAME_IDS = [
    f"{day}-{home}-{away}" for day in DAYS for home in TEAM_CODES for away in TEAM_CODES
]
QUOTE_GAME_IDS = [
    *GAME_IDS[::20],
    "2025-04-13-A-Z",
    "2025-04-12-B-a",
    "2025-05-01-A-A",
    "2025-02-30-A-B",
    "odd",
]
TIMESTAMPS = [
    utc(f"2025-03-09T{time_str}")
    for time_str in ("07:59:59.999999", "08:00", "09:30", "10:00:30", "23:00")
]
TIMESTAMP_STRINGS = [
    "2025-04-13T23:00:00Z",
    " 2025-04-13T21:00:00.5-07:00 ",
    "2025-04-11T12:00:00+00:00",
] * 3 + ["TBD", "", None]
NUMERIC_STRINGS = [
    "1.91",
    " 2 ",
    "116.0",
    "-3.5",
    "1",
    "40000",
    "nan",
    "1,91",
    "",
    None,
]
RAW_TEAM_NAMES = [*TEAM_NAMES, "\xa0A Town\t", "A Town", "A City", "a town", "", None]
PLAYERS = ["Al", "al", "AL ", "Zoë", "ZOË", "", None]
INJURY_HEADERS = ["Game Date", " Team", "Player Name\xa0", "Current Status"]


def write_colliding_tables(target_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)

    def write_random_table(name, schema, n_rows, unique_key=(), **domains):
        rows = [
            {column: rng.choice(values) for column, values in domains.items()}
            for _ in range(n_rows)
        ]
        rows = [{schema.names[0]: 3 * i} | row for i, row in enumerate(rows)]
        if unique_key:
            rows = list(
                {
                    tuple(row[column] for column in unique_key): row for row in rows
                }.values()
            )
        rng.shuffle(rows)
        write_table(target_dir, name, schema, rows)

    scores = [100, 101, 103] * 30 + [32767, -32768, None]
    quote_domains = {
        "game_id": QUOTE_GAME_IDS,
        "team": TEAM_CODES,
        "feed_time": [*TIMESTAMPS[:2], None],
        "commence_time": [*TIMESTAMPS[-2:], None],
        "price": [1.91, NAN, None],
        "point": [-3.0, -1.0, -0.5, 0.0, 1.0, 3.0, NAN, -INFINITY, None],
    }
    bookmaker_keys = ["x", "X", "é", ""]
    player_records = [
        {"playerName": name, "games": games}
        for name in PLAYERS
        for games in (3, "3", 2.5, None)
    ]
    report_rows = [
        [str(day), team, player, status]
        for day in (*DAYS[-2:], "soon")
        for team in RAW_TEAM_NAMES
        for player in PLAYERS
        for status in ("OUT", "Out ", "Doubtful", None)
    ]

    team_domains = {
        "full_name": [*TEAM_NAMES, "A City"],
        "team": TEAM_CODES,
        "team_id": [1, 2],
        "large_market": [True, False],
    }
    write_random_table("teams", schemas.TEAM, 50, ["full_name"], **team_domains)
    write_random_table(
        "game_logs",
        schemas.GAME_LOG,
        900,
        schemas.LOG_KEY,
        game_id=GAME_IDS,
        team=TEAM_CODES,
        opp=TEAM_CODES * 5 + [None],
        game_date=DAYS * 2 + [None],
        home=[True, False] * 4 + [None],
        tm_score=scores,
        opp_score=scores,
        home_margin=[-3, 0, 1, 3] * 30 + [-32768, None],
        **dict.fromkeys(schemas.STATS, [0.5, 1.0, 99.5] * 1500 + [NAN, INFINITY, None]),
    )
    write_random_table(
        "odds",
        schemas.QUOTE,
        400,
        schemas.QUOTE_KEY,
        **quote_domains,
        bookmaker_key=bookmaker_keys,
        snapshot_time_pacific=TIMESTAMPS,
    )
    nullable_key_domains = {
        "bookmaker_key": [*bookmaker_keys, None],
        "snapshot_time_pacific": [*TIMESTAMPS, None],
    }
    write_random_table(
        "odds_staging",
        schemas.STAGED_QUOTE,
        500,
        **quote_domains,
        **nullable_key_domains,
    )
    write_random_table(
        "season_odds",
        schemas.SEASON_ODDS_LINE,
        2000,
        file_name=[f"odds{i}.csv" for i in range(300)],
        event_id=[*"abcdefgh", None],
        bookmaker_key=[*bookmaker_keys, None],
        fetch_date=["2025-04-13", "2025-02-30", None],
        **dict.fromkeys(
            ["commence_time", "feed_time", *schemas.SNAPSHOT_TIMES], TIMESTAMP_STRINGS
        ),
        **dict.fromkeys(["home_team", "away_team", "outcome_name"], RAW_TEAM_NAMES),
        **dict.fromkeys(["price", "point"], NUMERIC_STRINGS),
    )
    write_random_table(
        "game_log_csv",
        schemas.GAME_LOG_LINE,
        1500,
        file_name=["logs.csv"],
        game_id=[*GAME_IDS, "odd", None],
        team=[*TEAM_CODES, None],
        game_date=[
            "2025-04-13",
            " 2025-04-12 00:00:00",
            "2020-01-01",
            "2025-02-30",
            "",
            None,
        ],
        home=["True", " FALSE ", "neutral", None],
        **dict.fromkeys(["tm_score", "home_margin", "ortg"], NUMERIC_STRINGS),
    )
    file_names = [
        "L0odds_2026-04-07_0900.csv",
        "odds_2026-04-14_9999.csv",
        "odds_2026-02-30_0900.csv",
        "",
    ]
    write_random_table(
        "historical_snapshots",
        schemas.HISTORICAL_SNAPSHOT,
        20,
        ["file_name"],
        file_name=file_names,
    )
    live_domains = {
        "file_name": file_names,
        "line_no": [1, 2],
        "home_team": RAW_TEAM_NAMES,
    }
    write_random_table(
        "live_snapshots",
        schemas.LIVE_SNAPSHOT,
        20,
        ["file_name", "line_no"],
        **live_domains,
    )
    write_random_table(
        "api_responses",
        schemas.API_RESPONSE,
        300,
        endpoint=[
            "odds_live",
            "odds_historical",
            "player_totals",
            "team_advanced",
            "other",
        ],
        league=["L0", ""],
        request_day=[date(2025, 3, 8), date(2025, 3, 9), None],
        season=[1992, 1993, 2025, 2026, None],
        fetched_at=TIMESTAMPS,
        body=[
            *(json.dumps(rng.sample(player_records, 5)) for _ in range(3)),
            *(
                '[{"id": "e", "bookmakers": [{}, {}]}, {"bookmakers": null}]',
                '{"timestamp": "t", "data": [{}, 1]}',
            ),
            *(
                '{"data": []}',
                '{"data": {}}',
                "[{}, null]",
                "[{}] x",
                "[1]",
                "[]",
                "null",
                "",
                None,
            ),
        ],
    )
    write_random_table(
        "player_ids",
        schemas.PLAYER_ID,
        12,
        player_name=PLAYERS,
        ref_id=["r", None],
        stats_id=["10.0", "1.00", None],
    )
    write_random_table(
        "injury_fragments",
        schemas.INJURY_FRAGMENT,
        60,
        report_id=[1, 2, 3, 4],
        report_time=TIMESTAMPS[:3],
        page_no=[1, 2],
        header_names=[INJURY_HEADERS] * 4
        + [
            [*INJURY_HEADERS, "Team", None, "Empty"],
            INJURY_HEADERS[:3],
            ["", "team"],
            [],
            None,
        ],
        cells=[
            *([*rng.sample(report_rows, 6), None, ["short"]] for _ in range(20)),
            [],
            None,
        ],
    )
