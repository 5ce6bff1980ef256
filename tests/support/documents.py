"""Small tables of synthetic snapshots and pages, most with deliberate data quality issues."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

from courtline import schemas
from tests.support import rows as make

# These day offsets span the backfill cutoff date.
DAYS = [(date(2026, 4, 4) - make.OPENING_DAY).days + offset for offset in range(6)]
MALFORMED_PAYLOADS = [
    None,
    " \xa0",
    "[]",
    "timed out",
    "[{'key': 'cut",
    "{'key': 'not a list'}",
    "[None]",
]
EDGE_CASE_BOOKMAKERS = [
    make.bookmaker("alpha", -1.0),
    make.bookmaker("alpha", 2.5),
    make.bookmaker(None),
    make.bookmaker("o'None") | {"title": 'tab\t"True"\\', "suspended": False},
    {"key": "no markets", "markets": []},
    {
        "key": "no outcomes",
        "markets": [
            {"outcomes": None},
            {"outcomes": [{"name": "\xa0Ash Owls", "price": "n/a"}]},
        ],
    },
    {},
]
EDGE_CASE_GAMES = [
    {},
    {},
    {},
    {"home_team": " Ash Owls\t"},
    {"away_team": None},
    {"commence_time": "TBD"},
]
PLAYER_ROWS = [
    [
        1,
        1,
        "2024-01-01",
        "25-001",
        "ASH",
        "",
        "BAY",
        "W (+5)",
        1,
        "31:05",
        ".512",
        *range(13),
    ],
    [
        2,
        "",
        "2024-01-03",
        "25-003",
        "ASH",
        "&#64;",
        "<a href='/c'>COV</a>",
        "L (-12)",
        "Inactive",
    ],
    ["Rk", "G", "Date", "Age", "Tm", "", "Opp", ""],
    ["x", 3, "soon", "", "", "N", "", "(?)"],
]


def write_edge_case_documents(target_dir: Path) -> None:
    rng = random.Random(0)

    def sample_bookmakers():
        return rng.choices(EDGE_CASE_BOOKMAKERS, k=rng.randrange(5))

    def serialize_or_corrupt(items):
        return rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.25 else repr(items)

    historical_rows = []
    for i in range(30):
        games = [
            make.feed_game(i, *sample_bookmakers()) | rng.choice(EDGE_CASE_GAMES)
            for _ in range(rng.randrange(4))
        ]
        name = f"odds_{make.day(7 * i)}_0900.csv{rng.choice(['', '', '.bak'])}"
        historical_rows.append(
            {
                "file_name": name,
                "payload": serialize_or_corrupt([*games, {"bookmakers": None}]),
            }
        )

    live_rows = []
    for line_no in range(120):
        line = make.live_line(
            rng.choice(DAYS), fetched_on=rng.choice(DAYS), line_no=line_no
        )
        overrides = rng.choice(
            [
                *EDGE_CASE_GAMES,
                {"snapshot_time_pacific": None},
                {"file_name": "stray.csv"},
            ]
        )
        live_rows += [
            line | overrides | {"bookmakers": serialize_or_corrupt(sample_bookmakers())}
        ] * rng.choice([1, 1, 2])

    game_rows = [make.page_row(offset) for offset in DAYS] + [
        make.TEAM_HEADER,
        make.page_row(DAYS[3], score=""),
    ]
    game_rows += [
        make.page_row(DAYS[4], venue, "<b>99</b>&nbsp;", "2OT") for venue in ("@", "N")
    ]
    game_rows += [
        make.page_row(DAYS[5], opponent=""),
        [9, 9, "postponed", *make.page_row(0)[3:]],
    ]
    page_overrides = [{}] * 5 + [
        {"html": None},
        {"playoffs": True},
        {"season": 2021},
        {"kind": "coach"},
    ]
    page_overrides += [
        {"header": [*make.TEAM_HEADER[:6], "For", "Agst", *make.TEAM_HEADER[8:]]}
    ]
    pages = [
        make.page(
            n,
            *rng.choices(game_rows, k=n % 4),
            fetched_on=rng.choice(DAYS) + 1,
            **rng.choice(page_overrides),
        )
        for n in range(60)
    ]
    box_scores_html = make.table_html(["Rk"], PLAYER_ROWS, "pgl_advanced")
    pages += [
        make.page(100 + n, kind="player", subject=ref_id, html=box_scores_html)
        for n, ref_id in enumerate("aab")
    ]
    player_id_rows = [
        {"row_id": n, "ref_id": "a", "player_name": name}
        for n, name in enumerate(["Old Name", "New Name"])
    ]

    outcome_names = ["Ash Owls\xa0", " Bay Elks", "Draw", None]
    season_odds_rows = [
        make.flat_line(
            n, outcome_name=rng.choice(outcome_names), **rng.choice(EDGE_CASE_GAMES)
        )
        for n in range(60)
    ]

    tables = {
        "season_odds": (schemas.SEASON_ODDS_LINE, season_odds_rows),
        "teams": (schemas.TEAM, make.TEAMS),
        "historical_snapshots": (schemas.HISTORICAL_SNAPSHOT, historical_rows),
        "live_snapshots": (schemas.LIVE_SNAPSHOT, live_rows),
        "stat_pages": (schemas.STAT_PAGE, pages),
        "player_ids": (schemas.PLAYER_ID, player_id_rows),
        "game_log_csv": (
            schemas.GAME_LOG_LINE,
            [make.log_line(offset, offset) for offset in DAYS[1::2]],
        ),
        "game_logs": (schemas.GAME_LOG, make.game(DAYS[0])),
        "odds": (schemas.QUOTE, [make.quote(DAYS[0])]),
        "odds_staging": (
            schemas.STAGED_QUOTE,
            [make.quote(offset, "staged", stage_id=offset) for offset in DAYS],
        ),
    }
    for name, (schema, rows) in tables.items():
        make.write_table(target_dir, name, schema, rows)
