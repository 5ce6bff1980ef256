"""Tests that compare query output with hand-calculated results. All input data is synthetic."""

import math

import pytest

from courtline import schemas
from courtline.plans import features, feeds, logs, market, players
from tests.support import rows as make
from tests.support.compare import collect_sorted_values

FIRST = "2024-01-01-ASH-BAY"
SECOND = "2024-01-02-ASH-BAY"
THIRD = "2024-07-01-BAY-ASH"
TABLE_SCHEMAS = {
    "teams": schemas.TEAM,
    "game_logs": schemas.GAME_LOG,
    "odds": schemas.QUOTE,
    "odds_staging": schemas.STAGED_QUOTE,
    "season_odds": schemas.SEASON_ODDS_LINE,
    "live_snapshots": schemas.LIVE_SNAPSHOT,
    "game_log_csv": schemas.GAME_LOG_LINE,
    "injury_fragments": schemas.INJURY_FRAGMENT,
}
# The home teams win by 5, lose by 2 and, in the next season, win by 10. Using the latest quotes, bookmaker
# alpha has residuals of 1.5, -6 and 13; beta has a residual of 0 and one game with a null point spread.
MARKET_TABLES = {
    "teams": make.TEAMS,
    "game_logs": [
        *make.game(0, margin=5),
        *make.game(1, margin=-2),
        *make.game(182, "BAY", "ASH", 10),
    ],
    "odds": [
        make.quote(0, "alpha", 0, -1.0),
        make.quote(0, "alpha", 60, -3.5),
        make.quote(0, "beta", 0, -5.0),
        make.quote(1, "alpha", 0, -1.0),
        make.quote(1, "alpha", 360, -4.0),
        make.quote(1, "beta", 0, None),
        make.quote(182, "alpha", 0, 3.0, game_id=THIRD, team="BAY"),
    ],
}


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            make.write_table(tmp_path, name, TABLE_SCHEMAS[name], rows)
        result_df = query(spark, str(tmp_path))
        return collect_sorted_values(result_df, *result_df.columns)

    return run_query


def test_qualified_bookmakers(result_of):
    game_logs = [
        log for day in range(500) for log in make.game(day, margin=4 if day % 2 else -4)
    ]
    points = {"high": 3.0, "level": 0.0, "even": 0.0, "short": -9.0}
    odds = [
        make.quote(day, book, point=point)
        for book, point in points.items()
        for day in range(500)
    ]
    assert result_of(
        market.qualified_bookmakers, game_logs=game_logs, odds=odds[:-1]
    ) == [
        ("even", 1, 500, 0, 4, 4),
        ("high", 3, 500, 3, 4, 5),
        ("level", 2, 500, 0, 4, 4),
    ]


def test_calibration_points(result_of):
    overall_stats = (20.5 / 4, -7, 12)
    assert result_of(market.calibration_points, **MARKET_TABLES) == [
        (FIRST, "alpha", -3.5, 5, 1.5, *overall_stats),
        (FIRST, "beta", -5, 5, 0, *overall_stats),
        (SECOND, "alpha", -4, -2, 6, *overall_stats),
        (SECOND, "beta", None, -2, None, *overall_stats),
        (THIRD, "alpha", 3, 10, 13, *overall_stats),
    ]


def test_spread_calibration(result_of):
    assert result_of(market.spread_calibration, **MARKET_TABLES) == [
        (-5, 1, -5, 5, 0, 0, 1, None),
        (-4, 2, -3.75, 1.5, 3.75, 1, 0, 0.5),
        (3, 1, 3, 10, 13, 1, 0, 1),
    ]


def test_team_cover_rates(result_of):
    assert result_of(market.team_cover_rates, **MARKET_TABLES) == [
        ("ASH", 2024, 2, 1, 0, 1, (0.75 - 6) / 2),
        ("ASH", 2025, 1, 0, 0, 1, -13),
        ("BAY", 2024, 2, 1, 0, 1, (6 - 0.75) / 2),
        ("BAY", 2025, 1, 1, 0, 0, 13),
    ]


def test_large_market_bias(result_of):
    assert result_of(market.large_market_bias, **MARKET_TABLES) == [
        ("alpha", False, True, 1, 13, 13),
        ("alpha", True, False, 2, -2.25, 3.75),
        ("beta", True, False, 1, 0, 0),
    ]


def test_closing_line_accuracy_excludes_quote_at_tip_off(result_of):
    assert result_of(market.closing_line_accuracy, **MARKET_TABLES) == [
        ("alpha", 2024, 2, 3.5, 2.25, -0.75, math.sqrt((1.5**2 + 3**2) / 2)),
        ("alpha", 2025, 1, 13, 13, 13, 13),
        ("beta", 2024, 1, 0, 0, 0, 0),
    ]


def test_home_games_are_numbered_by_date_then_id_with_null_dates_last(result_of):
    both_home_logs = [log | {"home": True} for log in make.game(1, "COV", "BAY")]
    game_logs = [
        *make.game(0, game_date=None),
        *both_home_logs,
        *make.game(1),
        *make.game(2, home=None),
    ]
    game_logs += make.game(3, game_date=make.day(-1))
    assert [row[:4] for row in result_of(logs.home_games, game_logs=game_logs)] == [
        (FIRST, 4, None, "ASH"),
        (SECOND, 2, make.day(1), "ASH"),
        ("2024-01-02-COV-BAY", 3, make.day(1), "BAY"),
        ("2024-01-04-ASH-BAY", 1, make.day(-1), "ASH"),
    ]


def test_game_log_revisions(result_of):
    revised_line = make.log_line(
        1, tm_score="106", ortg="1.0000005", drtg="n/a", pace="2", ftr="nan"
    )
    csv_lines = [revised_line, make.log_line(2, opp_score="7"), make.log_line(3, 9)]
    existing_logs = make.game(0, pace=float("nan"), ftr=None)
    assert result_of(
        logs.game_log_revisions, game_log_csv=csv_lines, game_logs=existing_logs
    ) == [
        (FIRST, "ASH", "drtg", 1, None),
        (FIRST, "ASH", "pace", None, 2),
        (FIRST, "ASH", "tm_score", 105, 106),
    ]


def test_season_to_date_form(result_of):
    games = [
        make.game(0, margin=6, ortg=4.0),
        make.game(1, "BAY", "ASH", -9),
        make.game(2, margin=-3, ortg=None),
    ]
    games += [make.game(3, margin=0, ortg=7.0), make.game(181), make.game(182)]
    rows = result_of(
        features.season_to_date_form, game_logs=[log for game in games for log in game]
    )
    assert [row[2:] for row in rows if row[1] == "ASH"] == [
        (2024, 0, 0, None, None),
        (2024, 1, 1, None, None),
        (2024, 2, 2, None, None),
        (2024, 3, 2, 4, None),
        (2024, 4, 2, 3, 3),
        (2025, 0, 0, None, None),
    ]


def test_injury_counts(result_of):
    def make_fragment(report_id, hour, *entries):
        cells = [["2024-01-01", *entry] for entry in entries]
        header = ["Game Date", " Team", "Player Name", "Current Status"]
        metadata = {
            "fragment_id": report_id,
            "report_id": report_id,
            "page_no": 1,
            "header_names": header,
        }
        return metadata | {
            "report_time": make.utc(f"2024-01-01T{hour}:00"),
            "cells": cells,
        }

    early = make_fragment(
        9,
        10,
        ["Ash Owls", "Al", "Out"],
        ["Bay Elks", "Bo", "Probable"],
        ["Cove Rays", "Cy", "Out"],
    )
    ash_entries = [
        ["Ashford Owls", "Di", "OUT "],
        ["Ash Owls", "Di", "Doubtful"],
        ["Ash Owls", "di", ""],
    ]
    late = make_fragment(2, 18, *ash_entries, ["Bay Elks", "", "Out"])
    assert result_of(
        players.injury_counts, injury_fragments=[early, late], **MARKET_TABLES
    ) == [
        (FIRST, "ASH", 2, 2, 1),
        (FIRST, "BAY", 9, 1, 0),
    ]


def test_odds_coverage(result_of):
    dates = {
        "2024-01-02T03:00:00Z": "2024-01-01",
        " 2024-01-03T22:00:00-08:00": "2024-1-1",
        "TBD": "2024-01-01",
    }
    lines = [
        make.flat_line(n, commence_time=start, fetch_date=day)
        for n, (start, day) in enumerate(dates.items())
    ]
    lines += [make.flat_line(9, file_name="odds_b.csv", commence_time=None)]
    assert result_of(feeds.odds_coverage, season_odds=lines) == [
        (
            "odds_a.csv",
            3,
            make.utc("2024-01-02T03:00"),
            make.utc("2024-01-04T06:00"),
            make.day(0),
            make.day(3),
            2,
        ),
        ("odds_b.csv", 1, None, None, None, None, 0),
    ]


def test_lookup_team_codes(result_of):
    lines = [
        make.flat_line(1),
        make.flat_line(2, home_team="\xa0Ashford Owls\t", away_team=None),
    ]
    snapshots = [make.live_line(0, away_team="bay elks")] * 2 + [
        make.live_line(1, away_team=" ")
    ]
    assert result_of(
        feeds.lookup_team_codes,
        season_odds=lines,
        live_snapshots=snapshots,
        teams=make.TEAMS,
    ) == [
        ("", 1, None, None),
        ("Ash Owls", 4, "ASH", 1),
        ("Ashford Owls", 1, "ASH", 1),
        ("Bay Elks", 1, "BAY", 2),
        ("bay elks", 2, None, None),
    ]
