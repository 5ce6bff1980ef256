"""Tests for flattening odds and cleaning game logs, players and injuries. The malformed rows are synthetic."""

import json
from datetime import date

import pytest

from courtline import schemas
from courtline.operators import (
    game_logs,
    injuries,
    integrity,
    players,
    profiling,
    quotes,
    snapshots,
)
from courtline.schemas import MissingColumnsError
from courtline.sources.responses import parse_player_responses
from tests.support import rows as make
from tests.support.compare import collect_rows, collect_sorted_values


def test_flatten_live_keeps_one_row_for_empty_list_at_any_level(spark):
    payloads = [
        None,
        "junk",
        "[]",
        "[{'key': 'a'}]",
        "[{'key': 'b', 'markets': [{'last_update': 'u', 'outcomes': []}]}]",
    ]
    rows = [
        make.live_line(line_no=n, bookmakers=payload)
        for n, payload in enumerate(payloads)
    ]
    flattened_df = snapshots.flatten_live(
        make.make_df(spark, schemas.LIVE_SNAPSHOT, [*rows, make.live_line(line_no=5)])
    )
    assert collect_sorted_values(
        flattened_df, "line_no", "bookmaker_key", "market_last_update", "unique_key"
    ) == [
        (0, None, None, None),
        (1, None, None, None),
        (2, None, None, None),
        (3, "a", None, None),
        (4, "b", "u", None),
        (5, "alpha", None, "e0_alpha_Ash Owls"),
        (5, "alpha", None, "e0_alpha_Bay Elks"),
    ]


def test_prepare_quotes_builds_game_id_from_eastern_date_and_resolved_team_aliases(
    spark,
):
    rows = [
        make.flat_line(1, commence_time="2024-01-02T03:10:00Z", price="1,91"),
        make.flat_line(
            2,
            home_team="\xa0Ashford Owls",
            outcome_name="Ashford Owls\t",
            bookmaker_key=None,
        ),
        make.flat_line(3, outcome_name="Bay Elks"),
        make.flat_line(4, away_team="bay elks"),
        make.flat_line(5, commence_time="TBD"),
        make.flat_line(6, home_team=None, outcome_name=None),
    ]
    prepared_df = quotes.prepare_quotes(
        make.make_df(spark, schemas.SEASON_ODDS_LINE, rows),
        make.teams(spark),
        ["row_id"],
    )
    assert collect_sorted_values(
        prepared_df, "row_id", "game_id", "home_team", "price"
    ) == [
        (1, "2024-01-01-ASH-BAY", "Ash Owls", None),
        (2, "2024-01-01-ASH-BAY", "Ashford Owls", 1.91),
    ]


def test_filter_by_snapshot_date_handles_dst_start(spark):
    timestamps = [
        "2025-03-09T07:59:59",
        "2025-03-09T08:00",
        "2025-03-10T06:59:59",
        "2025-03-10T07:00",
    ]
    staged_df = make.quotes(
        spark,
        *(
            make.quote(snapshot_time_pacific=make.utc(timestamp))
            for timestamp in timestamps
        )
    )
    assert collect_sorted_values(
        quotes.filter_by_snapshot_date(staged_df, date(2025, 3, 9), date(2025, 3, 9)),
        "stage_id",
    ) == [2, 3]


def test_conform_game_logs_deduplicates_to_first_valid_row(spark):
    rows = [
        make.log_line(1, game_date="postponed"),
        make.log_line(3, tm_score="99"),
        make.log_line(
            2,
            tm_score="116.5",
            game_date="2024-01-01 00:00:00",
            home="neutral",
            ortg="nan",
        ),
        make.log_line(4, team=None),
        make.log_line(5, number=9),
    ]
    raw_df = make.make_df(spark, schemas.GAME_LOG_LINE, rows)
    conformed_df = game_logs.conform_game_logs(raw_df.drop("pace"), until=make.day(5))
    assert collect_sorted_values(
        conformed_df, "row_id", "tm_score", "home", "ortg", "pace"
    ) == [(2, None, None, None, None)]
    with pytest.raises(MissingColumnsError, match="game_date"):
        game_logs.conform_game_logs(raw_df.drop("game_date"))


def test_split_holdout_returns_holdout_rows_separately(spark):
    logs_df = make.logs(spark, make.game(0), make.game(1, opp=None))
    splits = game_logs.split_holdout(logs_df, make.day(1))
    assert [collect_sorted_values(split_df, "team") for split_df in splits] == [
        ["ASH", "BAY"],
        ["BAY"],
        ["ASH"],
    ]
    assert all(split_df.columns == logs_df.columns for split_df in splits)
    with pytest.raises(MissingColumnsError, match="home"):
        game_logs.split_holdout(logs_df.drop("home"))


def test_games_require_exactly_one_log_per_side(spark):
    both_home = [row | {"home": True} for row in make.game(0)]
    logs_df = make.logs(
        spark,
        both_home,
        make.game(1)[1:],
        make.game(2),
        make.game(3),
        make.game(3, team="COV", home=None)[:1],
    )
    assert collect_sorted_values(
        game_logs.home_games(logs_df), "game_date", "team"
    ) == [(make.day(n), "ASH") for n in (0, 2, 3)]
    problems = collect_sorted_values(
        integrity.find_unpaired_games(logs_df), "game_id", "problem"
    )
    assert [problem for _, problem in problems] == [
        "repeated_side",
        "missing_side",
        "unknown_side",
    ]
    with pytest.raises(ValueError, match="no home rows"):
        game_logs.require_side(logs_df.filter("NOT home"), home=True)


def test_filter_matched_quotes_requires_log_for_same_game_and_team(spark):
    staged_df = make.quotes(
        spark, make.quote(0), make.quote(0), make.quote(1), make.quote(0, team="ash")
    )
    logs_df = make.logs(spark, make.game(0), make.game(1)[1:])
    assert collect_sorted_values(
        integrity.filter_matched_quotes(staged_df, logs_df), "stage_id"
    ) == [1, 2]
    with pytest.raises(MissingColumnsError, match="team"):
        integrity.filter_matched_quotes(staged_df.drop("team"), logs_df)


def test_date_order_check_and_profiling_handle_empty_table(spark):
    empty_df = make.logs(spark).select("game_id", "game_date")
    assert list(
        collect_rows(integrity.summarise_date_order(empty_df, "game_id"))[0].values()
    ) == [0, 0, None, True]
    assert (
        collect_sorted_values(
            profiling.compute_exact_profile(empty_df), "n_null", "n_distinct"
        )
        == [(0, 0)] * 2
    )
    assert (
        collect_sorted_values(
            profiling.compute_approx_profile(empty_df),
            "n_rows",
            "n_null",
            "approx_distinct",
        )
        == [(0, 0, 0)] * 2
    )


def test_player_records_are_aligned_by_field_name(spark):
    bodies = [
        json.dumps(
            [
                {"playerName": " Zoë ", "games": "12", "points": 7},
                {"usage": 1, "games": 1.5},
            ]
        ),
        "[1]",
        "{}",
    ]
    rows = [
        {"response_id": n, "endpoint": "player_totals", "body": body}
        for n, body in enumerate(bodies)
    ]
    records_df = players.extract_player_records(
        parse_player_responses(make.make_df(spark, schemas.API_RESPONSE, rows))
    )
    assert collect_sorted_values(
        records_df, "record_no", "player_name", "games", "points", "usage"
    ) == [
        (1, " Zoë ", None, 7, None),
        (2, None, None, None, 1.0),
    ]


def test_player_id_lookup_ignores_case_but_not_accents(spark):
    rows = [
        (1, "LeRoy Éa", "old", "1.0"),
        (2, "leroy éa", None, "10.0"),
        (3, None, "x", "3"),
    ]
    ids_df = make.make_df(
        spark,
        schemas.PLAYER_ID,
        [dict(zip(schemas.PLAYER_ID.names, row)) for row in rows],
    )
    names_df = make.make_df(
        spark,
        schemas.make_string_struct("player_name"),
        [{"player_name": "LEROY ÉA"}, {"player_name": "LeRoy Ea"}],
    )
    assert collect_sorted_values(
        players.with_player_ids(names_df, ids_df),
        "player_name",
        "found",
        "ref_id",
        "stats_id",
    ) == [
        ("LEROY ÉA", True, None, "10"),
        ("LeRoy Ea", False, None, None),
    ]


def test_injury_fragments_are_concatenated_in_page_order(spark):
    fragments = [
        (
            2,
            [" B", "A", "A", None, "Empty"],
            [["b3", "a3", "ignored", "ignored", None, "surplus"]],
        ),
        (1, ["A\xa0"], [["a1"], None]),
        (1, [], [["no header"]]),
        (1, ["C"], None),
    ]
    rows = [
        {
            "fragment_id": n,
            "report_id": 1,
            "page_no": page_no,
            "header_names": header,
            "cells": cells,
        }
        for n, (page_no, header, cells) in enumerate(fragments)
    ]
    consolidated_df = injuries.consolidate_reports(
        make.make_df(spark, schemas.INJURY_FRAGMENT, rows)
    )
    assert collect_sorted_values(
        consolidated_df, "row_no", "column_name", "cell_text"
    ) == [
        (1, "A", "a1"),
        (1, "B", None),
        (2, "A", None),
        (2, "B", None),
        (3, "A", "a3"),
        (3, "B", "b3"),
    ]
