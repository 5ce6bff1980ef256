"""Compare queries that parse Python literals or HTML with row-by-row Python reference implementations."""

import re
from collections import defaultdict
from datetime import date, datetime

from courtline.jobs.inbox import COUNT_COLUMNS
from courtline.jobs.season_odds import PHASES
from courtline.operators.players import BOX_SCORE_STATS
from courtline.plans import feeds, logs, players, streams
from courtline.plans.logs_sql import CONFORM_GAME_LOGS
from tests.support import plain
from tests.support.compare import assert_rows_equal, read_table_rows
from tests.support.runs import runs

TABLE_SETS = ["league", "messy", "documents"]


def load_tables(data_dir, *names):
    return [read_table_rows(data_dir, name) for name in names]


@runs(feeds.decode_payloads, on=TABLE_SETS)
def test_decode_payloads(run):
    def build_status_row(source, row, payload):
        items = plain.literal_list(payload)
        error_status = "undecodable" if (payload or "").strip() else "missing"
        status = error_status if items is None else "ok" if items else "empty"
        return {
            "line_no": 1,
            **row,
            "source": source,
            "status": status,
            "n_items": None if items is None else len(items),
        }

    historical, live = load_tables(
        run.data_dir, "historical_snapshots", "live_snapshots"
    )
    deduplicated_rows = plain.first_by(
        lambda row: (row["file_name"], row["line_no"]), live
    ).values()
    expected = [
        build_status_row("historical", row, row["payload"]) for row in historical
    ]
    expected += [
        build_status_row("live", row, row["bookmakers"]) for row in deduplicated_rows
    ]
    assert_rows_equal(run.result, expected)


@runs(feeds.unnest_games, on=TABLE_SETS)
def test_unnest_games(run):
    games = [
        game
        for row in read_table_rows(run.data_dir, "historical_snapshots")
        for game in plain.iter_games(row)
    ]
    expected = [
        game | {"n_bookmakers": None if game["books"] is None else len(game["books"])}
        for game in games
    ]
    assert_rows_equal(run.result, expected)


@runs(feeds.flatten_live_odds, on=TABLE_SETS)
def test_flatten_live_odds(run):
    games = plain.live_games(read_table_rows(run.data_dir, "live_snapshots"))
    assert_rows_equal(
        run.result, [row for game in games for row in plain.iter_outcomes(game)]
    )


@runs(feeds.flatten_row_counts, on=TABLE_SETS)
def test_flatten_row_counts(run):
    def count_rows_by_level(source, rows, games):
        bookmakers = [
            bookmaker for game in games for bookmaker in game["books"] or [{}]
        ]
        markets = [
            market
            for bookmaker in bookmakers
            for market in bookmaker.get("markets") or [{}]
        ]
        outcomes = [
            outcome for market in markets for outcome in market.get("outcomes") or [{}]
        ]
        levels = {
            "input": rows,
            "game": games,
            "bookmaker": bookmakers,
            "market": markets,
            "outcome": outcomes,
        }
        return {
            "source": source,
            **{f"{level}_rows": len(items) for level, items in levels.items()},
        }

    historical, live = load_tables(
        run.data_dir, "historical_snapshots", "live_snapshots"
    )
    expected = [
        count_rows_by_level(
            "historical",
            historical,
            [game for row in historical for game in plain.iter_games(row)],
        ),
        count_rows_by_level("live", live, plain.live_games(live)),
    ]
    assert_rows_equal(run.result, expected)


@runs(feeds.build_season_odds, on=TABLE_SETS)
def test_build_season_odds(run):
    expected = [
        outcome
        | {"season": phase.last_day.year, "playoffs": phase.playoffs, "fetch_date": day}
        for row in read_table_rows(run.data_dir, "historical_snapshots")
        for phase in PHASES
        if (day := plain.file_day(row["file_name"]))
        and phase.first_day <= day <= phase.last_day
        for game in plain.iter_games(row)
        if game["game_no"]
        for outcome in plain.iter_outcomes(game)
    ]
    assert_rows_equal(run.result, expected)


@runs(logs.extract_html_tables, on=TABLE_SETS)
def test_extract_html_tables(run):
    expected = []
    for page in read_table_rows(run.data_dir, "stat_pages"):
        header, body = plain.parse_page_table(page)
        column_names = dict(enumerate(header, 1))
        for row_no, row in enumerate(body, 1):
            row_key = {"page_id": page["page_id"], "row_no": row_no}
            expected += [
                row_key
                | {"col_no": n, "column_name": column_names.get(n), "cell_text": text}
                for n, text in enumerate(row, 1)
            ]
    assert_rows_equal(run.result, expected)


@runs(logs.clean_team_logs, on=TABLE_SETS)
def test_clean_team_logs(run):
    assert_rows_equal(
        run.result, plain.team_logs(read_table_rows(run.data_dir, "stat_pages"))
    )


@runs(logs.skipped_team_pages, on=TABLE_SETS)
def test_skipped_team_pages(run):
    pages = [
        page
        for page in read_table_rows(run.data_dir, "stat_pages")
        if page["kind"] == "team"
    ]
    loaded_page_ids = {log["page_id"] for log in plain.team_logs(pages)}
    skipped_pages = [page for page in pages if page["page_id"] not in loaded_page_ids]
    assert_rows_equal(run.result.drop_columns("problem"), skipped_pages)


@runs(logs.page_layouts, on=TABLE_SETS)
def test_page_layouts(run):
    tables_by_layout = defaultdict(list)
    for page in read_table_rows(run.data_dir, "stat_pages"):
        for table_id in set(re.findall(r'<table[^>]* id="(\w+)"', page["html"] or "")):
            header, body = plain.parse_page_table(page, table_id)
            if header or body:
                tables_by_layout[page["kind"], "|".join(header) or None].append(
                    (page["fetched_at"], len(body))
                )
    expected = [
        {
            "kind": kind,
            "header": header,
            "n_tables": len(tables),
            "n_rows": sum(n_rows for _, n_rows in tables),
        }
        | {"first_seen": min(tables)[0], "last_seen": max(tables)[0]}
        for (kind, header), tables in tables_by_layout.items()
    ]
    assert_rows_equal(run.result, expected)


@runs(logs.page_coverage, on=TABLE_SETS)
def test_page_coverage(run):
    pages = [
        page
        for page in read_table_rows(run.data_dir, "stat_pages")
        if page["kind"] == "team"
    ]
    usable_page_ids = {
        log["page_id"] for log in plain.team_logs(pages, min_body_rows=2)
    }
    expected = []
    for team in {team["team"] for team in read_table_rows(run.data_dir, "teams")}:
        for season in range(2022, max(page["season"] for page in pages) + 1):
            for playoffs in (False, True):
                coverage_key = {"subject": team, "season": season, "playoffs": playoffs}
                page_ids = {
                    page["page_id"]
                    for page in pages
                    if coverage_key.items() <= page.items()
                }
                status = (
                    "loaded"
                    if page_ids & usable_page_ids
                    else "skipped" if page_ids else "missing"
                )
                counts = {
                    "n_pages": len(page_ids),
                    "n_usable": len(page_ids & usable_page_ids),
                }
                expected.append(
                    coverage_key | counts | {"team": team, "status": status}
                )
    assert_rows_equal(run.result, expected)


@runs(players.player_box_scores, on=TABLE_SETS)
def test_player_box_scores(run):
    pages, player_ids = load_tables(run.data_dir, "stat_pages", "player_ids")
    player_names = {
        row["ref_id"]: row["player_name"]
        for row in sorted(player_ids, key=lambda row: row["row_id"])
    }
    expected = []
    for page in (page for page in pages if page["kind"] == "player"):
        for row_no, row in enumerate(plain.parse_page_table(page)[1], 1):
            rank, _, day, _, team, venue, opp, outcome, *stats = row + [None] * 24
            result, _, margin = (outcome or "").partition("(")
            if rank != "Rk":
                expected.append(
                    page
                    | {
                        "row_no": row_no,
                        "ref_id": page["subject"],
                        "player_name": player_names.get(page["subject"]),
                    }
                    | {
                        "rk": plain.whole(rank),
                        "game_date": plain.day(day),
                        "team": team,
                        "opp": opp,
                    }
                    | {"home_away": {None: "Home", "@": "Away"}.get(venue, venue)}
                    | {
                        "result": result.strip() or None,
                        "margin": plain.number(margin.rstrip(")")),
                    }
                    | dict(zip(BOX_SCORE_STATS, map(plain.number, stats)))
                )
    assert_rows_equal(run.result, expected)


def sort_by_run_order(responses):
    cutoffs = [
        datetime.fromisoformat(cutoff)
        for cutoff in ("2026-03-01T00:00Z", "2026-03-09T20:00Z")
    ]
    live_responses = (row for row in responses if row["endpoint"] == "odds_live")
    rows_with_run_no = [
        row | {"run_no": 1 + sum(row["fetched_at"] >= cutoff for cutoff in cutoffs)}
        for row in live_responses
    ]
    return sorted(rows_with_run_no, key=lambda row: (row["run_no"], row["response_id"]))


@runs(streams.stream_odds_ingest, on=TABLE_SETS)
def test_stream_odds_ingest(run):
    expected = list(
        plain.live_quotes(*load_tables(run.data_dir, "live_snapshots", "teams"))
    )
    assert_rows_equal(run.result, expected)


@runs(streams.stream_refresh_game_logs, on=TABLE_SETS)
def test_stream_refresh_game_logs(run):
    pages, existing_logs = load_tables(run.data_dir, "stat_pages", "game_logs")
    existing_keys = set(map(plain.log_key, existing_logs))
    expected = [
        log
        for key, log in plain.first_by(plain.log_key, plain.recent_logs(pages)).items()
        if key not in existing_keys
    ]
    assert_rows_equal(run.result, expected)
