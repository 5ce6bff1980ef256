"""Tests for batch job outputs, reports and rerun behaviour. The malformed inputs are synthetic."""

import json
import threading

import pytest
from pyspark.sql import functions as F

from courtline import schemas
from courtline.jobs import (
    backfill,
    bulk,
    inbox,
    landing,
    live,
    odds_loads,
    players,
    quarantine,
    season_odds,
)
from courtline.operators.game_logs import conform_game_logs
from courtline.operators.snapshots import flatten_live
from courtline.sources.feed_files import read_season_odds, read_snapshots
from courtline.storage.reports import Reports
from tests.support import plain
from tests.support import rows as make
from tests.support.compare import assert_rows_equal, collect_rows, collect_sorted_values


def responses(spark, endpoint, *bodies, **columns):
    base_row = {
        "endpoint": endpoint,
        "league": "L0",
        "fetched_at": make.utc("2024-01-02T03:04:05.678"),
        **columns,
    }
    rows = [
        base_row | {"response_id": n, "body": body} for n, body in enumerate(bodies)
    ]
    return make.make_df(spark, schemas.API_RESPONSE, rows)


def snapshots(spark, *lines):
    return make.make_df(spark, schemas.LIVE_SNAPSHOT, lines)


def stop(*_):
    raise RuntimeError("made-up stop")


def inject_append_failure(monkeypatch, table):
    monkeypatch.setattr(table, "append", stop)


def read_quarantined_records(reports):
    return collect_sorted_values(
        reports.read(quarantine.QUARANTINE_REPORT),
        "source",
        "record_no",
        "reason",
        "team_name",
    )


def test_landed_live_files_preserve_full_bookmaker_list(spark, tmp_path):
    bookmakers = [make.bookmaker() | {"extra": None, "title": 'It\'s "null"'}]
    bodies = [
        json.dumps([make.feed_game(0, *bookmakers)], indent=1),
        "[]",
        '{"message": "quota"}',
        None,
    ]
    landing.land_live(responses(spark, "odds_live", *bodies), str(tmp_path))

    landed_df = read_snapshots(
        spark, str(tmp_path), since=make.day(0), until=make.day(0)
    ).live
    (line,) = collect_rows(landed_df)
    assert (tmp_path / "day=2024-01-01").is_dir()
    assert (line["file_name"], plain.literal_list(line["bookmakers"])) == (
        "L0odds_2024-01-01_1904.csv",
        bookmakers,
    )
    assert (line["snapshot_time_pacific"], line["snapshot_time_utc"]) == (
        "2024-01-01T19:04:05.678-08:00",
        "2024-01-02T03:04:05Z",
    )
    assert collect_sorted_values(flatten_live(landed_df), "point") == [-3.5, 3.5]
    failed_df = Reports(spark, str(tmp_path)).read("failed_fetches")
    assert collect_sorted_values(failed_df, "response_id", "status") == [
        (2, "undecodable"),
        (3, "missing"),
    ]


def test_historical_responses_are_written_to_season_files(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    seasons_dir = str(tmp_path / "seasons")
    bodies = [
        json.dumps({"timestamp": "t", "data": [make.feed_game(0, make.bookmaker())]}),
        '{"data": []}',
        '{"data": [',
    ]
    landing.land_historical(
        responses(spark, "odds_historical", *bodies, request_day=make.day(0)), raw_dir
    )
    assert collect_sorted_values(
        Reports(spark, raw_dir).read("days_without_games"), "response_id"
    ) == [1]
    assert collect_sorted_values(
        Reports(spark, raw_dir).read("failed_fetches"), "response_id"
    ) == [2]

    season_odds.build_season_odds_from_files(spark, raw_dir, seasons_dir)
    assert collect_sorted_values(
        read_season_odds(spark, seasons_dir),
        "feed_time",
        "snapshot_time_utc",
        "fetch_date",
        "point",
    ) == [
        ("t", "2024-01-01T17:00:00Z", make.day(0), -3.5),
        ("t", "2024-01-01T17:00:00Z", make.day(0), 3.5),
    ]


def test_rebuilding_a_season_replaces_only_that_season(spark, tmp_path):
    def make_historical_snapshots(point):
        payloads = {
            0: repr([make.feed_game(0, make.bookmaker(point=point))]),
            1: "[]",
            2: "[{'id'",
        }
        payloads[366] = payloads[0]
        rows = [
            {"file_name": f"odds_{make.day(n)}_0900.csv", "payload": payload}
            for n, payload in payloads.items()
        ]
        return make.make_df(spark, schemas.HISTORICAL_SNAPSHOT, rows)

    season_odds.build_season_odds(make_historical_snapshots(1.0), str(tmp_path))
    season_odds.build_season_odds(
        make_historical_snapshots(2.0),
        str(tmp_path),
        [season_odds.SeasonPhase(make.day(0), make.day(9))],
    )
    current_df = read_season_odds(spark, str(tmp_path)).filter("point > 0")
    assert collect_sorted_values(current_df, "fetch_date", "point") == [
        (make.day(0), 2.0),
        (make.day(366), 1.0),
    ]
    assert collect_sorted_values(
        Reports(spark, str(tmp_path)).read("unusable_days"), "status"
    ) == ["empty", "undecodable"]


def test_player_stats_are_written_per_endpoint(spark, tmp_path):
    body = json.dumps(
        [{"playerName": "Al", "team": "ASH"}, {"playerName": "Bo", "team": "BAY"}]
    )
    responses_df = responses(
        spark, "player_totals", body, "timed out", season=2020
    ).union(responses(spark, "team_advanced", body))
    responses_df = responses_df.union(
        responses(spark, "player_advanced", body, season=2019)
    )
    players.consolidate_player_stats(
        responses_df, str(tmp_path), 2020, 2021, team="ASH"
    )
    output_df = spark.read.json(str(tmp_path / "version=1"))
    assert collect_sorted_values(output_df, "endpoint", "player_name") == [
        ("player_totals", "Al"),
        ("team_advanced", "Al"),
    ]
    assert collect_sorted_values(
        Reports(spark, str(tmp_path)).read("unreadable_responses"), "response_id"
    ) == [1]


def test_key_violation_rejects_only_the_affected_batch(spark, warehouse):
    warehouse.odds.append(make.quotes(spark, make.quote(minute=0)))
    batches = {
        "stored": [make.quote(minute=0), make.quote(minute=1)],
        "null": [make.quote(book=None)],
        "twin a": [make.quote(minute=2)],
        "twin b": [make.quote(minute=2)],
        "clean": [make.quote(minute=3), make.quote(minute=4)],
    }
    quotes_df = make.quotes(
        spark,
        *(
            row | {"home_team": name}
            for name, batch in batches.items()
            for row in batch
        ),
    )
    result = odds_loads.append_strict(
        quotes_df, warehouse.odds, warehouse.reports, batch="home_team"
    )
    assert collect_sorted_values(result.batches.filter("accepted"), "home_team") == [
        "clean"
    ]
    assert collect_sorted_values(warehouse.odds.read(), "home_team") == [
        None,
        "clean",
        "clean",
    ]
    assert collect_sorted_values(
        warehouse.reports.read("clashing_keys"), "home_team", "reason"
    ) == [
        ("null", "null_in_key"),
        ("stored", "already_stored"),
        ("twin a", "repeated"),
        ("twin b", "repeated"),
    ]


def test_strict_append_supports_replace_and_fail_modes(spark, warehouse):
    def load(if_exists, *rows):
        odds_loads.append_strict(
            make.quotes(spark, *rows),
            warehouse.odds,
            warehouse.reports,
            "team",
            if_exists,
        )

    load("fail", make.quote(point=1.0), make.quote(minute=1))
    with pytest.raises(FileExistsError):
        load("fail", make.quote(minute=2))
    with pytest.raises(ValueError, match="if_exists"):
        load("merge")
    load("replace", make.quote(point=2.0))
    assert collect_sorted_values(warehouse.odds.read(), "point") == [2.0]


def test_promotion_keeps_first_staged_row_in_time_window(spark, warehouse):
    minute_point_pairs = [(-1, 0.0), (0, 1.0), (0, 2.0), (5, None), (10, 3.0)]
    staged_rows = [
        make.quote(minute=minute, point=point) for minute, point in minute_point_pairs
    ]
    warehouse.odds_staging.append(
        make.quotes(spark, *staged_rows, make.quote(book=None), make.quote(team="COV"))
    )
    window = make.utc("2024-01-01T17:00"), make.utc("2024-01-01T17:10")
    logs_df = make.logs(spark, make.game(0))
    runs = [
        odds_loads.promote_staged(
            warehouse.odds_staging.read(), logs_df, warehouse.odds, *window
        )
        for _ in range(2)
    ]
    assert [(run.eligible, run.promoted.rows) for run in runs] == [(4, 2), (4, 0)]
    assert collect_sorted_values(warehouse.odds.read(), "point") == [None, 1.0]
    assert warehouse.odds_staging.read().count() == 7


def test_failed_bulk_load_can_be_retried(spark, warehouse, monkeypatch):
    odds_rows = [
        make.flat_line(1, 1),
        make.flat_line(2, 1, point="9"),
        make.flat_line(3, 2),
        make.flat_line(4, 5),
    ]
    odds_df = make.make_df(spark, schemas.SEASON_ODDS_LINE, odds_rows)
    log_lines_df = make.make_df(
        spark, schemas.GAME_LOG_LINE, [make.log_line(n, n) for n in (0, 1, 5)]
    )
    args = (odds_df, log_lines_df, make.teams(spark), warehouse, None, make.day(4))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        inject_append_failure(patch, warehouse.odds)
        bulk.bulk_load(*args)
    assert (warehouse.game_logs.read().count(), warehouse.odds.read().count()) == (1, 0)

    result = bulk.bulk_load(*args)
    assert (
        result.logs.rows,
        result.quotes.games_without_log,
        result.quotes.rejected_keys,
    ) == (0, 1, 1)
    assert collect_sorted_values(warehouse.odds.read(), "game_id", "point") == [
        ("2024-01-02-ASH-BAY", -3.5)
    ]
    assert bulk.bulk_load(*args).quotes.inserted.rows == 0


def test_bulk_load_without_matching_logs_raises(spark, warehouse):
    odds_df = make.make_df(spark, schemas.SEASON_ODDS_LINE, [make.flat_line(1, 1)])
    log_lines_df = make.make_df(spark, schemas.GAME_LOG_LINE, [make.log_line(1, 7)])
    with pytest.raises(odds_loads.NothingToLoadError):
        bulk.bulk_load(odds_df, log_lines_df, make.teams(spark), warehouse)
    with pytest.raises(schemas.MissingColumnsError, match="commence_time"):
        bulk.bulk_load(
            odds_df.drop("commence_time"), log_lines_df, make.teams(spark), warehouse
        )
    assert not warehouse.odds.exists()


def test_backfill_switches_from_export_to_pages_at_cutoff(spark, warehouse):
    raw_df = snapshots(
        spark,
        *(
            make.live_line(n, make.bookmaker(point=1.0), make.bookmaker(point=2.0))
            for n in range(4)
        ),
    )
    log_lines_df = make.make_df(
        spark,
        schemas.GAME_LOG_LINE,
        [make.log_line(n, n, tm_score="111") for n in range(4)],
    )
    pages_df = make.pages(spark, make.page(7, *(make.page_row(n) for n in range(4))))
    inputs = (raw_df, log_lines_df, pages_df, make.teams(spark), warehouse)
    runs = [
        backfill.backfill(*inputs, make.day(1), make.day(2), cutoff=make.day(1))
        for _ in range(2)
    ]
    assert [
        (run.files, run.quotes.offered, run.logs.rows, run.quotes.inserted.rows)
        for run in runs
    ] == [(2, 4, 2, 2), (2, 4, 0, 0)]
    assert collect_sorted_values(
        warehouse.game_logs.read(), "game_date", "tm_score"
    ) == [(make.day(1), 111), (make.day(2), 105)]
    assert collect_sorted_values(warehouse.odds.read(), "point") == [1.0, 1.0]
    with pytest.raises(backfill.NoSnapshotFilesError):
        backfill.backfill(*inputs, since=make.day(50))


def test_backfill_parses_pages_and_snapshots_concurrently(
    spark, warehouse, monkeypatch
):
    barrier = threading.Barrier(2, timeout=60)

    def with_barrier(step):
        def wrapper(df):
            barrier.wait()
            return step(df)

        return wrapper

    for name in ("parse_for_audit", "decode_for_audit"):
        monkeypatch.setattr(backfill, name, with_barrier(getattr(backfill, name)))
    raw_df = snapshots(spark, make.live_line(0))
    pages_df = make.pages(spark, make.page(7, make.page_row(0)))
    log_lines_df = make.make_df(spark, schemas.GAME_LOG_LINE, [])
    result = backfill.backfill(
        raw_df,
        log_lines_df,
        pages_df,
        make.teams(spark),
        warehouse,
        cutoff=make.day(-1),
    )
    assert (result.logs.rows, result.quotes.inserted.rows) == (1, 1)


def test_ingest_uses_only_logs_available_as_of_each_run_day(spark, warehouse):
    raw_df = snapshots(
        spark,
        make.live_line(0),
        make.live_line(0, fetched_on=1),
        make.live_line(2, bookmakers="[]"),
    )
    pages_df = make.pages(
        spark, make.page(1, make.page_row(0), make.page_row(-2), fetched_on=1)
    )
    status_df = live.ingest_days(
        raw_df, pages_df, make.teams(spark), warehouse, map(make.day, range(4))
    )
    assert collect_sorted_values(
        status_df,
        "run_day",
        "inserted_game_logs_rows",
        "promoted_odds_rows",
        "odds_outcome",
    ) == [
        (make.day(0), 0, 0, "staged_only_fk_missing"),
        (make.day(1), 1, 1, "promoted"),
        (make.day(2), 0, 0, "odds_prep_empty"),
        (make.day(3), 0, 0, "no_odds_returned"),
    ]
    assert (warehouse.odds_staging.read().count(), warehouse.odds.read().count()) == (
        2,
        1,
    )


def test_failed_ingest_is_recorded_and_can_be_restarted(spark, warehouse, monkeypatch):
    inputs = (
        snapshots(spark, make.live_line(0)),
        make.pages(spark, make.page(1, make.page_row(0))),
        make.teams(spark),
        warehouse,
    )
    with pytest.raises(ValueError, match="negative"):
        live.ingest_days(*inputs, look_back_days=-1)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        inject_append_failure(patch, warehouse.odds)
        live.ingest_days(*inputs)
    live.ingest_days(*inputs)
    status_df = warehouse.ingest_status.read()
    assert collect_sorted_values(
        status_df, "outcome", "message", "inserted_game_logs_rows", "promoted_odds_rows"
    ) == [
        ("error", "RuntimeError: made-up stop", 1, 0),
        ("success", None, 0, 1),
    ]
    assert collect_sorted_values(warehouse.odds_staging.read(), "stage_id") == [1, 2]
    assert (warehouse.game_logs.read().count(), warehouse.odds.read().count()) == (1, 1)


def test_hourly_runs_land_and_stage_every_snapshot_once(
    spark, tmp_path, warehouse, monkeypatch
):
    games_json = json.dumps(
        [make.feed_game(0, make.bookmaker()), make.feed_game(5, make.bookmaker())]
    )
    response_rows = [
        {
            "response_id": hour,
            "endpoint": "odds_live",
            "league": "L0",
            "body": games_json,
        }
        | {"fetched_at": make.utc(f"2024-01-01T{hour}:00")}
        for hour in (17, 18, 19)
    ]
    landing_dir = str(tmp_path / "live")
    pages_df = make.pages(spark, make.page(1, make.page_row(0)))

    def run_ingest(n_responses):
        inbox.Inbox(spark, landing_dir).land(
            make.make_df(spark, schemas.API_RESPONSE, response_rows[:n_responses])
        )
        status_df = live.ingest_days(
            read_snapshots(spark, landing_dir).live,
            pages_df,
            make.teams(spark),
            warehouse,
        )
        return collect_sorted_values(
            status_df,
            "odds_rows_raw",
            "staged_odds_rows",
            "promoted_odds_rows",
            "waiting_odds_rows",
        )

    assert run_ingest(1) == [(2, 2, 1, 1)]
    monkeypatch.setattr(warehouse.stage_ids, "_initial", stop)
    assert [run_ingest(2), run_ingest(3), run_ingest(3)] == [
        [(2, 2, 1, 2)],
        [(2, 2, 1, 3)],
        [(0, 0, 0, 0)],
    ]
    assert read_snapshots(spark, landing_dir).live.count() == 6
    assert collect_sorted_values(warehouse.odds_staging.read(), "stage_id") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize("stopped", ["odds_staging", "ledger", "finished_runs"])
def test_inbox_retry_after_failure_is_idempotent(
    spark, tmp_path, warehouse, monkeypatch, stopped
):
    games = [
        make.feed_game(0, make.bookmaker()) | {"sport_key": ""},
        make.feed_game(0) | {"away_team": "Nobody"},
    ]
    bodies = [
        json.dumps(games),
        json.dumps(games),
        "timed out",
        json.dumps([make.feed_game(5, make.bookmaker())]),
    ]
    warehouse.game_logs.append(make.logs(spark, make.game(0)))
    job = inbox.Inbox(spark, str(tmp_path / "live"))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        if stopped == "finished_runs":
            patch.setattr(job._finished_runs, "reserve", stop)
        else:
            inject_append_failure(
                patch, job.ledger if stopped == "ledger" else warehouse.odds_staging
            )
        job.ingest(
            responses(spark, "odds_live", *bodies[:3]), make.teams(spark), warehouse
        )
    job.ingest(responses(spark, "odds_live", *bodies), make.teams(spark), warehouse)

    assert collect_sorted_values(
        job.ledger.read(), *inbox.LEDGER_LAYOUT.schema.names
    ) == [
        (0, 1, 2, 1, 1, 1, "promoted"),
        (1, 1, 2, 1, 1, 0, "promoted"),
        (2, 1, 0, 0, 0, 0, "fetch_failed"),
        (3, 2, 1, 1, 0, 0, "staged_only_fk_missing"),
    ]
    assert read_snapshots(spark, job.landing_folder).live.count() == 5
    assert collect_sorted_values(warehouse.odds_staging.read(), "stage_id") == [1, 2, 3]
    assert warehouse.odds.read().count() == 1
    quarantined = collect_sorted_values(
        warehouse.quarantine.read(), "run_no", "origin", "record_no"
    )
    assert quarantined == [(1, "0", 2), (1, "1", 2), (1, "2", 0)]
    assert collect_sorted_values(job.runs.read(), "run_no") == [1, 1, 2]
    assert job.runs.read().filter("error IS NOT NULL").count() == (
        stopped != "finished_runs"
    )


@pytest.fixture
def flawed(spark):
    line_overrides = [{}, {"home_team": " Ash Hawks "}, {"bookmakers": "[{'key'"}]
    return (
        snapshots(
            spark,
            *(
                make.live_line(0, line_no=n, **overrides)
                for n, overrides in [*enumerate(line_overrides)] * 2
            ),
        ),
        make.make_df(
            spark,
            schemas.GAME_LOG_LINE,
            [make.log_line(1), make.log_line(2, game_date="postponed")],
        ),
        make.pages(
            spark,
            make.page(1, make.page_row(0)),
            make.page(2, html="<p>Too many requests</p>"),
        ),
    )


def test_every_load_reports_rejected_records(spark, warehouse, flawed):
    raw_df, log_lines_df, pages_df = flawed
    live_rejects = [
        ("live", 1, "unknown_home_team", "Ash Hawks"),
        ("live", 2, "undecodable", None),
    ]
    log_reject = ("log", 2, "bad_date", None)
    page_reject = ("page", 2, "no_game_logs", None)
    live.ingest_days(raw_df, pages_df, make.teams(spark), warehouse)
    assert read_quarantined_records(warehouse.reports) == [*live_rejects, page_reject]
    backfill.backfill(raw_df, log_lines_df, pages_df, make.teams(spark), warehouse)
    assert read_quarantined_records(warehouse.reports) == [
        *live_rejects,
        log_reject,
        page_reject,
    ]
    odds_df = make.make_df(
        spark,
        schemas.SEASON_ODDS_LINE,
        [make.flat_line(1), make.flat_line(2, away_team="Bay Moose")],
    )
    bulk.bulk_load(odds_df, log_lines_df, make.teams(spark), warehouse)
    assert read_quarantined_records(warehouse.reports) == [
        log_reject,
        ("season", 2, "unknown_away_team", "Bay Moose"),
    ]
    assert collect_sorted_values(
        warehouse.quarantine.read(), "job", "source", "record_no"
    ) == [
        ("backfill", "log", 2),
        ("bulk-load", "season", 2),
        ("live-ingest", "live", 1),
        ("live-ingest", "live", 2),
        ("live-ingest", "page", 2),
    ]


def test_quarantine_preserves_raw_records_and_counts_reconcile(
    spark, warehouse, flawed
):
    raw_df, log_lines_df, pages_df = flawed
    outcome_rows = [
        make.flat_line(n, outcome_name=name)
        for n, name in enumerate(["Ash Owls", "Bay Elks", "Draw"])
    ]
    odds_df = make.make_df(spark, schemas.SEASON_ODDS_LINE, outcome_rows)
    quarantined_df = quarantine.quarantine_sources(
        raw_df, odds_df, log_lines_df, pages_df, make.teams(spark), warehouse.reports
    )
    parsed_df = quarantined_df.filter("source = 'live'").select(
        F.from_json("content", schemas.LIVE_SNAPSHOT).alias("line")
    )
    assert_rows_equal(
        parsed_df.select("line.*"), raw_df.filter("line_no > 0").distinct()
    )
    counts_df = warehouse.reports.read(quarantine.COUNTS_REPORT)
    assert collect_sorted_values(counts_df, *counts_df.columns) == [
        ("live", 6, 2, 4, 0),
        ("log", 2, 1, 1, 0),
        ("page", 2, 1, 1, 0),
        ("season", 3, 1, 1, 1),
    ]
