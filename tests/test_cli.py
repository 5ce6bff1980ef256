"""End-to-end tests for the CLI commands, from saved responses and pages to betting signals."""

import shlex

import pytest

from courtline.cli import main
from courtline.jobs.inbox import Inbox
from courtline.plans import market_sql, streams_sql
from courtline.schemas import LIVE_SNAPSHOT, LOG_KEY, QUOTE_COLUMNS, QUOTE_KEY
from courtline.sources.tables import read_table
from courtline.storage.reports import Reports
from courtline.streaming.boards import DailyCounts
from courtline.streaming.signals import signal_table
from tests.support import rows as make
from tests.support.compare import assert_rows_equal, run_sql, collect_sorted_values


@pytest.fixture
def command(spark, league_dir, tmp_path, warehouse):
    paths = {
        "data": league_dir,
        "teams": f"{league_dir}/teams.parquet",
        "out": tmp_path,
        "warehouse": warehouse.root,
    }
    return lambda command_line: main(shlex.split(command_line.format(**paths)))


def test_pipeline_builds_consistent_warehouse_from_saved_responses_and_pages(
    spark, command, tmp_path, warehouse
):
    common_args = (
        " --pages {data}/stat_pages.parquet --warehouse {warehouse} --teams {teams}"
    )
    command("land-live --responses {data}/api_responses.parquet --output {out}/live")
    command(
        "land-historical --responses {data}/api_responses.parquet --output {out}/historical"
    )
    command(
        "build-season-odds --snapshots {out}/historical --output {out}/seasons --regular 2021-01-01 2026-12-31"
    )
    command(
        "ingest-history --pages {data}/stat_pages.parquet --game-log-csv {out}/logs"
    )
    command(
        "backfill --snapshots {out}/live --game-log-csv {out}/logs --since 2021-01-01"
        + common_args
    )
    last_day = max(
        partition_dir.name for partition_dir in (tmp_path / "live").glob("day=*")
    ).removeprefix("day=")
    command("live-ingest --snapshots {out}/live --days " + last_day + common_args)
    command("promote --warehouse {warehouse} --since 2021-01-01 --until " + last_day)
    command(
        "stream-stage --snapshots {out}/live --staging {out}/staged --checkpoint {out}/state --teams {teams}"
    )

    odds_df = warehouse.odds.read()
    assert list(
        (tmp_path / "seasons").glob("version=1/season=2026/playoffs=false/odds*.csv")
    )
    assert odds_df.count() == odds_df.select(QUOTE_KEY).distinct().count() > 0
    assert odds_df.join(warehouse.game_logs.read(), LOG_KEY, "left_anti").isEmpty()
    staged_df = warehouse.odds_staging.read().select(QUOTE_COLUMNS)
    assert collect_sorted_values(
        warehouse.ingest_status.read(), "outcome", "staged_odds_rows"
    ) == [("success", staged_df.count())]
    streamed_df = spark.read.parquet(str(tmp_path / "staged")).filter(
        f"snapshot_day = '{last_day}'"
    )
    assert_rows_equal(streamed_df.select(QUOTE_COLUMNS), staged_df)

    source_args = (
        "--snapshots {out}/live --season-odds {out}/seasons --game-log-csv {out}/logs"
    )
    command(
        "quarantine --pages {data}/stat_pages.parquet --teams {teams} --output {out}/audit "
        + source_args
    )
    counts_df = Reports(spark, str(tmp_path / "audit")).read("record_counts")
    assert collect_sorted_values(counts_df, "source") == [
        "live",
        "log",
        "page",
        "season",
    ]


def test_ingest_odds_rerun_stages_no_new_rows(spark, command, tmp_path, warehouse):
    command_line = "ingest-odds --responses {data}/api_responses.parquet --snapshots {out}/live --warehouse {warehouse}"
    for _ in range(2):
        command(command_line + " --teams {teams}")
    runs = collect_sorted_values(
        Inbox(spark, str(tmp_path / "live")).runs.read(), "run_no", "n_staged"
    )
    assert (
        runs == [(1, warehouse.odds_staging.read().count()), (2, 0)] and runs[0][1] > 0
    )
    command("replay-rejects --warehouse {warehouse} --teams {teams}")
    assert (
        warehouse.quarantine.rejects.read().count() > 0
        and not warehouse.quarantine.reviews.exists()
    )


def test_query_board_and_export_commands_write_expected_output(
    spark, command, league_dir, tmp_path
):
    command("query --name market_benchmark --data-dir {data} --output {out}/benchmark")
    command("stream-board --board daily-counts --data-dir {data} --output {out}/counts")
    command(
        "player-stats --responses {data}/api_responses.parquet --output {out}/players --seasons 2020 2025"
    )
    command(
        "box-scores --pages {data}/stat_pages.parquet --player-ids {data}/player_ids.parquet --output {out}/boxes"
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "benchmark")),
        run_sql(league_dir, market_sql.MARKET_BENCHMARK),
    )
    assert_rows_equal(
        DailyCounts(spark, str(tmp_path / "counts")).read(),
        run_sql(league_dir, streams_sql.STREAM_DAILY_COUNTS),
    )
    assert len(list(tmp_path.glob("players/version=1/endpoint=*"))) == 4
    assert list(tmp_path.glob("boxes/version=1/*.json"))


def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        command(
            "evaluate --warehouse {warehouse} --history {out}/runs --models model_forest"
        )
    with pytest.raises(ValueError, match="target"):
        command("ingest-history --pages {data}/stat_pages.parquet")
