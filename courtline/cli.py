"""Command-line interface with one subcommand per job. Inputs are Parquet unless their help text says CSV."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.numbers import error_metrics
from courtline.functions.times import PACIFIC
from courtline.jobs import (
    backfill,
    bulk,
    history,
    landing,
    live,
    odds_loads,
    players,
    season_odds,
    training,
)
from courtline.jobs.database_load import load_database
from courtline.jobs.inbox import Inbox
from courtline.jobs.quarantine import COUNTS_REPORT, quarantine_sources
from courtline.jobs.replay import replay_rejects
from courtline.models.evaluation import METRICS, MODEL_NAMES, EvaluationSettings
from courtline.models.folds import FoldSettings
from courtline.operators.features import FeatureSettings
from courtline.operators.quotes import filter_by_snapshot_date
from courtline.plans.catalog import named_queries
from courtline.schemas import LABEL
from courtline.session import build_session
from courtline.sources.feed_files import (
    read_game_log_lines,
    read_season_odds_lines,
    read_snapshots,
    stream_live_snapshots,
)
from courtline.sources.tables import stream_table
from courtline.sources.teams import default_teams
from courtline.storage.database import URL_SETTING, Database
from courtline.storage.reports import Reports
from courtline.storage.run_history import RunHistory
from courtline.storage.warehouse import Warehouse
from courtline.streaming import boards, ingest, signals
from courtline.streaming.ledger import BetLedger

_MAX_DISPLAY_ROWS = 100
_BOARDS = {
    "latest-quotes": (boards.LatestQuotes, "odds_staging"),
    "daily-counts": (boards.DailyCounts, "odds_staging"),
    "line-moves": (boards.LineMoves, "odds"),
    "team-form": (boards.TeamForm, "game_logs"),
}

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_DATE_RANGE_OPTION = {
    "type": date.fromisoformat,
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("FIRST", "LAST"),
}
_OPTIONS = {
    "responses": {"help": "saved JSON responses"},
    "pages": {"help": "saved HTML pages"},
    "player-ids": {"help": "the name-to-id table"},
    "snapshots": {"help": "folder of snapshot CSV files"},
    "season-odds": {"help": "folder of odds*.csv files"},
    "game-log-csv": {"help": "game-log CSV file or export folder"},
    "teams": {"help": "team table (default: the built-in thirty clubs)"},
    "data-dir": {"help": "folder of <table>.parquet tables"},
    "warehouse": {"help": "root folder of the stored tables"},
    "output": {"help": "folder to write to"},
    "model": {"help": "folder of the saved margin model"},
    "history": {"help": "folder of the evaluation history"},
    "staging": {"help": "folder of the streamed staging table"},
    "signals": {"help": "folder of the table that stream-signals writes"},
    "checkpoint": {"help": "the stream's checkpoint folder"},
    "interval": {
        "help": "keep running, with this time between batches (default: catch up and stop)"
    },
    "since": {**_DATE_OPTION, "help": "first day"},
    "until": {**_DATE_OPTION, "help": "last day"},
    "cutoff": {
        **_DATE_OPTION,
        "default": backfill.EXPORT_CUTOFF,
        "help": "last day whose logs come from the export",
    },
    "days": {
        **_DATE_OPTION,
        "nargs": "+",
        "help": "Pacific days to run (default: today)",
    },
    "look-back-days": {
        "type": int,
        "default": live.LOOK_BACK_DAYS,
        "help": "allowance for late results",
    },
    "regular": {
        **_DATE_RANGE_OPTION,
        "help": "a regular season's days; may be repeated",
    },
    "playoffs": {
        **_DATE_RANGE_OPTION,
        "help": "a playoff phase's days; may be repeated",
    },
    "seasons": {
        "type": int,
        "nargs": 2,
        "default": [players.FIRST_SEASON, players.LAST_SEASON],
        "help": "first, last",
    },
    "team": {"help": "keep only this team's records"},
    "n-splits": {
        "type": int,
        "default": FoldSettings.n_splits,
        "help": "number of folds",
    },
    "test-days": {
        "type": int,
        "default": FoldSettings.test_days,
        "help": "game dates per test window",
    },
    "min-train-days": {
        "type": int,
        "default": FoldSettings.min_train_days,
        "help": "game dates before the first test",
    },
    "windows": {
        "type": int,
        "nargs": "+",
        "default": FeatureSettings.windows,
        "help": "games per rolling mean",
    },
    "holdout-start": {
        **_DATE_OPTION,
        "default": FeatureSettings.holdout_start,
        "help": "first day that is locked away",
    },
    "models": {
        "nargs": "*",
        "choices": MODEL_NAMES,
        "default": MODEL_NAMES,
        "help": "models beside the baselines",
    },
    "max-trees": {
        "type": int,
        "help": "a lower ceiling for the boosted models' tree counts",
    },
    "size-every-fold": {
        "action": "store_true",
        "help": "choose tree counts in every fold, not only in the first",
    },
    "threshold": {
        "type": float,
        "default": signals.SIGNAL_THRESHOLD,
        "help": "the least edge that is a signal",
    },
    "comment": {"help": "a note to store with the run"},
    "board": {"choices": list(_BOARDS), "help": "the summary to keep current"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
}

Handler = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Handler, list[str], list[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = ArgumentParser(prog="courtline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(handler=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    summaries = (
        f"  {name}: {query.__doc__.splitlines()[0]}"
        for name, query in named_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *summaries])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("courtline").setLevel(logging.INFO)
    args.handler(SparkSession.getActiveSession() or build_session(), args)


def _register_command(
    name: str, required: str, optional: str = ""
) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, required.split(), optional.split())
        return handler

    return register


def _load_teams(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.teams) if args.teams else default_teams(spark)


@_register_command("land-live", "responses output")
def _land_live(spark: SparkSession, args: Namespace) -> None:
    """Write newly saved live odds responses as snapshot CSV files."""
    Inbox(spark, args.output).land(spark.read.parquet(args.responses))


@_register_command("ingest-odds", "responses snapshots warehouse", "teams")
def _ingest_odds(spark: SparkSession, args: Namespace) -> None:
    """Land new live odds responses, stage their quotes and promote those with a matching game log."""
    warehouse = Warehouse(spark, args.warehouse)
    Inbox(spark, args.snapshots).ingest(
        spark.read.parquet(args.responses), _load_teams(spark, args), warehouse
    )


@_register_command("land-historical", "responses output")
def _land_historical(spark: SparkSession, args: Namespace) -> None:
    """Write saved historical odds responses as daily envelope CSV files."""
    landing.land_historical(spark.read.parquet(args.responses), args.output)


@_register_command("build-season-odds", "snapshots output", "regular playoffs")
def _build_season_odds(spark: SparkSession, args: Namespace) -> None:
    """Flatten historical snapshots into CSV files per season and phase."""
    phases = [season_odds.SeasonPhase(*date_range) for date_range in args.regular]
    phases += [
        season_odds.SeasonPhase(*date_range, playoffs=True)
        for date_range in args.playoffs
    ]
    season_odds.build_season_odds_from_files(
        spark, args.snapshots, args.output, phases or season_odds.PHASES
    )


@_register_command("player-stats", "responses output", "seasons team")
def _export_player_stats(spark: SparkSession, args: Namespace) -> None:
    """Export saved player statistics as JSON records."""
    players.consolidate_player_stats(
        spark.read.parquet(args.responses), args.output, *args.seasons, args.team
    )


@_register_command("box-scores", "pages player-ids output")
def _export_box_scores(spark: SparkSession, args: Namespace) -> None:
    """Export box scores from saved player pages as JSON records."""
    players.export_box_scores(
        spark.read.parquet(args.pages), spark.read.parquet(args.player_ids), args.output
    )


@_register_command("ingest-history", "pages", "game-log-csv warehouse")
def _ingest_history(spark: SparkSession, args: Namespace) -> None:
    """Build the game-log history from saved pages; export it, load it, or both."""
    warehouse = Warehouse(spark, args.warehouse) if args.warehouse else None
    history.ingest_history(
        spark.read.parquet(args.pages),
        csv_folder=args.game_log_csv,
        warehouse=warehouse,
    )


@_register_command(
    "bulk-load", "season-odds game-log-csv warehouse", "teams since until"
)
def _bulk_load(spark: SparkSession, args: Namespace) -> None:
    """Load season odds files and their game logs."""
    warehouse = Warehouse(spark, args.warehouse)
    bulk.bulk_load_files(
        args.season_odds,
        args.game_log_csv,
        _load_teams(spark, args),
        warehouse,
        args.since,
        args.until,
    )


@_register_command(
    "backfill", "snapshots game-log-csv pages warehouse", "teams since until cutoff"
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the warehouse tables from raw live snapshots."""
    inputs = (
        args.snapshots,
        args.game_log_csv,
        spark.read.parquet(args.pages),
        _load_teams(spark, args),
    )
    backfill.backfill_from_files(
        *inputs, Warehouse(spark, args.warehouse), args.since, args.until, args.cutoff
    )


@_register_command(
    "live-ingest", "snapshots pages warehouse", "teams days look-back-days"
)
def _live_ingest(spark: SparkSession, args: Namespace) -> None:
    """Refresh recent game logs, stage the day's new quotes and promote those with a matching game log."""
    run_dates = args.days or [datetime.now(ZoneInfo(PACIFIC)).date()]
    snapshots = read_snapshots(
        spark, args.snapshots, min(run_dates), max(run_dates)
    ).live
    inputs = (snapshots, spark.read.parquet(args.pages), _load_teams(spark, args))
    status_df = live.ingest_days(
        *inputs, Warehouse(spark, args.warehouse), run_dates, args.look_back_days
    )
    status_df.orderBy("run_day").show(_MAX_DISPLAY_ROWS)


@_register_command("promote", "warehouse", "since until")
def _promote(spark: SparkSession, args: Namespace) -> None:
    """Promote staged quotes whose game log arrived after they were staged."""
    warehouse = Warehouse(spark, args.warehouse)
    staged_df = filter_by_snapshot_date(
        warehouse.odds_staging.read(), args.since, args.until
    )
    odds_loads.promote_staged(
        staged_df, warehouse.game_logs.read_near(staged_df), warehouse.odds
    )


@_register_command(
    "quarantine", "snapshots season-odds game-log-csv pages output", "teams"
)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Report every raw record that the load jobs would reject, with its content and rejection reason."""
    lines = (
        read_season_odds_lines(spark, args.season_odds),
        read_game_log_lines(spark, args.game_log_csv),
    )
    sources = (
        read_snapshots(spark, args.snapshots).live,
        *lines,
        spark.read.parquet(args.pages),
    )
    reports = Reports(spark, args.output)
    quarantine_sources(*sources, _load_teams(spark, args), reports)
    reports.read(COUNTS_REPORT).show()


@_register_command("replay-rejects", "warehouse", "teams")
def _replay_rejects(spark: SparkSession, args: Namespace) -> None:
    """Load quarantined snapshot records that now match the team table, and show the remaining backlog."""
    warehouse = Warehouse(spark, args.warehouse)
    replay_rejects(warehouse, _load_teams(spark, args))
    warehouse.quarantine.backlog().orderBy(F.desc("n_records")).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


@_register_command("load-database", "warehouse")
def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Copy new game logs and quotes to the database configured by spark.courtline.jdbc.url."""
    warehouse = Warehouse(spark, args.warehouse)
    database = Database(spark, spark.conf.get(URL_SETTING))
    load_database(
        warehouse.game_logs.read(), warehouse.odds.read(), database, warehouse.reports
    )


@_register_command(
    "evaluate",
    "warehouse history",
    "n-splits test-days min-train-days windows holdout-start models max-trees size-every-fold comment",
)
def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the baselines and models on walk-forward folds and save the run."""
    settings = EvaluationSettings(
        folds=FoldSettings(args.n_splits, args.test_days, args.min_train_days),
        features=FeatureSettings(tuple(args.windows), args.holdout_start),
        models=tuple(args.models),
        max_trees=args.max_trees,
        size_every_fold=args.size_every_fold,
    )
    warehouse = Warehouse(spark, args.warehouse)
    runs = RunHistory(spark, args.history)
    run_df = training.evaluate_and_save(
        warehouse.game_logs.read(), warehouse.odds.read(), runs, settings, args.comment
    )
    size_columns = "n_train", "n_test", "n_trees"
    report_df = run_df.select(
        "run_id",
        "predictor",
        "fold",
        *size_columns,
        *METRICS,
        "market_mae",
        "market_rmse",
    )
    report_df.orderBy("predictor", "fold").show(_MAX_DISPLAY_ROWS, truncate=False)


@_register_command("train", "warehouse model", "windows holdout-start")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit the ridge margin model on all games before the holdout and save it."""
    settings = FeatureSettings(tuple(args.windows), args.holdout_start)
    training.train_margin_model(
        Warehouse(spark, args.warehouse).game_logs.read(), args.model, settings
    )


@_register_command(
    "train-boosted", "warehouse output", "windows holdout-start max-trees"
)
def _train_boosted(spark: SparkSession, args: Namespace) -> None:
    """Fit the three boosted models on all games before the holdout and save each to a directory named after it."""
    logs = Warehouse(spark, args.warehouse).game_logs.read()
    settings = FeatureSettings(tuple(args.windows), args.holdout_start)
    training.train_boosted_models(logs, args.output, settings, max_trees=args.max_trees)
    by_role = training.score_played_games(logs, args.output).groupBy(
        "predictor", "n_trees", "game_role"
    )
    by_role.agg(*error_metrics(F.col("prediction") - F.col(LABEL))).orderBy(
        "predictor", "game_role"
    ).show()


@_register_command("score", "warehouse model output")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score upcoming games with the saved model and write its edge against each current line."""
    warehouse = Warehouse(spark, args.warehouse)
    training.score_upcoming_games(
        warehouse.staged_quotes(), warehouse.game_logs.read(), args.model, args.output
    )


@_register_command("stream-stage", "snapshots staging checkpoint", "teams interval")
def _stream_stage(spark: SparkSession, args: Namespace) -> None:
    """Stream quotes from landed live snapshots into the staging table."""
    snapshots = stream_live_snapshots(spark, args.snapshots)
    query = ingest.stage_snapshots(
        snapshots,
        _load_teams(spark, args),
        args.staging,
        args.checkpoint,
        args.interval,
    )
    query.awaitTermination()


@_register_command(
    "stream-refresh", "data-dir warehouse checkpoint", "look-back-days interval"
)
def _stream_refresh(spark: SparkSession, args: Namespace) -> None:
    """Add recent results to the game logs as pages arrive in stat_pages."""
    pages = stream_table(spark, args.data_dir, "stat_pages")
    warehouse = Warehouse(spark, args.warehouse)
    ingest.refresh_game_logs(
        pages, warehouse, args.checkpoint, args.look_back_days, args.interval
    ).awaitTermination()


@_register_command("stream-promote", "staging warehouse checkpoint", "interval")
def _stream_promote(spark: SparkSession, args: Namespace) -> None:
    """Promote quotes from stream-stage as soon as their game logs are in the warehouse."""
    quotes = ingest.stream_staged(spark, args.staging)
    warehouse = Warehouse(spark, args.warehouse)
    ingest.promote_quotes(
        quotes, None, warehouse, args.checkpoint, args.interval
    ).awaitTermination()


@_register_command(
    "stream-signals", "staging warehouse model output checkpoint", "threshold interval"
)
def _stream_signals(spark: SparkSession, args: Namespace) -> None:
    """Score quotes from stream-stage with the saved model and write a signal for each."""
    inputs = (
        ingest.stream_staged(spark, args.staging),
        Warehouse(spark, args.warehouse).game_logs.read,
        args.model,
    )
    table = signals.signal_table(spark, args.output)
    signals.generate_signals(
        *inputs, table, args.checkpoint, args.threshold, args.interval
    ).awaitTermination()


@_register_command("stream-ledger", "signals warehouse output", "interval")
def _stream_ledger(spark: SparkSession, args: Namespace) -> None:
    """Maintain a bet ledger from stored signals, settle bets as results reach the warehouse, and report performance."""
    ledger = BetLedger(spark, args.output)
    logs = Warehouse(spark, args.warehouse).game_logs.stream()
    ledger.follow(
        signals.signal_table(spark, args.signals).stream(), logs, args.interval
    ).awaitTermination()
    _report_bets(spark, args)


@_register_command("bet-report", "output")
def _report_bets(spark: SparkSession, args: Namespace) -> None:
    """Save and show the performance of the bets recorded by stream-ledger, by bookmaker and month."""
    BetLedger(spark, args.output).report().orderBy(
        F.desc("month"), F.desc("bets")
    ).show(_MAX_DISPLAY_ROWS)


@_register_command("stream-board", "board output", "warehouse data-dir interval")
def _stream_board(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a summary of the quotes or results streamed from a warehouse or data directory."""
    board_cls, table = _BOARDS[args.board]
    if bool(args.warehouse) == bool(args.data_dir):
        raise ValueError("name either --warehouse or --data-dir")
    if args.data_dir:
        stream = stream_table(spark, args.data_dir, table)
    else:
        warehouse = Warehouse(spark, args.warehouse)
        stream = (
            warehouse.stream_staged_quotes()
            if table == "odds_staging"
            else getattr(warehouse, table).stream()
        )
    board_cls(spark, args.output).follow(stream, args.interval).awaitTermination()


@_register_command("query", "name data-dir", "output")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and show its first rows, or write the full result as Parquet."""
    result_df = named_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
