"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from courtline import schemas
from courtline.plans import streams_sql
from courtline.sources.tables import stream_table
from courtline.storage.table import TableSpec
from courtline.streaming import boards, ingest, signals
from courtline.streaming.upserts import UpsertTable
from tests.support import rows as make
from tests.support.compare import assert_rows_equal, run_sql, collect_sorted_values
from tests.support.streams import run_with_replay

NUM_BATCHES = 3


def write_input_batch(source_dir, input_dir: Path, name, batch_id, order):
    """Sort a source table and write one of its NUM_BATCHES slices to the stream's input directory."""
    table = pq.read_table(Path(source_dir) / f"{name}.parquet").sort_by([order])
    size = table.num_rows // NUM_BATCHES + 1
    (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.slice(batch_id * size, size),
        input_dir / f"{name}.parquet" / f"{batch_id}.parquet",
    )


@pytest.mark.parametrize(
    ("kind", "name", "order", "statement"),
    [
        (
            boards.LatestQuotes,
            "odds_staging",
            ("price", "descending"),
            streams_sql.STREAM_LATEST_QUOTES,
        ),
        (
            boards.DailyCounts,
            "odds_staging",
            ("price", "descending"),
            streams_sql.STREAM_DAILY_COUNTS,
        ),
        (
            boards.TeamForm,
            "game_logs",
            ("pace", "descending"),
            streams_sql.STREAM_TEAM_FORM,
        ),
        (
            boards.LineMoves,
            "odds",
            ("snapshot_time_pacific", "ascending"),
            streams_sql.STREAM_LINE_MOVES,
        ),
    ],
    ids=["latest quotes", "daily counts", "team form", "line moves"],
)
def test_boards_match_batch_sql(
    spark, tiny_dir, tmp_path, kind, name, order, statement
):
    input_dir = tmp_path / "inbox"
    board_dir = tmp_path / "board"
    for batch_id in range(NUM_BATCHES):
        write_input_batch(tiny_dir, input_dir, name, batch_id, order)
        run_with_replay(
            lambda: kind(spark, str(board_dir)).follow(
                stream_table(spark, str(input_dir), name)
            ),
            board_dir / "checkpoint",
            batch_id == 1,
        )
    assert_rows_equal(kind(spark, str(board_dir)).read(), run_sql(tiny_dir, statement))


def test_line_state_persists_across_batches_without_updates(spark, tmp_path):
    board = boards.LineMoves(spark, str(tmp_path / "board"))
    quotes = [
        make.quote(point=-1.0),
        make.quote(book="beta", minute=1),
        make.quote(minute=2, point=None),
        make.quote(minute=3, point=-2.0),
    ]
    for row in quotes:
        make.quotes(spark, row).write.mode("append").parquet(
            str(tmp_path / "odds.parquet")
        )
        run_with_replay(
            lambda: board.follow(stream_table(spark, str(tmp_path), "odds")),
            tmp_path / "board/checkpoint",
            row is quotes[-1],
        )
    assert collect_sorted_values(
        board.read(), "previous_point", "point", "point_change"
    ) == [(-1.0, -2.0, -1.0)]


def test_backlog_can_be_processed_in_multiple_batches(spark, tiny_dir, tmp_path):
    for batch_id in range(NUM_BATCHES):
        write_input_batch(
            tiny_dir, tmp_path, "odds_staging", batch_id, ("stage_id", "descending")
        )
    board = boards.DailyCounts(spark, str(tmp_path / "board"))
    query = board.follow(
        stream_table(spark, str(tmp_path), "odds_staging", files_per_batch=1)
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == NUM_BATCHES - 1
    assert_rows_equal(board.read(), run_sql(tiny_dir, streams_sql.STREAM_DAILY_COUNTS))


def test_stream_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "odds")


def test_quotes_are_deduplicated_across_restarts(spark, tmp_path, warehouse):
    def start_query():
        return ingest.dedupe_quotes(
            stream_table(spark, str(tmp_path), "odds_staging"),
            warehouse,
            str(tmp_path / "checkpoint"),
        )

    batches = [
        [make.quote(0), make.quote(0, point=9.0), make.quote(book=None)],
        [make.quote(900)],
        [make.quote(0, point=8.0), make.quote(-900)],
    ]
    for batch_id, rows in enumerate(batches):
        make.quotes(spark, *rows, first_stage_id=10 * batch_id).write.mode(
            "append"
        ).parquet(str(tmp_path / "odds_staging.parquet"))
        run_with_replay(start_query, tmp_path / "checkpoint", batch_id == 1)
    assert collect_sorted_values(warehouse.distinct_quotes.read(), "stage_id") == [
        0,
        10,
        21,
    ]


@pytest.mark.parametrize(
    "log_order", ["ascending", "descending"], ids=["logs come last", "logs come first"]
)
def test_quotes_are_promoted_only_after_matching_logs_arrive(
    spark, tiny_dir, tmp_path, warehouse, log_order
):
    input_dir = tmp_path / "inbox"
    checkpoint_dir = tmp_path / "checkpoint"

    def start_query():
        quotes_df, logs_df = (
            stream_table(spark, str(input_dir), name)
            for name in ("odds_staging", "game_logs")
        )
        return ingest.promote_quotes(quotes_df, logs_df, warehouse, str(checkpoint_dir))

    for batch_id in range(NUM_BATCHES):
        write_input_batch(
            tiny_dir, input_dir, "odds_staging", batch_id, ("stage_id", "ascending")
        )
        write_input_batch(
            tiny_dir, input_dir, "game_logs", batch_id, ("game_id", log_order)
        )
        run_with_replay(start_query, checkpoint_dir, batch_id == 1)
        assert (
            warehouse.odds.read()
            .join(warehouse.game_logs.read(), schemas.LOG_KEY, "left_anti")
            .isEmpty()
        )
    expected = run_sql(tiny_dir, streams_sql.STREAM_PROMOTE_ODDS)
    assert_rows_equal(warehouse.odds.read().select(schemas.QUOTE_COLUMNS), expected)
    counts = collect_sorted_values(
        ingest.promotion_counts(warehouse).read(), "batch", "promoted"
    )
    assert [batch for batch, _ in counts] == list(range(NUM_BATCHES))
    assert sum(count for _, count in counts) == expected.num_rows


def test_refresh_game_logs_inserts_only_new_logs_within_lookback_window(
    spark, tmp_path, warehouse
):
    def start_query(look_back_days=2):
        pages_df = stream_table(spark, str(tmp_path), "stat_pages")
        return ingest.refresh_game_logs(
            pages_df, warehouse, str(tmp_path / "checkpoint"), look_back_days
        )

    warehouse.game_logs.append(make.logs(spark, make.game(4)[:1]))
    batches = [
        [
            make.page(
                1,
                make.page_row(2),
                make.page_row(3, score=""),
                make.page_row(4),
                make.page_row(6),
                fetched_on=5,
            )
        ],
        [
            make.page(2, html="made-up error page"),
            make.page(3, make.page_row(3), make.page_row(5), fetched_on=5),
        ],
    ]
    for rows in batches:
        make.pages(spark, *rows).write.mode("append").parquet(
            str(tmp_path / "stat_pages.parquet")
        )
        run_with_replay(start_query, tmp_path / "checkpoint", rows is batches[0])
    assert collect_sorted_values(
        warehouse.game_logs.read(), "game_date", "page_id", "tm_score"
    ) == [
        (make.day(3), 1, None),
        (make.day(4), None, 105),
        (make.day(5), 3, 105),
    ]
    with pytest.raises(ValueError, match="negative"):
        start_query(look_back_days=-1)


def test_upserts_are_idempotent_across_replays_and_compaction(spark, tmp_path):
    schema = schemas.make_struct(key=schemas.STRING, value=schemas.INT)
    table = UpsertTable(
        spark, str(tmp_path), TableSpec(schema, ["key"]), compact_every=2
    )
    for batch_id, key in [(0, "a"), (1, "b"), (2, "a"), (2, "a")]:
        batch_df = make.make_df(spark, schema, [{"key": key, "value": batch_id}])
        table.upsert(batch_df, batch_id)
    assert collect_sorted_values(table.read(), "key", "value") == [("a", 2), ("b", 1)]
    assert collect_sorted_values(table.read_before(2, batch_df), "key", "value") == [
        ("a", 0)
    ]


def test_late_quotes_are_recorded_without_emitting_line_moves(
    spark, tmp_path, warehouse
):
    board = boards.LineMoves(spark, str(tmp_path / "board"))
    for points in ([1, 3, 5], [2, 4], [6]):
        warehouse.odds.append(
            make.quotes(spark, *(make.quote(minute=n, point=float(n)) for n in points))
        )
        run_with_replay(
            lambda: board.follow(warehouse.odds.stream()),
            tmp_path / "board/checkpoint",
            2 in points,
        )
    assert collect_sorted_values(board.read(), "previous_point", "point") == [
        (1, 3),
        (3, 5),
        (5, 6),
    ]
    assert collect_sorted_values(board.late_quotes.read(), "point") == [2, 4]
