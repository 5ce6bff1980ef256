"""Tests that the bet ledger is independent of arrival order. The signals and results are synthetic."""

import pytest

from courtline.storage.warehouse import GAME_LOGS
from courtline.streaming.ledger import BetLedger
from courtline.streaming.signals import SIGNAL, signal_table
from tests.support import rows as make
from tests.support.compare import collect_sorted_values
from tests.support.streams import run_with_replay


def make_scored_quote(day_offset, bookmaker, minute, point, edge):
    signal = "home" if edge >= 3 else "away" if edge <= -3 else "none"
    return make.quote(day_offset, bookmaker, minute, point, edge=edge, signal=signal)


def result(day_offset, side_index, page_id, margin):
    return make.game(day_offset, margin=margin)[side_index] | {"page_id": page_id}


SIGNALS = [
    [
        make_scored_quote(0, "a", 20, -2.0, -4.0),
        make_scored_quote(0, "b", 30, -1.0, 1.0),
        make_scored_quote(1, "a", 0, 3.0, 5.0),
    ],
    [
        make_scored_quote(0, "a", 10, -5.0, 3.0),
        make_scored_quote(2, "a", 0, 1.0, 6.0),
        make_scored_quote(2, "b", 0, 1.0, 0.0),
    ],
    [make_scored_quote(0, "b", 0, -4.0, -3.5)],
    [],
]
RESULTS = [
    [result(1, 0, 9, 7)],
    [result(0, 0, 1, None)],
    [],
    [result(0, 1, 5, 4), result(1, 1, 8, -7), result(3, 0, 7, 1)],
]
BATCHES = list(zip(SIGNALS, RESULTS))


@pytest.mark.parametrize(
    "waves", [BATCHES, BATCHES[::-1]], ids=["results last", "results first"]
)
def test_late_data_and_replayed_batches_produce_same_ledger(
    spark, tmp_path, warehouse, waves
):
    signals = signal_table(spark, str(tmp_path / "signals"))
    logs = warehouse.game_logs
    checkpoint_dir = tmp_path / "ledger/checkpoint"
    for batch_index, (quotes, results) in enumerate(waves):
        signals.append(make.make_df(spark, SIGNAL, quotes))
        logs.append(make.make_df(spark, GAME_LOGS.schema, results))
        ledger = BetLedger(spark, str(tmp_path / "ledger"))
        run_with_replay(
            lambda: ledger.follow(signals.stream(), logs.stream()),
            checkpoint_dir,
            batch_index == 2,
        )
        if waves is BATCHES and batch_index == 0:
            assert collect_sorted_values(ledger.read(), "side", "outcome") == [
                ("away", "open"),
                ("home", "win"),
            ]

    bets_df = ledger.read().selectExpr("day(left(game_id, 10)) AS day", "*")
    columns = (
        "day",
        "bookmaker_key",
        "side",
        "point",
        "closing_point",
        "line_value",
        "home_margin",
        "outcome",
    )
    assert collect_sorted_values(bets_df, *columns) == [
        (1, "a", "home", -5.0, -2.0, -3.0, 4, "loss"),
        (1, "b", "away", -4.0, -1.0, 3.0, 4, "push"),
        (2, "a", "home", 3.0, 3.0, 0.0, -7, "loss"),
        (3, "a", "home", 1.0, 1.0, 0.0, None, "open"),
    ]
    report_df = ledger.report()
    assert collect_sorted_values(report_df, *report_df.columns) == [
        ("a", "2024-01", 3, 1, 0, 2, 0, 0.0, pytest.approx(14 / 3), -1.0),
        ("b", "2024-01", 1, 0, 0, 0, 1, None, 3.5, 3.0),
    ]
