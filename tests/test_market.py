"""Tests comparing point spreads with game margins, using datasets small enough to verify by hand."""

import pytest

from courtline import schemas
from courtline.models import edges
from courtline.operators import lines
from courtline.operators.quotes import latest_quotes
from courtline.operators.skew import HOT_KEY_MIN_ROWS_CONF
from tests.support import rows as make
from tests.support.compare import assert_rows_equal, collect_sorted_values

NAN = float("nan")


def test_latest_quotes_prefers_feed_time_over_later_live_quote(spark):
    feed_time = make.utc("2024-01-01T10:00")
    odds_df = make.quotes(
        spark,
        make.quote(minute=1, feed_time=feed_time),
        make.quote(minute=2, feed_time=feed_time, point=None),
        make.quote(minute=3),
        make.quote(book="beta", minute=1),
        make.quote(book="beta", minute=999),
    )
    assert collect_sorted_values(latest_quotes(odds_df), "stage_id") == [2, 5]
    assert collect_sorted_values(
        latest_quotes(odds_df.drop("feed_time")), "stage_id"
    ) == [3, 5]


def test_line_movement_ends_at_tip_off_and_skips_missing_points(spark):
    points = {0: -3.0, 10: NAN, 20: -3.0, 30: -5.5, 359: -5.0, 360: 9.0}
    odds_df = make.quotes(
        spark,
        *(make.quote(minute=minute, point=point) for minute, point in points.items()),
    )
    assert collect_sorted_values(
        lines.compute_line_movement(odds_df),
        "n_quotes",
        "movement",
        "n_moves",
        "largest_move",
    ) == [(4, -2.0, 2, 2.5)]
    graded_df = lines.grade_quotes(odds_df, make.logs(spark, make.game(0, margin=5)))
    assert collect_sorted_values(
        graded_df, "minutes_to_tip", "cover", "line_value"
    ) == [
        (1, "push", 0.0),
        (330, "away", -0.5),
        (340, "home", 2.0),
        (360, "home", 2.0),
    ]


def test_consensus_interpolates_median_and_breaks_ties_by_key(spark):
    points = {"d": -4.0, "c": -4.0, "b": -3.0, "a": -3.0, "e": None}
    consensus_df = lines.compute_consensus_lines(
        make.quotes(
            spark,
            *(make.quote(book=bookmaker, point=p) for bookmaker, p in points.items()),
        )
    )
    assert collect_sorted_values(consensus_df, *consensus_df.columns[2:]) == [
        (4, -3.5, -3.0, "a", 4.0, "c")
    ]


def test_hot_key_handling_preserves_consensus_median(spark, set_conf):
    snapshot_sizes = {0: 200, 1: 1, 2: 2, 3: 5}
    rows = [
        make.quote(0, f"book{n}", minute, n * n % 97 / 3)
        for minute, size in snapshot_sizes.items()
        for n in range(size)
    ]
    baseline_df = lines.compute_consensus_lines(make.quotes(spark, *rows))
    set_conf(
        {
            HOT_KEY_MIN_ROWS_CONF: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_rows_equal(
        lines.compute_consensus_lines(make.quotes(spark, *rows)), baseline_df
    )


def test_juice_requires_valid_first_price_on_both_sides(spark):
    outcomes = [
        (0, "Ash Owls", "1.6"),
        (0, "Bay Elks", "2"),
        (0, "Bay Elks", "9"),
        (1, "Ash Owls", "n/a"),
        (1, "Ash Owls", "2"),
        (1, "Bay Elks", "2"),
    ]
    odds_rows = [
        make.flat_line(n, day_offset, outcome_name=name, price=price)
        for n, (day_offset, name, price) in enumerate(outcomes)
    ]
    juice_df = lines.compute_bookmaker_juice(
        make.make_df(spark, schemas.SEASON_ODDS_LINE, odds_rows)
    )
    assert collect_sorted_values(juice_df, "n_markets", "mean_juice") == [
        (1, pytest.approx(0.125))
    ]


def test_only_first_quote_to_reach_threshold_is_a_signal(spark):
    home_logs_df = make.logs(spark, make.game(0, margin=5)[:1])
    predictions_df = home_logs_df.selectExpr(
        "*", "stack(2, 1, 99D, 2, 4D) AS (fold, prediction)"
    )
    odds_df = make.quotes(
        spark,
        *(
            make.quote(minute=n, point=point)
            for n, point in enumerate([-5.0, -2.0, -7.0])
        ),
    )
    scored_df = edges.compute_quote_edges(predictions_df, odds_df)
    assert collect_sorted_values(scored_df, "edge", "side") == [
        (-3.0, "away"),
        (-1.0, "away"),
        (2.0, "home"),
    ]
    assert collect_sorted_values(
        edges.compute_edge_hit_rates(scored_df),
        "threshold",
        "hits",
        "misses",
        "pushes",
        "hit_rate",
    ) == [
        (1, 0, 0, 1, None),
        (2, 1, 0, 0, 1.0),
        (3, 1, 0, 0, 1.0),
    ]
