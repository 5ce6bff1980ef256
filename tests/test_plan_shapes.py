"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from courtline.operators.features import (
    FeatureSettings,
    exclude_holdout,
    build_complete_games,
    compute_pregame_form,
    build_training_table,
)
from courtline.operators.form import FormSettings, compute_game_form, team_form
from courtline.operators.game_logs import HOLDOUT_START
from courtline.operators.lines import compute_closing_line_accuracy
from courtline.operators.pruning import prune_to_batch
from courtline.operators.quotes import prepare_quotes, filter_by_snapshot_date
from courtline.operators.relational import join_aggregate
from courtline.operators.skew import HOT_KEY_MIN_ROWS_CONF
from courtline.operators.snapshots import flatten_live
from courtline.plans import features, feeds, market, models
from courtline.schemas import GAME_LOG, QUOTE, SEASON_ODDS_LINE
from tests.support import rows as make
from tests.support.compare import assert_rows_equal, collect_sorted_values
from tests.support.metrics import executed_nodes, shuffle_row_counts


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_plan_text(set_conf):
    set_conf(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "2000",
        }
    )


@pytest.fixture
def table(spark, tiny_dir):
    return lambda name: spark.read.parquet(f"{tiny_dir}/{name}.parquet")


def test_latest_quotes_are_pruned_and_reduced_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(market.bookmaker_accuracy(spark, tiny_dir))
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2
    assert "EqualTo(home,true)" in plan
    assert "bookmaker_title" not in plan and "ortg" not in plan


def test_training_table_uses_one_scan_and_two_shuffles(spark, league_dir):
    plan = get_executed_plan(features.game_features_strict(spark, league_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert "LessThan(game_date,2025-04-14)" in plan


def test_line_movement_reuses_window_shuffle(spark, tiny_dir):
    assert (
        get_executed_plan(market.line_movement(spark, tiny_dir)).count("Exchange") == 1
    )


def test_local_date_filter_is_pushed_down_as_timestamp_range(table):
    pushed_filters = get_executed_plan(
        filter_by_snapshot_date(table("odds"), make.day(0), make.day(0))
    ).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(snapshot_time_pacific" in pushed_filters
        and "LessThan(snapshot_time_pacific" in pushed_filters
    )


@pytest.mark.parametrize(
    "query",
    [
        feeds.prepare_odds,
        market.large_market_bias,
        market.calibration_points,
        features.common_opponent_features,
    ],
)
def test_no_forced_broadcast_of_unbounded_inputs(spark, tiny_dir, set_conf, query):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|CartesianProduct", get_executed_plan(query(spark, tiny_dir))
    )


@pytest.mark.parametrize(("limit", "kept"), [(2, [3, 6]), (1, [3, 4, 5, 6])])
def test_batch_keys_are_broadcast_only_within_limit(spark, limit, kept):
    pruned_df = prune_to_batch(
        spark.range(10), spark.range(3, 7, 3), "id", max_broadcast_values=limit
    )
    assert ("Broadcast" in get_executed_plan(pruned_df)) == (limit == 2)
    assert collect_sorted_values(pruned_df, "id") == kept


def test_aggregate_join_splits_skewed_partition(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 1) AS key"
    )
    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_duplicate_lines_are_distributed_across_partitions_without_broadcast(
    spark, set_conf
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    set_conf({"spark.sql.shuffle.partitions": "32"})
    duplicates_df = make.make_df(
        spark, SEASON_ODDS_LINE, [make.flat_line(1)] * 3200
    ).repartition(32)
    partition_sizes = collect_sorted_values(
        prepare_quotes(duplicates_df, make.teams(spark))
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 3200 and max(partition_sizes) <= 500


def test_batch_over_broadcast_limit_still_prunes_most_unmatched_rows(spark):
    batch_df = spark.range(0, 20_000, 20).selectExpr("int(id) AS id")
    pruned_df = prune_to_batch(
        spark.range(20_000),
        batch_df,
        "id",
        max_broadcast_values=10,
        min_filtered_values=10,
    )
    retained_ids = collect_sorted_values(pruned_df, "id")
    assert pruned_df.columns == ["id"]
    assert (
        set(range(0, 20_000, 20)) <= set(retained_ids)
        and len(set(retained_ids)) == len(retained_ids) < 1500
    )


@pytest.fixture
def early_quotes_dir(spark, tmp_path):
    """Write synthetic tables: 500 daily games with one quote each, plus 3,000 quotes for a game with no prediction."""
    days = range(
        (HOLDOUT_START - make.day(0)).days - 480,
        (HOLDOUT_START - make.day(0)).days + 20,
    )
    quotes = [make.quote(day) for day in days] + [
        make.quote(days[0], f"book{n}") for n in range(3000)
    ]
    make.write_table(
        tmp_path,
        "game_logs",
        GAME_LOG,
        [row for day in days for row in make.game(day, margin=9)],
    )
    make.write_table(tmp_path, "odds", QUOTE, quotes)
    odds_df = spark.read.parquet(f"{tmp_path}/odds.parquet")
    odds_df.withColumnRenamed("price", "away_price").write.parquet(
        f"{tmp_path}/away_prices.parquet"
    )
    return str(tmp_path)


def test_market_comparison_prunes_quotes_without_predictions_before_shuffle(
    spark, early_quotes_dir
):
    comparison_df = models.model_vs_market(spark, early_quotes_dir)
    assert max(shuffle_row_counts(comparison_df)) <= 180
    assert collect_sorted_values(comparison_df, "bookmaker_key", "n", "market_mae") == [
        ("alpha", 180, 5.5)
    ]


def test_holdout_returns_do_not_shuffle_pre_holdout_quotes_or_prices(
    spark, early_quotes_dir, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    returns_df = models.holdout_bet_returns(spark, early_quotes_dir, thresholds=[1])
    assert max(shuffle_row_counts(returns_df)) <= 20
    assert sum(collect_sorted_values(returns_df, "wins")) == 20


def test_exclude_holdout_rebuilds_games_spanning_holdout_boundary(spark):
    settings = FeatureSettings((2,), holdout_start=make.day(15), stats=("pace",))
    game_rows = make.random_games(20)
    game_rows[20][1]["game_date"] = make.day(16)
    # Add a second home log inside the holdout; its lower team code would take precedence over the original log.
    game_rows += [
        make.game(12, "DUN", "ELM"),
        make.game(13, "DUN", "ELM"),
        make.game(14, "DUN", "ELM"),
    ]
    game_rows[-1].append(game_rows[-1][0] | {"team": "ASH", "game_date": make.day(17)})
    logs_df = make.logs(spark, *game_rows)
    form_df = compute_pregame_form(logs_df, settings).checkpoint()
    games_df = exclude_holdout(
        build_complete_games(form_df, settings).checkpoint(), form_df, settings
    )
    assert_rows_equal(games_df, build_training_table(logs_df, settings))
    game_ids = collect_sorted_values(games_df, "game_id")
    assert (
        game_rows[-1][0]["game_id"] in game_ids
        and game_rows[20][0]["game_id"] not in game_ids
    )


def test_form_features_are_shuffled_for_away_rows_only(spark):
    games_df = compute_game_form(
        make.logs(spark, *make.random_games(25)), FormSettings(stats=("pace",))
    )
    shuffles = [
        node for node in executed_nodes(games_df) if node.nodeName() == "Exchange"
    ]
    form_shuffles = [
        node for node in shuffles if "pace_exp_mean" in node.schema().catalogString()
    ]
    assert [
        node.metrics().apply("shuffleRecordsWritten").value() for node in form_shuffles
    ] == [50]


def test_logs_with_inconsistent_home_team_are_paired_by_game_id(spark):
    game_rows = make.random_games(25)
    settings = FormSettings(stats=("pace",))
    for index, overrides in enumerate(
        [{"opp": None}, {"opp": "ELM"}, {"home": True}, {"home": None}, {"team": None}]
    ):
        game_rows[20 + index][0] |= overrides
        game_rows[30 + index][1] |= overrides
    game_rows[40] += [
        row | {"game_id": game_rows[40][0]["game_id"]}
        for row in make.game(2, "ELM", "FIR")
    ]
    game_rows[41] = [row | {"game_id": None} for row in game_rows[41]]
    logs_df = make.logs(spark, *game_rows)
    assert_rows_equal(
        compute_game_form(logs_df, settings).drop("opp"),
        compute_game_form(logs_df.drop("opp"), settings),
        tolerance=0,
    )


def test_non_null_counts_share_window_sums_across_stats(spark):
    logs_df = make.logs(
        spark,
        *(
            make.game(n, pace=None if n % 2 else 2.0 * n, opp_ft_fga=1.0 * n)
            for n in range(41)
        ),
    )
    form_df = team_form(logs_df)
    assert (
        get_executed_plan(form_df).count("specifiedwindowframe(RowFrame, -5, -1)")
        == 20 + 2
    )
    last_game_df = form_df.filter("home AND games_played_before = 40")
    mean_columns = [
        f"{stat}_{window}_mean"
        for stat in ("pace", "opp_ft_fga")
        for window in ("roll5", "roll20", "exp")
    ]
    assert collect_sorted_values(last_game_df, *mean_columns) == [
        (None, 58, 38, 37, 29.5, 19.5)
    ]


def test_training_table_pairs_home_and_away_rows_with_one_sort(spark):
    plan = get_executed_plan(
        build_training_table(make.logs(spark, *make.random_games(3)))
    )
    assert len(re.findall(r"Sort \[game_id", plan)) == 1


def test_opening_and_closing_lines_join_games_after_one_shuffle(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    line_keys = [
        (day_offset, f"book{n}") for day_offset in range(10) for n in range(20)
    ]
    quotes_df = make.quotes(
        spark,
        *(
            make.quote(*key, minute, -1.0 - minute)
            for key in line_keys
            for minute in (2, 0, 1)
        ),
    )
    logs_df = make.logs(spark, *map(make.game, range(10)))
    accuracy_df = compute_closing_line_accuracy(quotes_df, logs_df)
    assert [
        n_rows for n_rows in shuffle_row_counts(accuracy_df) if n_rows >= len(line_keys)
    ] == [3 * len(line_keys)]
    assert (
        collect_sorted_values(accuracy_df, "n", "open_mae", "close_mae")
        == [(10, 4, 2)] * 20
    )
    set_conf({HOT_KEY_MIN_ROWS_CONF: "0", "spark.sql.shuffle.partitions": "16"})
    assert_rows_equal(compute_closing_line_accuracy(quotes_df, logs_df), accuracy_df)
