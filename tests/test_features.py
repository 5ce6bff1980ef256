"""Tests that features use only prior games and are consistent between played and upcoming games."""

import pytest
from pyspark.sql import functions as F

from courtline.operators import features, form, matchups, ratings
from courtline.operators.features import FeatureSettings
from courtline.operators.form import FormSettings
from courtline.schemas import LOG_COLUMNS, STATS, MissingColumnsError
from tests.support import rows as make
from tests.support.compare import assert_rows_equal, collect_sorted_values

SHORT_WINDOW_SETTINGS = FeatureSettings(windows=(2,))


def test_feature_tables_have_one_column_per_feature(spark):
    logs_df = make.logs(spark, make.game(0))
    feature_names = FeatureSettings().feature_names
    assert len(set(feature_names)) == 138 and "diff_home_margin_roll10" in feature_names
    assert features.build_training_table(logs_df).columns == [
        "game_id",
        "game_date",
        "team",
        "opp",
        "home_margin",
        *feature_names,
    ]
    assert len(form.team_form(logs_df).columns) == 28 + 83
    form_columns = form.compute_game_form(logs_df).columns
    assert (
        form_columns[:28] == LOG_COLUMNS
        and len(form_columns) == 28 + 166
        and "away_ortg_roll5_mean" in form_columns
    )


def test_schedule_density_counts_at_most_five_games(spark):
    same_day_games = [make.game(9, guest=f"G{n}") for n in range(7)]
    logs_df = make.logs(
        spark, make.game(0), make.game(2), make.game(4), make.game(5), *same_day_games
    )
    schedule_df = features.build_schedule_features(logs_df).filter("team = 'ASH'")
    rows = collect_sorted_values(
        schedule_df,
        "games_played_before",
        "rest_days",
        "b2b",
        "games_last4",
        "games_last6",
    )
    assert rows[:5] == [
        (0, None, 0, 0, 0),
        (1, 2, 0, 1, 1),
        (2, 2, 0, 1, 2),
        (3, 1, 1, 2, 3),
        (4, 4, 0, 0, 2),
    ]
    assert rows[-1] == (10, 0, 0, 5, 5)


def test_invalid_stat_drops_only_games_whose_rolling_window_includes_it(spark):
    paces = [1.0, 3.0, 5.0, float("inf"), 7.0, 9.0, 11.0, 13.0]
    games = [
        make.game(n, margin=None if n == 7 else 1, pace=pace)
        for n, pace in enumerate(paces)
    ]
    training_df = features.build_training_table(
        make.logs(spark, *games), SHORT_WINDOW_SETTINGS
    )
    assert collect_sorted_values(
        training_df, "game_date", "home_pace_roll2", "diff_pace_roll2"
    ) == [
        (make.day(2), 2.0, 1.0),
        (make.day(3), 4.0, 3.0),
        (make.day(6), 8.0, 7.0),
    ]


@pytest.mark.parametrize(
    ("signed", "expected"), [(False, (5.0, 5.0)), (True, (5.0, -5.0))]
)
def test_rolling_margin_respects_team_signed_margin_setting(spark, signed, expected):
    settings = FeatureSettings(windows=(2,), team_signed_margin=signed)
    training_df = features.build_training_table(
        make.logs(spark, *(make.game(n) for n in range(3))), settings
    )
    assert collect_sorted_values(
        training_df, "home_home_margin_roll2", "away_home_margin_roll2"
    ) == [expected]


def test_stat_subset_selects_same_games(spark):
    logs_df = make.logs(
        spark, *(make.game(n, ftr=None if n == 2 else 0.3) for n in range(7))
    )
    subset_df = features.build_training_table(
        logs_df, FeatureSettings(windows=(2,), stats=("pace",))
    )
    assert subset_df.count() == 3
    assert_rows_equal(
        subset_df,
        features.build_training_table(logs_df, SHORT_WINDOW_SETTINGS).select(
            subset_df.columns
        ),
    )


def test_features_do_not_leak_current_or_future_results(spark):
    games = make.random_games(12)
    overrides = {"home_margin": 99, **dict.fromkeys(STATS, -1.0)}
    modified_games = [
        [row | overrides if row["game_date"] >= make.day(8) else row for row in rows]
        for rows in games
    ]
    through_cutoff = F.col("game_date") <= make.day(8)
    log_dfs = [make.logs(spark, *variant) for variant in (games, modified_games)]
    assert_rows_equal(
        *(
            features.build_training_table(df, SHORT_WINDOW_SETTINGS)
            .filter(through_cutoff)
            .drop("home_margin")
            for df in log_dfs
        )
    )
    assert_rows_equal(
        *(
            form.compute_game_form(df).filter(through_cutoff).drop(*overrides)
            for df in log_dfs
        )
    )


def test_upcoming_game_features_match_training_features(spark):
    logs_df = make.logs(spark, *make.random_games(8))
    is_last_day = F.col("game_date") == make.day(7)
    training_df = (
        features.build_training_table(logs_df, SHORT_WINDOW_SETTINGS)
        .filter(is_last_day)
        .drop("home_margin")
    )
    history_df = logs_df.filter(~is_last_day)
    assert training_df.count() == 2
    assert_rows_equal(
        features.build_upcoming_table(
            features.find_upcoming_games(logs_df, history_df),
            history_df,
            SHORT_WINDOW_SETTINGS,
        ),
        training_df,
    )


def test_upcoming_games_are_independent_and_retained_without_history(spark):
    game_ids = [
        "2024-01-03-ASH-NEW",
        "2024-01-04-ASH-NEW",
        "2024-01-01-ASH-BAY",
        "2024-02-30-ASH-BAY",
        "2024-01-05-A-B-C",
    ]
    logs_df = make.logs(spark, make.game(0), make.game(1), make.game(3))
    upcoming_df = features.find_upcoming_games(
        make.quotes(spark, *(make.quote(game_id=game_id) for game_id in game_ids)),
        logs_df,
    )
    features_df = features.build_upcoming_table(
        upcoming_df, logs_df, SHORT_WINDOW_SETTINGS
    )
    assert collect_sorted_values(
        features_df,
        "home_rest_days",
        "home_pace_roll2",
        "away_rest_days",
        "away_b2b",
        "away_games_last4",
    ) == [
        (1.0, 1.0, None, 0.0, 0.0),
        (2.0, 1.0, None, 0.0, 0.0),
    ]


def test_team_form_means_skip_missing_values_and_respect_settings(spark):
    games = [
        make.game(n, ft_fga=value)
        for n, value in enumerate([1.0, None, 3.0, float("nan"), 8.0])
    ]
    logs_df = make.logs(spark, *games, make.game(-1, game_date=None)).withColumnRenamed(
        "ft_fga", "FT/FGA"
    )
    form_df = form.team_form(
        logs_df, FormSettings(windows=(3,), min_count=2, stats=("FT/FGA",))
    ).filter("team = 'ASH'")
    assert collect_sorted_values(
        form_df,
        "games_played_before",
        "rest_days",
        "ft_fga_roll3_mean",
        "ft_fga_exp_mean",
    )[2:] == [
        (2, 1, None, None),
        (3, 1, 2.0, 2.0),
        (4, 1, None, 2.0),
        (5, None, 5.5, 4.0),
    ]


def test_raises_on_missing_columns_or_sides(spark):
    logs_df = make.logs(spark, make.game(0))
    with pytest.raises(MissingColumnsError, match="ortg"):
        features.build_training_table(logs_df.drop("ortg"))
    with pytest.raises(MissingColumnsError, match="game_date"):
        form.team_form(logs_df.drop("game_date"))
    with pytest.raises(ValueError, match="no away rows"):
        form.compute_game_form(logs_df.filter("home"))


def test_head_to_head_features_are_relative_to_current_home_team(spark):
    logs_df = make.logs(
        spark,
        make.game(0, margin=4),
        make.game(1, margin=None),
        make.game(2, "BAY", "ASH", 10),
        make.game(2, margin=1),
    )
    features_df = matchups.build_head_to_head_features(logs_df)
    assert collect_sorted_values(
        features_df,
        "game_id",
        "n_meetings",
        "home_team_wins",
        "mean_margin",
        "last_meeting",
    )[2:] == [
        ("2024-01-03-ASH-BAY", 1, 1, 4.0, make.day(0)),
        ("2024-01-03-BAY-ASH", 1, 0, -4.0, make.day(0)),
    ]


def test_common_opponent_features_use_only_prior_games_in_same_season(spark):
    prior_games = [
        make.game(0, "ASH", "COV", 4),
        make.game(1, "COV", "ASH", -8),
        make.game(1, "BAY", "COV", 1),
        make.game(2),
    ]
    excluded_games = [
        make.game(-300, "BAY", "DUN"),
        make.game(2, "ASH", "DUN"),
        make.game(3, "BAY", "DUN"),
    ]
    features_df = matchups.build_common_opponent_features(
        make.logs(spark, *prior_games, *excluded_games, make.game(3))
    )
    assert collect_sorted_values(
        features_df.filter("game_id = '2024-01-04-ASH-BAY'"),
        "n_common",
        "common_margin_diff",
    ) == [(1, 5.0)]


def test_ratings_converge_for_two_teams_that_only_play_each_other(spark):
    ratings_df = ratings.compute_adjusted_ratings(
        make.logs(spark, *(make.game(n, margin=10) for n in range(150))), max_steps=3
    )
    expected = 150 * 10 / (2 * 150 + 5)
    assert collect_sorted_values(ratings_df, "team", "rating") == [
        ("ASH", pytest.approx(expected)),
        ("BAY", pytest.approx(-expected)),
    ]
