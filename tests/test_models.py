"""Tests for folds, model fitting and saved runs, using synthetic games with a known signal."""

import json
import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from courtline.models import bets, linear
from courtline.models.folds import FoldSettings, assign_fold_roles, plan_folds
from courtline.models.moments import compute_moments_by_period
from courtline.operators.features import build_training_table
from courtline.schemas import MissingColumnsError
from tests.support import rows as make
from tests.support.compare import assert_rows_equal, collect_sorted_values

FEATURES = ["a", "b", "a_minus_b", "constant"]
SMALL_FOLDS = FoldSettings(n_splits=2, test_days=5, min_train_days=20)


@pytest.fixture(scope="module")
def planted():
    noise = np.random.default_rng(1).normal(size=(3, 2000))
    games_pdf = pd.DataFrame(
        {"a": 1e6 + noise[0], "b": noise[1], "constant": 0.1, "team": "ASH"}
    )
    return games_pdf.assign(
        a_minus_b=games_pdf.a - games_pdf.b,
        home_margin=3 + 8 * noise[0] - 2 * noise[1] + 4 * noise[2],
        game_id=games_pdf.index.astype(str),
        game_date=[make.day(n % 40) for n in games_pdf.index],
    )


@pytest.fixture(scope="module")
def games(spark, planted):
    return spark.createDataFrame(planted).repartition(8).checkpoint()


def make_dates_df(spark, n_dates):
    return spark.range(n_dates).select(
        F.date_add(F.lit(make.day(0)), (2 * F.col("id")).cast("int")).alias("game_date")
    )


@pytest.mark.parametrize(
    ("days", "starts"),
    [(271, [240] * 5 + [241]), (600, [240, 306, 372, 438, 504, 570])],
)
def test_folds_count_game_dates_not_calendar_days(spark, days, starts):
    folds = plan_folds(make_dates_df(spark, days))
    assert [(fold.n_train, fold.n_test, fold.test_start) for fold in folds] == [
        (n, 30, make.day(2 * n)) for n in starts
    ]
    role_counts_df = (
        assign_fold_roles(make_dates_df(spark, days), folds)
        .groupBy("fold", "fold_role")
        .count()
    )
    expected = [
        (fold.fold, role, size)
        for fold in folds
        for role, size in (("test", 30), ("train", fold.n_train))
    ]
    assert (
        collect_sorted_values(role_counts_df, "fold", "fold_role", "count") == expected
    )


def test_insufficient_game_dates_are_logged(spark, caplog):
    assert plan_folds(make_dates_df(spark, 270)) == []
    assert "270 game dates, 271 needed" in caplog.text


def test_tree_aggregation_of_moments_preserves_precision(games, planted):
    (moments,) = compute_moments_by_period(
        games, F.lit(0), F.array("a", "b"), fan_in=2
    ).values()
    assert moments.count == len(planted)
    assert np.allclose(
        moments.scatter / moments.count, planted[["a", "b"]].cov(ddof=0), rtol=1e-8
    )


def test_ridge_weights_minimise_penalised_error_over_training_window(games, planted):
    trainer = linear.RidgeTrainer(
        games, FEATURES, [make.day(10), make.day(30), make.day(99)]
    )
    model = trainer.fit(since=make.day(10), before=make.day(30))
    train_pdf = planted[planted.game_date.between(make.day(10), make.day(29))]
    weights = np.array(list(model.weights.values()))
    residual = train_pdf.home_margin - train_pdf[FEATURES] @ weights - model.intercept
    assert (model.n_train, model.weights["constant"]) == (len(train_pdf), 0.0)
    assert residual.mean() == pytest.approx(0, abs=1e-6)
    assert np.allclose(
        (train_pdf[FEATURES] - train_pdf[FEATURES].mean()).T @ residual,
        5 * weights,
        atol=1e-4,
    )
    assert trainer.fit(since=make.day(99)) is None


def test_held_out_labels_do_not_leak_into_predictions(games):
    folds = plan_folds(games, SMALL_FOLDS)[-1:]
    corrupted_df = games.withColumn(
        "home_margin", F.when(folds[0].tests_on, 999.0).otherwise(F.col("home_margin"))
    )
    assert_rows_equal(
        *(
            linear.predict_ridge_by_fold(df, FEATURES, folds).drop("home_margin")
            for df in (games, corrupted_df)
        )
    )


def test_lasso_assigns_zero_weight_to_constant_feature(games):
    model = linear.fit_standardised_lasso(games, ["a", "b", "constant"])
    assert model.weights == {
        "a": pytest.approx(8, abs=0.5),
        "b": pytest.approx(-2, abs=0.5),
        "constant": 0,
    }
    assert linear.fit_standardised_lasso(games.limit(0), ["a"]) is None


def test_bet_classifier_learns_from_earlier_games_that_large_edges_win(games):
    folds = plan_folds(games, SMALL_FOLDS)
    edge = F.col("b") * 4
    quotes_df = games.withColumns(
        {
            name: F.lit(value)
            for name, value in make.quote(point=-3.0).items()
            if name != "game_id"
        }
        | {
            "fold": F.when(folds[1].tests_on, 2).otherwise(0),
            "side_price": F.lit(1.5),
            "edge": edge,
            "side": F.when(edge >= 0, "home").otherwise("away"),
            "home_margin": 3 + edge + 5 * (F.col("a") - 1e6),
        }
    )
    test_pdf = (
        bets.classify_bets(quotes_df, quotes_df, folds)
        .filter("fold = 2 AND side = 'home'")
        .toPandas()
    )
    hit_rate = test_pdf.covered.astype(float).groupby(test_pdf.bet).mean()
    assert hit_rate[True] > hit_rate[False] + 0.15
