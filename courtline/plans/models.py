"""Queries that validate and save margin models and compare their predictions with the market."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.jobs import training
from courtline.models import bets, boosting, edges, evaluation, linear
from courtline.models.baselines import (
    BASELINE_INPUTS,
    baseline_predictions,
    for_baselines,
)
from courtline.models.folds import (
    FOLD_SCHEMA,
    assign_fold_roles,
    create_fold_table,
    plan_folds,
)
from courtline.models.saving import load_model
from courtline.operators.features import FeatureSettings, build_training_table
from courtline.operators.market import spread_residuals
from courtline.schemas import LABEL, QUOTE_KEY
from courtline.sources.tables import read_table, read_tables
from courtline.storage.run_history import RunHistory
from courtline.storage.scratch import materialize, scratch_folder

_FEATURES = FeatureSettings().feature_names


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges and sizes of the expanding-window folds over the training games."""
    return create_fold_table(
        spark, plan_folds(_games(spark, data_dir, for_baselines()))
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign games to each fold's train or test set."""
    games = materialize(
        _games(spark, data_dir, for_baselines()).select("game_id", "game_date", LABEL)
    )
    return assign_fold_roles(games, plan_folds(games)).select(
        "fold", "game_id", "fold_role", "game_date", LABEL
    )


def baseline_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold and overall error metrics for the three naive baselines."""
    games = materialize(
        _games(spark, data_dir, for_baselines()).select(BASELINE_INPUTS)
    )
    folds = plan_folds(games)
    return evaluation.fold_summary(baseline_predictions(games, folds), folds)


def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fold's test games with a ridge model trained only on earlier games."""
    return _ridge_predictions(spark, data_dir).select(
        "fold", "game_id", "game_date", LABEL, "prediction"
    )


def boosted_predictions(
    spark: SparkSession, data_dir: str, max_trees: int | None = None
) -> DataFrame:
    """Predict the last fold's test games with each of the three boosted models."""
    games = materialize(_games(spark, data_dir))
    predictions = boosting.boosted_predictions(
        games, _FEATURES, plan_folds(games)[-1:], max_trees=max_trees
    )
    return predictions.rows.select("predictor", "game_id", LABEL, "prediction")


def walk_forward_eval(
    spark: SparkSession, data_dir: str, max_trees: int | None = None
) -> DataFrame:
    """Evaluate all baselines and models on the same folds and save the run with the market benchmark."""
    logs, odds = read_tables(spark, data_dir, "game_logs", "odds")
    history = RunHistory(spark, scratch_folder(spark, "run-history"))
    saved_run = training.evaluate_and_save(
        logs, odds, history, evaluation.EvaluationSettings(max_trees=max_trees)
    )
    return saved_run.select("predictor", *FOLD_SCHEMA.names, *evaluation.METRICS)


def save_eval_run(spark: SparkSession, data_dir: str, saves: int = 2) -> DataFrame:
    """Save the baseline results ``saves`` times to a new run history and return that history."""
    logs, odds = read_tables(spark, data_dir, "game_logs", "odds")
    results = training.evaluate(logs, odds, evaluation.EvaluationSettings(models=()))
    history = RunHistory(spark, scratch_folder(spark, "run-history"))
    for _ in range(saves):
        history.save(results)
    return history.read().drop(
        "n_trees", "created_at", "settings", "dates_monotonic_increasing", "comment"
    )


def train_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge model on all pre-holdout games, save it and return the saved weights."""
    model_dir = scratch_folder(spark, "margin-model")
    training.train_margin_model(read_table(spark, data_dir, "game_logs"), model_dir)
    model, _settings = load_model(spark, model_dir) or (None, None)
    return linear.model_terms(spark, model)


def train_boosted_models(
    spark: SparkSession, data_dir: str, max_trees: int | None = None
) -> DataFrame:
    """Fit the three boosted models on all pre-holdout games, save them and score every played game."""
    logs = read_table(spark, data_dir, "game_logs")
    model_dir = scratch_folder(spark, "boosted-models")
    training.train_boosted_models(logs, model_dir, max_trees=max_trees)
    scored_games = training.score_played_games(logs, model_dir)
    return scored_games.withColumn(
        "leaves", F.array_join(F.col("leaves").cast("array<string>"), ",")
    )


def lasso_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso model on standardised features and return its weights, flagging non-zero terms as selected."""
    terms = linear.model_terms(
        spark,
        linear.fit_standardised_lasso(materialize(_games(spark, data_dir)), _FEATURES),
    )
    return terms.select(
        "term", "weight", (F.col("weight") != 0).alias("selected"), "n_train"
    )


def holdout_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final error metrics for the baselines and the ridge model on the fixed holdout set."""
    return evaluation.holdout_metrics(read_table(spark, data_dir, "game_logs"))


def rolling_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge models with expanding and one-year rolling training windows on the same test games."""
    games = materialize(_games(spark, data_dir))
    return evaluation.compare_training_spans(games, _FEATURES, plan_folds(games))


def window_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare window sizes for the rolling features using walk-forward validation."""
    return evaluation.search_windows(read_table(spark, data_dir, "game_logs"))


def margin_sign_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether predictions improve when team form counts away wins as positive rather than negative margins."""
    return evaluation.compare_margin_signs(read_table(spark, data_dir, "game_logs"))


def model_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ridge model's errors with each bookmaker's on exactly the same games."""
    predictions = materialize(_ridge_predictions(spark, data_dir))
    logs, odds = edges.prune_to_predicted_games(
        predictions, *read_tables(spark, data_dir, "game_logs", "odds")
    )
    return edges.compare_model_to_market(predictions, spread_residuals(logs, odds))


def quote_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edge between the model's out-of-sample predicted margin and each pregame line."""
    predictions = materialize(_ridge_predictions(spark, data_dir))
    (odds,) = edges.prune_to_predicted_games(
        predictions, read_table(spark, data_dir, "odds")
    )
    scored_quotes = edges.compute_quote_edges(predictions, odds)
    return scored_quotes.select(
        *QUOTE_KEY, "point", LABEL, "prediction", "edge", "side"
    )


def edge_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cover rate of the model's favoured side per edge threshold and bookmaker."""
    return edges.compute_edge_hit_rates(quote_edges(spark, data_dir))


def classify_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cover probability of each quote with an edge and flag whether it beats break-even at its price."""
    odds, away_prices = read_tables(spark, data_dir, "odds", "away_prices")
    return bets.walk_forward_bets(
        materialize(_games(spark, data_dir)), _FEATURES, odds, away_prices
    )


def holdout_bet_returns(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = edges.EDGE_THRESHOLDS,
) -> DataFrame:
    """Backtest one-unit bets on the ridge model's edges over the fixed holdout set and report monthly returns."""
    logs, odds, away_prices = read_tables(
        spark, data_dir, "game_logs", "odds", "away_prices"
    )
    predictions = materialize(evaluation.predict_holdout(logs)[-1])
    odds, away_prices = edges.prune_to_predicted_games(predictions, odds, away_prices)
    return edges.compute_bet_returns(
        edges.compute_quote_edges(predictions, odds), away_prices, thresholds
    )


def score_upcoming_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then reload it to compute the edge on each current line for upcoming games."""
    staged_quotes, logs = read_tables(spark, data_dir, "odds_staging", "game_logs")
    model_dir = scratch_folder(spark, "margin-model")
    training.train_margin_model(logs, model_dir)
    return training.score_upcoming_games(
        staged_quotes, logs, model_dir, scratch_folder(spark, "signals")
    )


def _games(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    return build_training_table(read_table(spark, data_dir, "game_logs"), settings)


def _ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    games = materialize(_games(spark, data_dir))
    return linear.predict_ridge_by_fold(games, _FEATURES, plan_folds(games))
