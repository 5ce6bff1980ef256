"""Linear margin models.

Validation fits ridge regression many times, on overlapping date ranges and feature subsets.
:class:`RidgeTrainer` scans the games once and stores their moments for each period between cutoff
dates, which reduces each fit to a small linear solve.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from courtline.models.folds import Fold, select_test_games
from courtline.models.inputs import (
    PREDICTION_COLUMNS,
    check_features,
    to_double_array,
    with_feature_vector,
)
from courtline.models.moments import compute_moments_by_period
from courtline.operators.relational import create_small_dataframe
from courtline.schemas import DOUBLE, INT, LABEL, LONG, STRING, make_struct

RIDGE = "model_ridge"
RIDGE_PENALTY = 5.0
LASSO_PENALTY = 0.1

_TERM_SCHEMA = make_struct(term=STRING, weight=DOUBLE, n_train=LONG)
_FOLD_MODEL_SCHEMA = make_struct(
    predictor=STRING, fold=INT, weights=ArrayType(DOUBLE), intercept=DOUBLE
)
# A standard deviation this small relative to the mean is floating-point noise, so the feature counts as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: feature weights, intercept and training set size."""

    weights: Mapping[str, float]
    intercept: float
    n_train: int

    def predict(self, games: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null if any feature is null."""
        features = list(self.weights)
        check_features(games, features)
        weights = to_double_array([f"{weight!r}D" for weight in self.weights.values()])
        return games.withColumn(
            "prediction",
            _weighted_sum(to_double_array(features), weights, F.lit(self.intercept)),
        )


class RidgeTrainer:
    """Fits ridge models on consecutive periods of a materialized games table, split at ``cutoffs``."""

    def __init__(
        self, games: DataFrame, features: Sequence[str], cutoffs: Iterable[date] = ()
    ) -> None:
        check_features(games, features)
        self.features = list(features)
        self._cuts = sorted(set(cutoffs))
        period = sum(
            ((F.col("game_date") >= cutoff).cast("int") for cutoff in self._cuts),
            F.lit(0),
        )
        self._moments = compute_moments_by_period(
            games, period, to_double_array([*features, LABEL])
        )

    def fit(
        self,
        *,
        since: date | None = None,
        before: date | None = None,
        features: Sequence[str] | None = None,
        penalty: float = RIDGE_PENALTY,
    ) -> LinearModel | None:
        """Fit a ridge model, or return ``None`` if the date range has no games.

        Minimises the sum of squared errors plus ``penalty`` times the sum of squared weights. Features are
        not scaled and the intercept is not penalised. ``since`` and ``before`` must be cutoff dates.
        """
        first_period = 0 if since is None else self._cuts.index(since) + 1
        last_period = len(self._cuts) if before is None else self._cuts.index(before)
        partials = [
            self._moments[period]
            for period in range(first_period, last_period + 1)
            if period in self._moments
        ]
        if not partials:
            return None
        moments = reduce(operator.add, partials)

        feature_names = list(features or self.features)
        stddev = np.sqrt(np.diag(moments.scatter) / moments.count)
        has_variance = stddev > _CONSTANT_FEATURE_TOLERANCE * np.abs(moments.mean)
        active_indices = [
            i for i in map(self.features.index, feature_names) if has_variance[i]
        ]
        penalised_scatter = moments.scatter[
            np.ix_(active_indices, active_indices)
        ] + penalty * np.eye(len(active_indices))
        coefs = np.linalg.solve(penalised_scatter, moments.scatter[active_indices, -1])
        weights = dict.fromkeys(feature_names, 0.0) | {
            self.features[i]: float(w) for i, w in zip(active_indices, coefs)
        }
        return LinearModel(
            weights,
            float(moments.mean[-1] - moments.mean[active_indices] @ coefs),
            moments.count,
        )


def predict_by_fold(
    games: DataFrame,
    folds: Sequence[Fold],
    models: Mapping[tuple[str, int], LinearModel],
) -> DataFrame:
    """Score each fold's test games in a single pass, using ``models`` keyed by ``(predictor, fold number)``."""
    features = list(
        dict.fromkeys(name for model in models.values() for name in model.weights)
    )
    rows = (
        {
            "predictor": predictor,
            "fold": fold,
            "weights": [model.weights.get(name, 0.0) for name in features],
            "intercept": model.intercept,
        }
        for (predictor, fold), model in models.items()
    )
    # Safe to broadcast: one row per model, regardless of data volume.
    model_params = F.broadcast(
        create_small_dataframe(games.sparkSession, rows, _FOLD_MODEL_SCHEMA)
    )
    model_inputs = games.select(
        "game_id", "game_date", "team", LABEL, to_double_array(features).alias("values")
    )
    test_games = select_test_games(model_inputs, folds).join(model_params, "fold")
    prediction = _weighted_sum(F.col("values"), F.col("weights"), F.col("intercept"))
    return test_games.withColumn("prediction", prediction).select(PREDICTION_COLUMNS)


def predict_ridge_by_fold(
    games: DataFrame,
    features: Sequence[str],
    folds: Sequence[Fold],
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Fit a ridge model on each fold's training games and score that fold's test games."""
    trainer = RidgeTrainer(games, features, [fold.test_start for fold in folds])
    models = {
        (RIDGE, fold.fold): trainer.fit(before=fold.test_start, penalty=penalty)
        for fold in folds
    }
    return predict_by_fold(games, folds, models)


def fit_standardised_lasso(
    games: DataFrame, features: Sequence[str], penalty: float = LASSO_PENALTY
) -> LinearModel | None:
    """Fit a lasso model on standardised features so weights are comparable. Return ``None`` for empty input.

    Minimises half the mean squared error plus ``penalty`` times the L1 norm of the weights. MLlib's normal
    solver iterates on aggregated cross products instead of rescanning the games.
    """
    vectors = with_feature_vector(games, features).select("features", LABEL)
    count, mean_label = games.agg(F.count("*"), F.avg(LABEL)).first()
    if not count:
        return None
    sample_variance = (
        vectors.agg(Summarizer.variance(F.col("features"))).first()[0].toArray()
    )
    lasso = LinearRegression(
        labelCol=LABEL,
        regParam=penalty,
        elasticNetParam=1.0,
        solver="normal",
        maxIter=5000,
        tol=1e-10,
    )
    weights = lasso.fit(vectors).coefficients.toArray() * np.sqrt(
        sample_variance * (count - 1) / count
    )
    return LinearModel(dict(zip(features, weights.tolist())), mean_label, count)


def model_terms(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return one row per feature plus the ``intercept``, or an empty DataFrame if ``model`` is ``None``."""
    terms = {**model.weights, "intercept": model.intercept} if model else {}
    rows = (
        {"term": term, "weight": weight, "n_train": model.n_train}
        for term, weight in terms.items()
    )
    return create_small_dataframe(spark, rows, _TERM_SCHEMA)


def _weighted_sum(values: Column, weights: Column, intercept: Column) -> Column:
    products = F.zip_with(values, weights, lambda value, weight: value * weight)
    return F.aggregate(products, intercept, lambda acc, product: acc + product)
