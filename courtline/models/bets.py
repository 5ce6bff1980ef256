"""Second-stage classifier, trained on historical quotes, that decides whether to bet on a quote.

The margin model picks a side. A logistic regression then estimates the probability that this side covers,
from the edge size and market movement. A quote is flagged as a bet when that probability exceeds the one
implied by its price. Each fold's quotes are scored by a classifier trained only on games before that fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.concurrency import run_concurrently
from courtline.models.edges import cover_margin, compute_quote_edges, with_side_price
from courtline.models.folds import Fold, FoldSettings, plan_folds, plan_gapless_folds
from courtline.models.inputs import with_feature_vector
from courtline.models.linear import predict_ridge_by_fold
from courtline.operators.lines import LINE_KEY, SNAPSHOT_TIME_COLUMN
from courtline.operators.skew import with_group_aggregates
from courtline.schemas import LABEL, QUOTE_KEY
from courtline.storage.scratch import materialize

# All but the last two features are relative to the side that the margin model favours.
BET_FEATURES = [
    "edge_size",
    "points_received",
    "line_drift",
    "price_lean",
    "backs_home",
    "log_hours_to_tip",
]
# Implied probability of the standard price on either side of a spread: stake 110 to win 100.
_DEFAULT_IMPLIED_PROBABILITY = 110 / 210
_UNTRAINED_PROBABILITY = 0.5
_OUTPUT_COLUMNS = [*QUOTE_KEY, "fold", "point", "edge", "side"]


def walk_forward_bets(
    games: DataFrame,
    features: Sequence[str],
    odds: DataFrame,
    away_prices: DataFrame,
    settings: FoldSettings = FoldSettings(),
    gapless_history: bool = False,
) -> DataFrame:
    """Run :func:`classify_bets` on the quotes in the ridge model's walk-forward folds.

    The classifier must also be trained on out-of-sample edges, so it uses those from earlier folds. With
    ``gapless_history`` they come from inner folds that test every date from halfway through the first training
    period, which provides more training examples, including for the first fold.
    """

    def compute_priced_edges(folds: Sequence[Fold]) -> DataFrame:
        return with_side_price(
            compute_quote_edges(predict_ridge_by_fold(games, features, folds), odds),
            away_prices,
        )

    folds = plan_folds(games, settings)
    if not gapless_history:
        return classify_bets(compute_priced_edges(folds), None, folds)
    inner_folds = plan_gapless_folds(
        games, settings.test_days, (settings.min_train_days + 1) // 2
    )
    return classify_bets(
        compute_priced_edges(folds), compute_priced_edges(inner_folds), folds
    )


def build_bet_features(edges: DataFrame) -> DataFrame:
    """Build point-in-time correct bet features for quotes with ``edge`` and ``side_price`` columns.

    ``price_lean`` is zero for a missing price. ``covered`` is null for a push. A game's quotes share one outcome,
    so ``weight`` makes them count as a single training example.
    """
    edges = materialize(
        edges.select(
            *_OUTPUT_COLUMNS, "game_date", "commence_time", "side_price", LABEL
        )
    )
    with_counts = with_group_aggregates(
        edges, ["game_id"], {"quotes_of_game": F.count("*")}
    )
    with_opening = with_group_aggregates(
        with_counts,
        LINE_KEY,
        {"opening_point": F.min_by("point", SNAPSHOT_TIME_COLUMN)},
    )
    backs_home = F.col("side") == "home"
    sign = F.when(backs_home, 1).otherwise(-1)
    implied_probability = 1 / F.col("side_price")
    derived_columns = {
        "edge_size": F.abs("edge"),
        "points_received": sign * F.col("point"),
        "line_drift": sign * (F.col("point") - F.col("opening_point")),
        "price_lean": F.coalesce(
            implied_probability - _DEFAULT_IMPLIED_PROBABILITY, F.lit(0.0)
        ),
        "backs_home": backs_home.cast("double"),
        "log_hours_to_tip": F.log1p(
            (F.unix_seconds("commence_time") - F.unix_seconds(SNAPSHOT_TIME_COLUMN))
            / 3600
        ),
        "covered": F.when(cover_margin() != 0, cover_margin() > 0),
        "weight": 1 / F.col("quotes_of_game"),
    }
    return materialize(with_opening.withColumns(derived_columns))


def classify_bets(
    edges: DataFrame,
    history: DataFrame | None,
    folds: Sequence[Fold],
    min_expected_return: float = 0.0,
    reg_param: float = 0.1,
) -> DataFrame:
    """Score each quote in ``edges`` with ``cover_chance``, ``expected_return`` per unit staked and a ``bet`` flag.

    Each fold's classifier is trained on the games in ``history`` (``edges`` by default) that precede the fold.
    Unless those include both wins and losses, ``trained`` is false and every quote gets a probability of 0.5.
    A quote without a stored price has a null expected return and is never flagged as a bet.
    """
    quotes = build_bet_features(edges)
    historical_quotes = quotes if history is None else build_bet_features(history)
    settled_quotes = with_feature_vector(
        historical_quotes.dropna(subset=["covered"]), BET_FEATURES, "covered"
    )
    examples = settled_quotes.withColumn("label", F.col("covered").cast("double"))
    first_dates = [
        day for _, day in examples.groupBy("label").agg(F.min("game_date")).collect()
    ]
    trainable_folds = [
        fold
        for fold in folds
        if len(first_dates) == 2 and max(first_dates) < fold.test_start
    ]

    def fit_fold_log_odds(fold: Fold) -> Column:
        model = LogisticRegression(weightCol="weight", regParam=reg_param).fit(
            examples.filter(fold.trains_on)
        )
        terms = (
            coef * F.col(name)
            for name, coef in zip(BET_FEATURES, model.coefficients.toArray().tolist())
        )
        return F.when(F.col("fold") == fold.fold, sum(terms, F.lit(model.intercept)))

    log_odds = F.coalesce(
        *run_concurrently(edges.sparkSession, fit_fold_log_odds, trainable_folds),
        F.lit(None).cast("double"),
    )
    cover_probability = F.coalesce(
        1 / (1 + F.exp(-log_odds)), F.lit(_UNTRAINED_PROBABILITY)
    )
    expected_return = F.col("cover_chance") * F.col("side_price") - 1
    return quotes.withColumn("cover_chance", cover_probability).select(
        *_OUTPUT_COLUMNS,
        "covered",
        "side_price",
        log_odds.isNotNull().alias("trained"),
        "cover_chance",
        expected_return.alias("expected_return"),
        F.coalesce(expected_return > min_expected_return, F.lit(False)).alias("bet"),
    )
