"""DuckDB reference SQL for the fold and baseline queries, excluding those that fit a model."""

from courtline.plans.features_sql import GAME_FEATURES_STRICT
from courtline.plans.market_sql import MARKET_BENCHMARK
from courtline.plans.shared_sql import expand_template, error_metrics

_FOLD_ROLES = f"""
WITH games AS MATERIALIZED (
  SELECT *, dense_rank() OVER (ORDER BY game_date) - 1 AS date_no
  FROM ({GAME_FEATURES_STRICT}) WHERE stat_name = 'home_margin'),
folds AS (
  SELECT CAST(fold AS INT) AS fold, 240 + (fold - 1) * (n_dates - 270) // 5 AS first_test
  FROM (SELECT unnest(range(1, 7)) AS fold, count(DISTINCT game_date) AS n_dates FROM games) WHERE n_dates >= 271)
SELECT fold, game_id, if(date_no < first_test, 'train', 'test') AS fold_role, game_date, home_margin, diff_roll10
FROM games JOIN folds ON date_no < first_test + 30
"""
_DATE_RANGE_TEMPLATE = "min(game_date) FILTER (fold_role = '@') AS @_start, max(game_date) FILTER (fold_role = '@') AS @_end"
_FOLD_AGGREGATES = f"""{expand_template(_DATE_RANGE_TEMPLATE, ["train", "test"])}, {expand_template("count(*) FILTER (fold_role = '@') AS n_@", ["train", "test"])}"""

ASSIGN_FOLDS = f"SELECT * EXCLUDE (diff_roll10) FROM ({_FOLD_ROLES})"

WALK_FORWARD_FOLDS = (
    f"SELECT fold, {_FOLD_AGGREGATES} FROM ({_FOLD_ROLES}) GROUP BY fold"
)

BASELINE_EVAL = f"""
WITH with_mean AS (
  SELECT *, avg(home_margin) FILTER (fold_role = 'train') OVER (PARTITION BY fold) AS training_mean FROM ({_FOLD_ROLES})),
guessed AS (
  SELECT *, unnest(['baseline_zero', 'baseline_mean', 'baseline_diff_margin_roll10']) AS predictor,
         unnest([0, training_mean, diff_roll10]) AS prediction
  FROM with_mean),
scored AS MATERIALIZED (
  SELECT predictor, CAST(fold AS VARCHAR) AS fold, {_FOLD_AGGREGATES},
         {error_metrics("if(fold_role = 'test', prediction - home_margin, NULL)")}
  FROM guessed GROUP BY predictor, fold)
SELECT * FROM scored
UNION ALL
SELECT predictor, 'overall', min(train_start), max(train_end), min(test_start), max(test_end),
       CAST(sum(n_train) AS BIGINT), CAST(sum(n_test) AS BIGINT), avg(mae), avg(rmse), avg(bias)
FROM scored GROUP BY predictor
"""

SAVE_EVAL_RUN = f"""
SELECT unnest([1, 2]) AS run_id, results.*,
       6 AS n_splits, 30 AS test_days, 240 AS min_train_days, DATE '2025-04-14' AS holdout_start,
       {expand_template("market.@ AS market_@", ["n", "bias", "mae", "rmse"])}
FROM ({BASELINE_EVAL}) results LEFT JOIN ({MARKET_BENCHMARK}) market ON true
"""
