"""Generate betting signals from a stream of staged quotes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtline.jobs.training import predict_upcoming_games
from courtline.models.edges import with_edge
from courtline.operators.quotes import filter_pregame_quotes
from courtline.operators.relational import first_per_key, join_aggregate
from courtline.operators.snapshots import LISTING_ORDER
from courtline.schemas import DOUBLE, QUOTE_KEY, STRING, TIMESTAMP, make_struct
from courtline.storage.scratch import materialize
from courtline.storage.table import TableSpec, Table
from courtline.storage.warehouse import BY_SEASON
from courtline.streaming.runner import start

SIGNAL_THRESHOLD = 3.0
SIGNAL = make_struct(
    game_id=STRING,
    bookmaker_key=STRING,
    snapshot_time_pacific=TIMESTAMP,
    point=DOUBLE,
    prediction=DOUBLE,
    edge=DOUBLE,
    signal=STRING,
)


def signal_table(spark: SparkSession, folder: str) -> Table:
    """Return the signals table in ``folder``, which has one row per scored quote."""
    return Table(spark, folder, TableSpec(SIGNAL, QUOTE_KEY, BY_SEASON))


def generate_signals(
    staged_quotes: DataFrame,
    read_logs: Callable[[], DataFrame],
    model_folder: str,
    signals: Table,
    checkpoint: str,
    threshold: float = SIGNAL_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Score the pregame quotes of unplayed games in a stream of staged quotes, and store each one once.

    ``signal`` is ``home`` or ``away`` when the edge reaches ``threshold`` for that side, otherwise ``none``.
    Quotes are deduplicated by key, keeping the first in listing order. Every batch reloads the model and the game
    logs, so a long-running stream picks up changes to both. Inserting by key makes batch replays idempotent.
    """
    if threshold <= 0:
        raise ValueError(f"the threshold must be positive, got {threshold}")
    edge = F.col("edge")
    signal = (
        F.when(edge >= threshold, "home")
        .when(edge <= -threshold, "away")
        .otherwise("none")
    )

    def score_batch(batch: DataFrame, _batch_id: int) -> None:
        quotes = materialize(first_per_key(batch, QUOTE_KEY, LISTING_ORDER))
        predictions = predict_upcoming_games(quotes, read_logs(), model_folder)
        scored = with_edge(join_aggregate(quotes, predictions, ["game_id"], "inner"))
        signals.insert_if_absent(scored.withColumn("signal", signal))

    valid_quotes = (
        filter_pregame_quotes(staged_quotes)
        .dropna(subset=QUOTE_KEY)
        .select(*LISTING_ORDER, *QUOTE_KEY, "point")
    )
    return start(
        valid_quotes.writeStream.foreachBatch(score_batch), checkpoint, interval
    )
