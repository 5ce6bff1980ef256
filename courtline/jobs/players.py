"""Export player statistics as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.players import box_scores, extract_player_records
from courtline.sources.responses import TEAM_ENDPOINT, parse_player_responses
from courtline.storage.exports import publish_json
from courtline.storage.reports import Reports
from courtline.storage.scratch import materialize

# The seasons that the statistics service covers.
FIRST_SEASON, LAST_SEASON = 1993, 2025


def consolidate_player_stats(
    responses: DataFrame,
    output_path: str,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
    team: str | None = None,
) -> DataFrame:
    """Combine the records from season and team responses, write them partitioned by endpoint and return them.

    The inclusive season range filters only season responses; a team response spans all seasons.
    ``team`` keeps only that team's records. Unparseable responses are reported in ``unreadable_responses``.
    """
    response_filter = (F.col("endpoint") == TEAM_ENDPOINT) | F.col("season").between(
        first_season, last_season
    )
    parsed = materialize(parse_player_responses(responses.filter(response_filter)))
    unreadable = parsed.filter(F.isnull("records")).select(
        "response_id", "endpoint", "season", "team", "status"
    )
    Reports(responses.sparkSession, output_path).write(
        "unreadable_responses", unreadable
    )

    records = extract_player_records(parsed)
    if team is not None:
        records = records.filter(F.col("team") == team)
    publish_json(records, output_path, ["endpoint"])
    return records


def export_box_scores(
    pages: DataFrame, player_ids: DataFrame, output_path: str
) -> DataFrame:
    """Extract per-game box scores from saved player pages, write them as JSON and return them."""
    scores = materialize(box_scores(pages, player_ids))
    publish_json(scores, output_path)
    return scores
