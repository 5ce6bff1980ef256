"""Flatten daily historical snapshots into one odds table per season and phase."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.naming import snapshot_file_day
from courtline.operators.relational import evaluate_once
from courtline.operators.snapshots import (
    decode_historical,
    explode_games,
    explode_outcomes,
)
from courtline.schemas import FLAT_ODDS_COLUMNS
from courtline.sources.feed_files import SEASON_PARTITIONS, read_snapshots
from courtline.storage.exports import publish_csv
from courtline.storage.reports import Reports
from courtline.storage.scratch import materialize


@dataclass(frozen=True)
class SeasonPhase:
    """The inclusive fetch date range of a regular season or its playoffs. The end year identifies the season."""

    first_day: date
    last_day: date
    playoffs: bool = False


# The regular seasons and playoffs for which historical odds were collected.
PHASES = (
    SeasonPhase(date(2021, 10, 23), date(2022, 4, 10)),
    SeasonPhase(date(2022, 10, 18), date(2023, 4, 9)),
    SeasonPhase(date(2023, 10, 24), date(2024, 4, 9)),
    SeasonPhase(date(2024, 10, 22), date(2025, 4, 13)),
    SeasonPhase(date(2025, 10, 21), date(2026, 1, 6)),
    SeasonPhase(date(2021, 5, 18), date(2021, 7, 20), playoffs=True),
    SeasonPhase(date(2022, 4, 12), date(2022, 6, 16), playoffs=True),
    SeasonPhase(date(2023, 4, 11), date(2023, 6, 12), playoffs=True),
    SeasonPhase(date(2024, 4, 16), date(2024, 6, 17), playoffs=True),
    SeasonPhase(date(2025, 4, 15), date(2025, 6, 22), playoffs=True),
)


def build_season_odds(
    snapshots: DataFrame, output_path: str, phases: Sequence[SeasonPhase] = PHASES
) -> DataFrame:
    """Write the flattened two-sided odds for all ``phases`` as ``odds*.csv`` files in one pass, and return them.

    A rerun overwrites only the partitions for the phases it covers. Files with no games are listed in
    the ``unusable_days`` report.
    """
    if not phases:
        raise ValueError("name at least one phase to build")
    fetch_date = F.col("fetch_date")
    phase_exprs = [
        F.when(
            fetch_date.between(phase.first_day, phase.last_day),
            F.struct(
                F.lit(phase.last_day.year).alias("season"),
                F.lit(phase.playoffs).alias("playoffs"),
            ),
        )
        for phase in phases
    ]
    with_phase = evaluate_once(
        snapshots, fetch_date=snapshot_file_day("file_name")
    ).withColumn("phase", F.coalesce(*phase_exprs))
    decoded = materialize(
        decode_historical(with_phase.filter(F.col("phase").isNotNull()))
    )

    is_usable = F.col("status") == "ok"
    unusable = decoded.filter(~is_usable).select("file_name", "fetch_date", "status")
    Reports(snapshots.sparkSession, output_path).write("unusable_days", unusable)

    outcomes = explode_outcomes(explode_games(decoded.filter(is_usable)))
    flat_odds = outcomes.select(
        "phase.*", "fetch_date", "file_name", *FLAT_ODDS_COLUMNS
    )
    publish_csv(flat_odds, output_path, SEASON_PARTITIONS, prefix="odds")
    return flat_odds


def build_season_odds_from_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    phases: Sequence[SeasonPhase] = PHASES,
) -> DataFrame:
    """Run :func:`build_season_odds` on a folder of historical snapshot CSVs, skipping files outside the date range."""
    boundary_dates = [
        day for phase in phases for day in (phase.first_day, phase.last_day)
    ]
    snapshots = read_snapshots(
        spark,
        input_path,
        min(boundary_dates, default=None),
        max(boundary_dates, default=None),
    )
    return build_season_odds(snapshots.historical, output_path, phases)
