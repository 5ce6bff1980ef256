"""Parse and aggregate injury reports, which arrive as one table fragment per page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import index_of, let
from courtline.functions.text import empty_to_null, trimmed
from courtline.functions.times import calendar_date
from courtline.operators.relational import evaluate_once, first_per_key, join_aggregate
from courtline.operators.timeline import CumulativeSum, with_window_measures


def consolidate_reports(fragments: DataFrame) -> DataFrame:
    """Concatenate each report's fragments in page order, aligned by header, and return one row per cell.

    Columns that are empty throughout a report are dropped. Row numbers are offset by the cumulative size
    of the preceding fragments, so a report's rows never have to be shuffled to a single task.
    """
    tables = _parse_table_fragments(fragments)
    non_empty_columns = F.filter(
        "header",
        lambda name: F.exists("cells", lambda row: _cell(row, name).isNotNull()),
    )
    report_columns = tables.select(
        "report_id", F.explode(non_empty_columns).alias("column_name")
    ).distinct()

    with_offsets = with_window_measures(
        tables,
        ["report_id"],
        ["page_no", "fragment_id"],
        {"rows_before": CumulativeSum("size(cells)")},
    )
    values = F.transform("cells", lambda row: _cell(row, F.col("column_name")))
    cells = join_aggregate(with_offsets, report_columns, ["report_id"], "inner").select(
        "report_id",
        "rows_before",
        "column_name",
        F.posexplode(values).alias("place", "cell_text"),
    )
    row_no = (F.col("rows_before") + F.col("place") + 1).cast("int")
    return cells.select("report_id", row_no.alias("row_no"), "column_name", "cell_text")


def extract_listed_players(fragments: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the report rows that have a known team, a valid game date and a player name."""

    def get_cell_text(column_name: str) -> Column:
        return let(trimmed(_cell(F.col("row"), column_name)), empty_to_null)

    rows = _parse_table_fragments(fragments).select(
        "report_id", "report_time", "header", F.explode("cells").alias("row")
    )
    parsed = evaluate_once(
        rows,
        game_date=let(get_cell_text("Game Date"), calendar_date),
        full_name=get_cell_text("Team"),
        player_name=get_cell_text("Player Name"),
        status=get_cell_text("Current Status"),
    ).drop("header", "row")
    return parsed.dropna(subset=["game_date", "player_name"]).join(
        teams.select("full_name", "team"), "full_name"
    )


def count_injuries(
    fragments: DataFrame, teams: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count the players listed and ruled out in the latest report for each team game that has one."""
    team_date_key = ["team", "game_date"]
    players = (
        extract_listed_players(fragments, teams)
        .groupBy(*team_date_key, "report_id", "player_name")
        .agg(
            F.max("report_time").alias("report_time"),
            F.bool_or(F.lower("status") == "out").alias("is_out"),
        )
    )
    reports = players.groupBy(*team_date_key, "report_id").agg(
        F.max("report_time").alias("report_time"),
        F.count("*").alias("n_listed"),
        F.count_if("is_out").alias("n_out"),
    )
    latest_reports = first_per_key(
        reports, team_date_key, [F.desc("report_time"), F.desc("report_id")]
    )
    return join_aggregate(logs, latest_reports, team_date_key, "inner").select(
        "game_id", "team", "report_id", "n_listed", "n_out"
    )


def _parse_table_fragments(fragments: DataFrame) -> DataFrame:
    """Return the fragments that have a header and rows, with the trimmed column names in ``header``."""
    non_empty = fragments.filter(
        (F.array_size("header_names") > 0) & (F.array_size("cells") > 0)
    )
    return non_empty.withColumn("header", F.transform("header_names", trimmed)).drop(
        "header_names"
    )


def _cell(row: Column, column_name: Column | str) -> Column:
    return F.get(row, index_of("header", column_name))
