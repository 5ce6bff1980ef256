"""Quarantine raw records rejected during cleaning, so that they can be fixed and reprocessed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.rejects import (
    AWAY_SIDE,
    audit_live,
    audit_log_lines,
    audit_season_odds,
    audit_team_pages,
    decode_for_audit,
    is_discarded,
    parse_for_audit,
)
from courtline.operators.relational import union_by_name
from courtline.storage.reports import Reports
from courtline.storage.scratch import materialize
from courtline.storage.warehouse import Warehouse

QUARANTINE_REPORT = "discarded_records"
COUNTS_REPORT = "record_counts"


def quarantine(
    warehouse: Warehouse, job_name: str, *audits: DataFrame, run_no: int | None = None
) -> int:
    """Report the records discarded by a job run, quarantine the new ones and return the total discarded count."""
    run_no = run_no or warehouse.quarantine.next_run(job_name)
    if n_discarded := _write_quarantine_report(warehouse.reports, *audits):
        warehouse.quarantine.add(
            warehouse.reports.read(QUARANTINE_REPORT), job_name, run_no
        )
    return n_discarded


def _write_quarantine_report(reports: Reports, *audits: DataFrame) -> int:
    return reports.write(
        QUARANTINE_REPORT, union_by_name(audits).filter(is_discarded()).distinct()
    )


def quarantine_sources(
    snapshots: DataFrame,
    season_odds: DataFrame,
    log_lines: DataFrame,
    pages: DataFrame,
    teams: DataFrame,
    reports: Reports,
) -> DataFrame:
    """Audit all four raw sources without loading them, and return the saved quarantine report.

    The ``record_counts`` report breaks down the rows read from each source, including redeliveries, into kept rows,
    discarded rows and the away sides of quotes.
    """
    audits = [
        audit_live(decode_for_audit(snapshots), teams),
        audit_season_odds(season_odds, teams),
        audit_log_lines(log_lines),
        audit_team_pages(parse_for_audit(pages)),
    ]
    audited = materialize(union_by_name(audits))
    _write_quarantine_report(reports, audited)
    counts = audited.groupBy("source").agg(
        F.count("*").alias("n_read"),
        F.count_if(F.isnull("reason")).alias("n_kept"),
        F.count_if(is_discarded()).alias("n_discarded"),
        F.count_if(F.col("reason") == AWAY_SIDE).alias("n_away_sides"),
    )
    reports.write(COUNTS_REPORT, counts, logging.INFO)
    return reports.read(QUARANTINE_REPORT)
