"""Helpers for running named queries in tests that compare their results."""

from __future__ import annotations

from concurrent.futures import Future
from dataclasses import dataclass

import pyarrow as pa
import pytest


@dataclass(frozen=True)
class QueryRun:
    """A single execution of a query against a directory of tables."""

    name: str
    data_dir: str
    pending: Future

    @property
    def result(self) -> pa.Table:
        return self.pending.result()


def runs(*queries, on=("league", "messy")):
    """Parametrize the ``run`` fixture with every combination of query and dataset named in ``on``."""
    cases = [
        pytest.param((query, dataset), id=f"{query.__name__}-{dataset}")
        for query in queries
        for dataset in on
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)
