"""Compare every query that has a SQL equivalent with its reference result in DuckDB."""

import importlib

from courtline.plans.catalog import named_queries
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.runs import runs

QUERIES = named_queries()


def get_reference_sql(query_name):
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


@runs(
    *(query for name, query in QUERIES.items() if get_reference_sql(name)),
    on=["league", "messy", "colliding"],
)
def test_query_matches_reference_sql(run):
    assert_rows_equal(run.result, run_sql(run.data_dir, get_reference_sql(run.name)))
