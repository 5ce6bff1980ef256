"""Tests that every query handles empty tables, since a new deployment starts without data."""

from courtline.plans.catalog import named_queries
from tests.support.runs import runs

QUERIES_REQUIRING_HOME_ROWS = {
    "bookmaker_accuracy",
    "home_games",
    "game_form_table",
    "game_features_lenient",
}
SUMMARY_ROW_COUNTS = {
    "flatten_row_counts": 2,
    "profile_columns": 19,
    "approx_profile_odds": 13,
    "check_date_order": 1,
}


@runs(*named_queries().values(), on=["empty"])
def test_query_on_empty_tables(run):
    if run.name in QUERIES_REQUIRING_HOME_ROWS:
        assert "no home rows" in str(run.pending.exception())
    else:
        assert run.result.num_rows == SUMMARY_ROW_COUNTS.get(run.name, 0)
