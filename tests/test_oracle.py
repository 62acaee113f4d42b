"""Each job against its plain-SQL statement, on the smallest test folder."""

import pytest

from nearmiss.operators.neighbors import nearest_pairs_with_ties
from nearmiss.plans import queries as Q
from nearmiss.plans import expected_sql as R
from nearmiss.plans.tables import Sources
from tests.compare import assert_same_rows, duckdb_frame


def test_flagship_matches_sql_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same_rows(Q.nearest_accident_features(spark, odd), duckdb_frame(odd, R.NEAREST_ACCIDENT_FEATURES))


def test_searched_ties_match_sql(spark, tiny):
    tables = Sources(spark, tiny)
    for index in (None, tables.accident_index):
        found = nearest_pairs_with_ties(tables.trips(), tables.accidents(), index=index, pair_budget=0)
        assert_same_rows(found, duckdb_frame(tiny, R.NEAREST_TOPK_TIES))
