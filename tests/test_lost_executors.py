"""Test that results stay correct when shuffle output is lost mid-run, as happens on executor loss."""

import pytest

from tests.compare import assert_matches_sql
from tests.test_queries_against_sql import QUERIES


@pytest.mark.parametrize("name", ["profit_decile_expense_mix", "fuel_overpayment"])
def test_row_numbering_ranking_and_salting_tolerate_shuffle_loss(
    spark, odd_dir, without_broadcasts, losing_shuffle_output, name
):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)
