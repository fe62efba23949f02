"""Every plan with reference SQL must return exactly the same result as that query."""

import pytest

from kerbflow.plans.index import all_plans, get_reference_sql
from tests.compare import assert_matches_sql, run_query

PLANS_WITH_SQL = {
    name: plan for name, plan in all_plans().items() if get_reference_sql(plan)
}


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    reference_sql = get_reference_sql(PLANS_WITH_SQL[name])
    assert run_query(awkward_dir, reference_sql).num_rows > 0
    assert_matches_sql(
        PLANS_WITH_SQL[name](spark, awkward_dir), awkward_dir, reference_sql
    )


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        PLANS_WITH_SQL[name](spark, sample_dir),
        sample_dir,
        get_reference_sql(PLANS_WITH_SQL[name]),
    )
