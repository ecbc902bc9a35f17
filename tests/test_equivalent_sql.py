"""Test that every job with equivalent SQL matches DuckDB's result on the same tables."""

from functools import partial

import pytest

from claimsift.equivalent_sql import has_equivalent_sql
from claimsift.jobs import JOBS
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.made_up import Tables, add_edge_case_rows

EXACT_JOBS = [name for name in JOBS if has_equivalent_sql(name)]

DAILY_JOBS = ["gate_daily_deliveries", "claim_arrival_lag", "audit_stage_loads"]


def check_job(spark, data_dir, name):
    """Assert the job matches its SQL with no cross join, nested loop or row-wise Python UDF."""
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, name)
    plan = get_physical_plan(result_df)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_operator not in plan


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return add_edge_case_rows(Tables(spark, tmp_path_factory.mktemp("awkward"))).dir


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, side_by_side, name):
    side_by_side(partial(check_job, spark, sample_dir), name)


@pytest.mark.parametrize("name", DAILY_JOBS)
def test_daily_jobs_use_utc_regardless_of_session_time_zone(spark, awkward_dir, name):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        check_job(spark, awkward_dir, name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
