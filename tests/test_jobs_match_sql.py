"""Tests that each job with a DuckDB reference query returns the same result as that query."""

import importlib

import pytest

from bankstrata.plans.catalog import JOBS
from tests.compare import assert_matches_sql

# Estimates, samples and models have no single correct result, so they are tested separately.
JOBS_WITHOUT_SQL = {
    "approx_active_accounts",
    "approx_amount_quantiles",
    "approx_column_cardinality",
    "approx_heavy_accounts",
    "credit_problem_scoring",
    "customer_master_records",
    "customer_near_duplicates",
    "customer_segments",
    "dormancy_risk_scores",
    "kpi_account_mix_all_types",
    "learned_income_fill",
    "learned_loan_term_fill",
    "transaction_anomaly_scores",
    "transaction_audit_sample",
}


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
)
def test_job_matches_reference_sql(spark, any_archive, name):
    job = JOBS[name]
    reference_sql = getattr(
        importlib.import_module(f"{job.__module__}_sql"), name.upper()
    )
    assert_matches_sql(job(spark, any_archive), any_archive, reference_sql)
