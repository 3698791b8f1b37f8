"""Registry of jobs that require only a SparkSession and the bronze archive directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.dates import to_naive_utc
from bankstrata.plans.bronze import file_audits
from bankstrata.plans.gold import (
    account_reports,
    branch_reports,
    customer_reports,
    kpis,
    loan_reports,
    transaction_reports,
)
from bankstrata.plans.models import anomalies, dormancy, predictions, segments
from bankstrata.plans.outputs import overwrite_table
from bankstrata.plans.quality import audits, estimates, monitoring, repairs
from bankstrata.plans.silver import awaiting, handover, merges, reloads

_JOBS = (
    reloads.branches_keyed_reload,
    reloads.branches_keyed_strict_clean,
    reloads.branches_strict_clean,
    reloads.customers_strict_clean,
    reloads.loans_strict_clean,
    reloads.transactions_strict_clean,
    reloads.transactions_reject_list,
    kpis.kpi_account_mix,
    kpis.kpi_account_mix_all_types,
    kpis.kpi_accounts_per_branch,
    kpis.kpi_accounts_per_customer,
    kpis.kpi_customer_average_transaction,
    kpis.kpi_customer_transactions,
    kpis.kpi_debt_to_income,
    handover.kpi_report_from_csv,
    handover.silver_csv_export,
    merges.accounts_upsert,
    merges.customers_history_merge,
    merges.gold_totals_incremental_refresh,
    merges.reuploaded_file_replace,
    merges.transactions_insert_new_merge,
    awaiting.transactions_await_account,
    audits.batch_fill_statistics,
    audits.duplicate_key_audit,
    audits.email_address_extract,
    audits.format_validation_report,
    audits.label_top_values,
    audits.late_arrival_report,
    audits.load_reconciliation,
    audits.null_profile,
    audits.orphan_reference_audit,
    audits.transaction_audit_sample,
    audits.transactions_preview,
    file_audits.copied_file_audit,
    file_audits.csv_type_inference,
    file_audits.header_drift_check,
    file_audits.malformed_line_quarantine,
    file_audits.unreadable_value_report,
    monitoring.cleaning_impact_report,
    monitoring.delivery_volume_monitor,
    monitoring.kpi_inflation_report,
    monitoring.label_drift_report,
    repairs.recoverable_dates,
    repairs.repairable_keys,
    repairs.transaction_corrections,
    estimates.approx_active_accounts,
    estimates.approx_amount_quantiles,
    estimates.approx_column_cardinality,
    estimates.approx_heavy_accounts,
    account_reports.account_change_feed,
    account_reports.account_daily_statement,
    account_reports.account_opening_cohorts,
    account_reports.dormant_accounts,
    branch_reports.branch_month_end_balances,
    branch_reports.branch_monthly_flows,
    branch_reports.deposit_guarantee_by_branch,
    branch_reports.kyc_age_by_branch,
    branch_reports.top_customers_per_branch,
    customer_reports.customer_contact_groups,
    customer_reports.customer_master_records,
    customer_reports.customer_near_duplicates,
    customer_reports.customer_overview,
    loan_reports.clipped_mean_income,
    loan_reports.credit_score_migration,
    loan_reports.debt_to_income_by_score_band,
    loan_reports.loan_credit_as_of,
    loan_reports.loan_portfolio_rollup,
    transaction_reports.account_peak_outflows,
    transaction_reports.double_charge_suspects,
    transaction_reports.transaction_facts,
    predictions.credit_problem_scoring,
    predictions.learned_income_fill,
    predictions.learned_loan_term_fill,
    segments.customer_segments,
    dormancy.dormancy_risk_scores,
    anomalies.transaction_anomaly_scores,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}


def run_job(
    spark: SparkSession,
    name: str,
    archive_dir: str,
    output_dir: str | None = None,
    **settings: object,
) -> DataFrame:
    """Run a job by name. If ``output_dir`` is set, write the result there unless the job writes its own output."""
    job = JOBS[name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, archive_dir, output_dir=output_dir, **settings)
    result = job(spark, archive_dir, **settings)
    return overwrite_table(result, output_dir, name) if output_dir else result


def get_job_defaults(name: str) -> dict[str, object]:
    """Return a job's settings, such as reporting dates and limits, with their default values."""
    _spark, _archive_dir, *job_params = inspect.signature(
        JOBS[name]
    ).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in job_params
        if parameter.name != "output_dir"
    }


def parse_settings(name: str, assignments: Iterable[str]) -> dict[str, object]:
    """Parse assignments such as ``as_of=2025-07-01`` into job settings. Multiple timestamps are comma-separated."""
    defaults, settings = get_job_defaults(name), {}
    for assignment in assignments:
        setting, _, raw_value = assignment.partition("=")
        if setting not in defaults:
            raise ValueError(
                f"{name} has no setting {setting!r}; it has {', '.join(defaults) or 'none'}"
            )
        settings[setting] = _parse_setting_value(defaults[setting], raw_value)
    return settings


def _parse_setting_value(default: object, raw_value: str) -> object:
    if isinstance(default, tuple):
        return tuple(
            _parse_setting_value(default[0], part)
            for part in raw_value.split(",")
            if part
        )
    if isinstance(default, datetime):
        return to_naive_utc(datetime.fromisoformat(raw_value))
    return (
        date.fromisoformat(raw_value)
        if isinstance(default, date)
        else type(default)(raw_value)
    )
