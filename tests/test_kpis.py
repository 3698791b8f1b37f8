"""Tests for the gold KPIs on tables small enough to verify by hand."""

import pytest

from bankstrata.plans.gold import kpis
from bankstrata.plans.gold.kpis_sql import with_silver_ctes
from bankstrata.sources.tables import SnapshotTable
from tests.archives import NAN
from tests.compare import assert_rows_equal, run_sql, table_rows


@pytest.fixture
def customers(frame):
    return frame(
        "customer_id string, full_name string",
        [("C1", "Ann"), ("C1", "Ann"), ("C2", "Ann"), ("C3", None)],
    )


@pytest.fixture
def accounts(frame):
    return frame(
        "account_id string, customer_id string, account_type string, branch_id string",
        [
            ("A1", "C1", "Savings", "B1"),
            ("A2", "C2", "savings", "B2"),
            ("A3", "C3", "Current", "gone"),
        ],
    )


@pytest.fixture
def branches(frame):
    rows = [
        ("B1", "VALE", "VEL"),
        ("B1", "VALE", "VEL"),
        ("B2", "VALE", None),
        ("B3", "IDLE", "ULE"),
    ]
    return frame("branch_id string, bank_name string, bank_city string", rows)


def test_branch_without_accounts_has_null_id_in_account_mix(accounts, branches):
    expected = [
        ("B1", "VALE VEL", None, None, 2),
        ("B2", None, None, None, None),
        (None, "IDLE ULE", None, None, None),
    ]
    assert_rows_equal(kpis.account_mix(accounts, branches), expected)
    assert_rows_equal(
        kpis.accounts_per_branch(accounts, branches),
        [("B1", "VALE VEL", 2), ("B2", None, 1)],
    )


def test_account_types_differing_by_case_get_separate_pivot_columns(accounts, branches):
    mix = kpis.account_mix_all_types(accounts, branches)
    assert mix.columns[2:] == [
        "current_accounts",
        "savings_accounts",
        "savings_accounts_2",
    ]
    assert_rows_equal(
        mix.drop("branch"),
        [("B1", None, 2, None), ("B2", None, None, 1), (None, None, None, None)],
    )


def test_exceeding_pivot_max_values_raises_instead_of_truncating(
    accounts, branches, set_conf
):
    set_conf({"spark.sql.pivotMaxValues": 2})
    with pytest.raises(ValueError, match="more than 2 account types"):
        kpis.account_mix_all_types(accounts, branches)


def test_account_mix_all_types_counts_every_account_branch_pair(spark, any_archive):
    mix = kpis.kpi_account_mix_all_types(spark, any_archive)
    cells = {
        (row.branch_id, row.branch, field.metadata["comment"], row[field.name])
        for row in mix.collect()
        for field in mix.schema[2:]
        if row[field.name]
    }
    reference_sql = """
        SELECT branch_id, bank_name || ' ' || bank_city, account_type, count(*)
        FROM accounts JOIN branches USING (branch_id) GROUP BY ALL
    """
    assert cells == set(
        table_rows(run_sql(any_archive, with_silver_ctes(reference_sql)))
    )


def test_only_customer_transactions_merges_customers_with_same_name(
    frame, customers, accounts
):
    amounts = [
        ("A1", 1.0),
        ("A1", 2.0),
        ("A1", None),
        ("A2", 10.0),
        ("A3", NAN),
        (None, 5.0),
    ]
    transactions = frame("account_id string, amount double", amounts)
    assert_rows_equal(
        kpis.customer_transactions(customers, accounts, transactions),
        [("Ann", 16.0), (None, NAN)],
    )
    assert_rows_equal(
        kpis.accounts_per_customer(customers, accounts),
        [("Ann", 2), ("Ann", 1), (None, 1)],
    )
    assert_rows_equal(
        kpis.customer_average_transaction(customers, accounts, transactions),
        [("C1", "Ann", 6.0, 1.5), ("C2", "Ann", 10.0, 10.0), ("C3", None, NAN, NAN)],
    )


def test_debt_to_income_is_computed_per_credit_record(frame, customers):
    loans = frame(
        "customer_id string, monthly_debt double",
        [("C2", 300.0), ("C2", 200.0), ("C1", 100.0)],
    )
    credits = frame(
        "customer_id string, annual_income double, credit_score double, number_of_open_accounts double",
        [
            ("C2", 12000.0, 700.0, 1.0),
            ("C2", 0.0, -1.0, 2.0),
            ("C1", 12000.0, 500.0, 3.0),
            ("C3", 1.0, 1.0, 1.0),
        ],
    )
    expected = [
        ("Ann", 0.5, 700.0, 1.0),
        ("Ann", None, -1.0, 2.0),
        ("Ann", 0.2, 500.0, 3.0),
    ]
    assert_rows_equal(kpis.debt_to_income(customers, loans, credits), expected)


def test_refresh_overwrites_gold_table(spark, small_archive, empty_archive, tmp_path):
    assert kpis.kpi_accounts_per_branch(spark, small_archive, str(tmp_path)).count() > 0
    kpis.kpi_accounts_per_branch(spark, empty_archive, str(tmp_path))
    assert SnapshotTable(spark, f"{tmp_path}/kpi_accounts_per_branch").read().isEmpty()
