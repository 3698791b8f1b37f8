"""Test account, branch and loan reports on hand-calculated tie and boundary cases. All records are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from bankstrata.plans.gold import (
    account_reports,
    branch_reports,
    customer_reports,
    loan_reports,
)
from tests.archives import AUTUMN, INF, MIDYEAR, NAN, SPRING, write_archive
from tests.compare import assert_rows_equal


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def test_change_feed_compares_deduplicated_snapshots(spark, tmp_path):
    accounts = rows(
        "account_id balance branch_id landed_at",
        *[
            ("same", 1, None, MIDYEAR),
            ("same", 1, None, AUTUMN),
            ("same", None, None, AUTUMN),
        ],
        *[
            ("moved", 9, "B1", SPRING),
            ("moved", 1, "B1", MIDYEAR),
            ("moved", 2, None, AUTUMN),
        ],
        *[("new", 5, "B1", AUTUMN), (None, 5, "B1", AUTUMN)],
    )
    expected = [
        ("moved", "update", "balance,branch_id", 1, 2),
        ("new", "insert", None, None, 5),
    ]
    assert_rows_equal(
        account_reports.account_change_feed(
            spark, write_archive(tmp_path, accounts=accounts)
        ),
        expected,
    )


def test_customer_overview_deduplicates_all_feeds_except_transactions(spark, tmp_path):
    tables = {
        "customers": rows(
            "customer_id full_name", ("C1", "bo"), ("C1", "Cy"), ("C2", None)
        ),
        "accounts": rows(
            "account_id customer_id balance",
            ("A1", "C1", 2**31 - 1),
            ("A2", "C1", 1),
            ("A3", "c2", 1),
        ),
        "transactions": rows(
            "account_id transaction_date", ("A1", SPRING), ("A2", None), ("A3", AUTUMN)
        ),
        "loans": rows(
            "loan_id customer_id monthly_debt",
            ("L1", "C1", 2.5),
            ("L2", "C1", NAN),
            (None, "C1", 9.0),
        ),
        "credits": rows("customer_id credit_score", ("C1", NAN), ("C1", 700.0)),
    }
    archive = write_archive(
        tmp_path, **{name: table * 2 for name, table in tables.items()}
    )
    expected = [
        ("C1", "Cy", 2, 2**31, 4, SPRING, 2, 2.5, 700.0),
        ("C2", None, 0, 0, 0, None, 0, 0.0, None),
    ]
    assert_rows_equal(customer_reports.customer_overview(spark, archive), expected)


def test_monthly_flows_use_latest_branch_and_keep_unmatched_accounts(spark, tmp_path):
    accounts = rows(
        "account_id branch_id landed_at", ("A1", "old", SPRING), ("A1", "new", AUTUMN)
    )
    postings = [
        ("A1", " credit ", 5.0),
        ("A1", " credit ", 5.0),
        ("A1", "debit\t", 2.0),
        ("A1", "Debit", INF),
    ]
    postings += [("a1", "Debit", -1.0), (None, None, 3.0)]
    transactions = rows(
        "account_id transaction_type amount transaction_date",
        *[(*row, SPRING) for row in postings],
    )
    archive = write_archive(
        tmp_path, accounts=accounts, transactions=[*transactions, {"amount": 7.0}]
    )
    expected = [
        ("new", SPRING.date(), 3, 1, 10.0, 0.0, 2.0),
        (None, SPRING.date(), 2, 1, 0.0, -1.0, 3.0),
    ]
    assert_rows_equal(branch_reports.branch_monthly_flows(spark, archive), expected)


def test_top_customers_round_each_amount_and_break_ties_by_lowest_id(spark, tmp_path):
    keys = "abcdefghijkZ"
    accounts = rows(
        "account_id customer_id branch_id",
        *[(key, key, "B1") for key in keys],
        ("x", None, "B1"),
    )
    amounts = [(key, 1.0) for key in keys + "x"] + [
        ("k", -0.005),
        ("k", 1.005),
        ("j", 1e15),
        ("j", NAN),
    ]
    archive = write_archive(
        tmp_path, accounts=accounts, transactions=rows("account_id amount", *amounts)
    )
    expected = [
        ("B1", rank, key, Decimal(1), 1)
        for rank, key in enumerate("Zabcdefgh", start=2)
    ]
    expected.append(("B1", 1, "k", Decimal("2.02"), 3))
    assert_rows_equal(branch_reports.top_customers_per_branch(spark, archive), expected)


def test_daily_statement_drops_duplicates_and_counts_corrections_separately(
    spark, tmp_path
):
    transactions = rows(
        "account_id transaction_id transaction_type amount transaction_date landed_at",
        *[("A1", "T1", "credit", 10.0, SPRING, time) for time in (SPRING, AUTUMN)],
        ("A1", "T1", "credit", 0.125, SPRING, AUTUMN),
        ("A1", "T2", " Debit", -2.0, MIDYEAR, SPRING),
        ("A1", "T3", "fee", 50.0, AUTUMN, AUTUMN),
    )
    first_day_row = ("A1", SPRING.date(), Decimal("10.13"), 0, Decimal("10.13"))
    actual = account_reports.account_daily_statement(
        spark, write_archive(tmp_path, transactions=transactions)
    )
    assert_rows_equal(
        actual,
        [first_day_row, ("A1", MIDYEAR.date(), 0, Decimal(-2), Decimal("12.13"))],
    )


def test_loan_portfolio_rollup_subtotals_sum_to_parent_level(spark, tmp_path):
    loans = rows(
        "loan_id term purpose current_loan_amount monthly_debt",
        *[("L1", " long", "car", " +812.50 ", 1.0), ("L1", "long", "car", "9", 9.0)],
        *[
            ("L2", "LONG", None, "12,500", NAN),
            ("L3", None, "car", "-2", 4.0),
            (None, "long", "car", "1", 1.0),
        ],
    )
    expected = [
        (2, "LONG", "CAR", 1, 812.5, 0, 1.0),
        (2, "LONG", "UNKNOWN", 1, 0.0, 1, 0.0),
    ]
    expected += [
        (2, "UNKNOWN", "CAR", 1, -2.0, 0, 4.0),
        (1, "UNKNOWN", None, 1, -2.0, 0, 4.0),
    ]
    expected += [(1, "LONG", None, 2, 812.5, 1, 1.0), (0, None, None, 3, 810.5, 1, 5.0)]
    assert_rows_equal(
        loan_reports.loan_portfolio_rollup(spark, write_archive(tmp_path, loans=loans)),
        expected,
    )


def test_score_bands_end_at_850_and_even_count_median_is_interpolated(spark, tmp_path):
    borrowers = [
        (300.0, 1.0),
        (310.0, 2.0),
        (320.0, 4.0),
        (349.9, 13.0),
        (850.0, NAN),
        (850.1, 3.0),
        (299.0, 5.0),
    ]
    credits = [
        (f"C{number}", score, 12.0) for number, (score, _) in enumerate(borrowers)
    ] + [("poor", 300.0, 0.0)]
    loans = [
        (f"L{number}", f"C{number}", debt) for number, (_, debt) in enumerate(borrowers)
    ] + [("L9", "poor", 1.0)]
    archive = write_archive(
        tmp_path,
        credits=rows(
            "customer_id credit_score annual_income", *credits, ("no loan", 300.0, 12.0)
        ),
        loans=rows("loan_id customer_id monthly_debt", *loans * 2),
    )
    expected = [(300, 4, 5.0, 3.0), (850, 1, 0.0, 0.0), (None, 2, 4.0, 4.0)]
    assert_rows_equal(
        loan_reports.debt_to_income_by_score_band(spark, archive), expected
    )


def test_cohort_age_is_calendar_months_since_opening(spark, tmp_path):
    opening_dates = [
        ("A1", "7/31/2024"),
        ("A2", "07/01/2024"),
        ("A3", "7/2/2024"),
        ("A4", "2024-07-01"),
    ]
    activity = [
        ("A1", MIDYEAR),
        ("A1", MIDYEAR),
        ("A1", AUTUMN),
        ("A2", AUTUMN),
        ("A3", SPRING),
        ("A4", AUTUMN),
    ]
    archive = write_archive(
        tmp_path,
        accounts=rows("account_id account_created", *opening_dates * 2),
        transactions=rows("account_id transaction_date", *activity),
    )
    expected = [(MIDYEAR.date(), 0, 3, 1, 1 / 3), (MIDYEAR.date(), 3, 3, 2, 2 / 3)]
    assert_rows_equal(account_reports.account_opening_cohorts(spark, archive), expected)


def test_month_end_balances_forward_fill_inactive_months_and_reconcile_changes(
    spark, tmp_path
):
    accounts = rows(
        "account_id branch_id balance landed_at",
        *[
            ("A1", "B9", 1, datetime(2024, 1, 5)),
            ("A1", "B1", 10, datetime(2024, 1, 31, 23, 59)),
        ],
        *[("A1", None, None, SPRING), ("A2", None, 7, SPRING), ("A2", "B1", 8, SPRING)],
        (None, "B1", 5, datetime(2024, 4, 1)),
    )
    expected = [
        (1, "B1", 1, 10, 1, 0, 0),
        (2, "B1", 1, 10, 0, 0, 0),
        (3, "B1", 0, 0, 0, 0, 1),
    ]
    expected += [(3, None, 2, 7, 1, 1, 0), (4, None, 2, 7, 0, 0, 0)]
    actual = branch_reports.branch_month_end_balances(
        spark, write_archive(tmp_path, accounts=accounts * 2)
    )
    assert_rows_equal(
        actual, [(date(2024, month, 1), *values) for month, *values in expected]
    )
