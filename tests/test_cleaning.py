"""Tests for the silver cleaning rules on hand-picked rows. All names and contact details are synthetic."""

from decimal import Decimal

from pyspark.sql import Observation

from bankstrata.feeds import ACCOUNTS, BRANCHES, CREDITS, CUSTOMERS, LOANS, TRANSACTIONS
from bankstrata.plans.silver.cleaning import (
    clean,
    clean_keyed_branches,
    clean_linked_accounts,
    rejected_transactions,
)
from bankstrata.sources.archive import read_archive
from tests.archives import AUTUMN, NAN
from tests.compare import assert_rows_equal, table_rows


def test_account_type_mode_is_computed_after_filtering_and_deduplication(feed_rows):
    duplicate = {"account_id": "A1", "account_type": "Business"}
    df = feed_rows(
        ACCOUNTS,
        *[duplicate, duplicate, duplicate | {"landed_at": AUTUMN}],
        *[{"account_type": "Business", "balance": balance} for balance in (1, 2, 3)],
        *[
            {"account_id": account_id, "account_type": "Savings"}
            for account_id in ("A2", "A3")
        ],
        {"account_id": "A3"},
    )
    expected = [
        ("A1", "Business"),
        ("A2", "Savings"),
        ("A3", "Savings"),
        ("A3", "Savings"),
    ]
    assert_rows_equal(
        clean(df, ACCOUNTS).select("account_id", "account_type"), expected
    )


def test_null_balance_becomes_zero_and_overflow_becomes_null(feed_rows):
    balances = {"A1": None, "A2": 99_999_999, "A3": -100_000_000}
    df = feed_rows(
        ACCOUNTS,
        *[
            {"account_id": account_id, "balance": value}
            for account_id, value in balances.items()
        ],
    )
    expected = [("A1", Decimal("0.00")), ("A2", Decimal("99999999.00")), ("A3", None)]
    assert_rows_equal(clean(df, ACCOUNTS).select("account_id", "balance"), expected)


def test_linked_accounts_nullify_unmatched_customers_and_fan_out_on_duplicate_keys(
    feed_rows,
):
    accounts = feed_rows(
        ACCOUNTS,
        {
            "account_id": "A1",
            "customer_id": "C1",
            "account_type": "Savings",
            "branch_id": "gone",
        },
        {
            "account_id": "A2",
            "customer_id": "gone",
            "account_type": "Business",
            "branch_id": "B1",
        },
        {"account_id": "A3"},
    ).select(*ACCOUNTS.columns)
    customers = feed_rows(CUSTOMERS, {"customer_id": "C1"}, {"customer_id": "C1"}, {})
    branches = feed_rows(BRANCHES, *[{"branch_id": "B1"}] * 3, {}, {})
    linked_df = clean_linked_accounts(accounts, customers, branches)
    expected = [("A1", "C1", "Savings", "gone")] * 2 + [
        ("A2", None, "Business", "B1")
    ] * 3
    expected.append(("A3", None, "Savings", None))
    assert_rows_equal(
        linked_df["account_id", "customer_id", "account_type", "branch_id"], expected
    )


def test_only_strict_customer_rules_fill_nulls_deduplicate_and_validate_emails(
    feed_rows,
):
    attrs = {
        "full_name": "mARY-ann o'NEIL",
        "customer_email": "a@b",
        "dob": "1/5/1990",
        "customer_phone": 2000000001,
    }
    df = feed_rows(
        CUSTOMERS,
        {"customer_id": "C1"} | attrs,
        {"customer_id": "C1"},
        {"customer_id": "C2"} | attrs,
    )
    cleaned = ("Mary-ann O'neil", "a@b", "01/05/1990", 2000000001)
    assert_rows_equal(
        clean(df, CUSTOMERS),
        [("C1", *cleaned), ("C1", None, None, None, None), ("C2", *cleaned)],
    )
    assert_rows_equal(
        clean(df, CUSTOMERS, strict=True),
        [
            ("C1", "Unknown", None, None, None),
            ("C2", "Mary-ann O'neil", None, "01/05/1990", 2000000001),
        ],
    )


def test_branch_rules_differ_in_filtering_and_normalization(feed_rows):
    complete = {
        "branch_id": "B1",
        "bank_name": "vale bank ",
        "branch_registration": "r1",
        "bank_city": " NEW vel",
    }
    df = feed_rows(BRANCHES, complete, {"branch_id": "B1"}).select(*BRANCHES.columns)
    assert_rows_equal(
        clean(df, BRANCHES),
        [("B1", "VALE BANK", "r1", "NEW VEL"), ("B1", None, None, None)],
    )
    assert_rows_equal(
        clean(df, BRANCHES, strict=True), [("B1", "VALE BANK", "r1", "NEW VEL")]
    )
    assert_rows_equal(
        clean_keyed_branches(df), [("B1", "VALE BANK ", "r1", " New Vel")]
    )
    assert_rows_equal(
        clean_keyed_branches(df, strict=True), [("B1", "UNKNOWN", None, "Unknown")]
    )


def test_all_missing_credit_values_are_imputed(feed_rows):
    df = feed_rows(
        CREDITS,
        {
            "customer_id": "C1",
            "annual_income": 100.0,
            "credit_score": NAN,
            "months_since_last_delinquent": 9.0,
        },
        {"customer_id": "C2", "annual_income": 0.0, "credit_score": 700.0},
        {"customer_id": "", "annual_income": NAN},
        {"annual_income": 1e6},
    )
    zeros = (0.0,) * 6
    expected = [
        ("C1", -1.0, 100.0, 0.0, 9.0),
        ("C2", 700.0, 0.0, 0.0, 0.0),
        ("", -1.0, 50.0, 0.0, 0.0),
    ]
    assert_rows_equal(clean(df, CREDITS), [prefix + zeros for prefix in expected])


def test_loan_nulls_are_counted_after_filtering_and_before_imputation(feed_rows):
    record = {
        "loan_id": "L1",
        "term": "Long Term",
        "annual_income": 8.0,
        "home_ownership": "Own",
        "monthly_debt": NAN,
    }
    df = feed_rows(LOANS, record, {"loan_id": "L2"}, {"loan_id": "L2"}, {})
    imputed = ("Long Term", 8.0, None, "Own", "Other", 0.0, None)

    nulls = Observation()
    assert_rows_equal(
        clean(df, LOANS, nulls=nulls),
        [(loan_id, None, None, *imputed) for loan_id in ("L1", "L2")],
    )
    assert nulls.get == dict.fromkeys(LOANS.columns, 2) | dict.fromkeys(record, 1) | {
        "loan_id": 0,
        "row_count": 2,
    }
    assert_rows_equal(
        clean(df, LOANS, strict=True),
        [(loan_id, None, "0", *imputed) for loan_id in ("L1", "L2")],
    )


def test_valid_and_rejected_transaction_counts_sum_to_input_count(
    spark, awkward_archive
):
    df = read_archive(spark, awkward_archive, TRANSACTIONS)
    valid_df = clean(df, TRANSACTIONS, strict=True)
    assert (
        0
        < valid_df.count()
        == df.count() - rejected_transactions(df).count()
        < clean(df, TRANSACTIONS).count()
    )
    assert_rows_equal(
        clean(valid_df, TRANSACTIONS, strict=True), table_rows(valid_df.toArrow())
    )
