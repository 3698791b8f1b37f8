"""Test gold reports against hand-calculated results. All customers and transactions are synthetic."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

from bankstrata.feeds import CUSTOMERS
from bankstrata.plans.common_sql import EMAIL_PATTERN, current, day
from bankstrata.plans.gold.branch_reports import deposit_guarantee_by_branch
from bankstrata.plans.gold.customer_reports import customer_master_records
from bankstrata.plans.gold.loan_reports import credit_score_migration
from tests.archives import (
    AUTUMN,
    MIDYEAR,
    SPRING,
    generate_edge_case_rows,
    write_archive,
)
from tests.brute_force import edit_distance, lowest_connected
from tests.compare import assert_rows_equal, run_sql, table_rows


def debit(transaction_id: str, amount: float, **time_offset: float) -> dict:
    base_fields = {
        "transaction_id": transaction_id,
        "account_id": "A1",
        "transaction_type": "debit",
    }
    return base_fields | {
        "amount": amount,
        "transaction_date": SPRING + timedelta(**time_offset),
    }


def test_deposit_guarantee_limit_applies_per_customer_across_branches(spark, tmp_path):
    balances = [
        ("C1", "B1", 150),
        ("C1", "B2", 50),
        ("C2", "B2", 20),
        ("C2", "B2", -90),
        (None, "B2", 130),
    ]
    accounts = [
        {
            "account_id": f"A{n}",
            "customer_id": customer,
            "branch_id": branch,
            "balance": balance,
        }
        for n, (customer, branch, balance) in enumerate(balances)
    ]
    report = deposit_guarantee_by_branch(
        spark, write_archive(tmp_path, accounts=accounts), limit=100
    )
    assert_rows_equal(
        report,
        [("B1", 1, 150, 75.0, 75.0, 0, 1.0), ("B2", 2, 200, 45.0, 25.0, 130, 0.25)],
    )


def test_customer_without_newer_record_stays_in_same_score_band(spark, tmp_path):
    scores = [
        ("C1", 710.0, SPRING),
        ("C1", 649.0, AUTUMN),
        ("C2", 749.0, MIDYEAR),
        ("new", 800.0, AUTUMN),
    ]
    credits = [
        {"customer_id": customer, "credit_score": score, "landed_at": time}
        for customer, score, time in scores
    ]
    loans = [
        {"loan_id": loan_id, "customer_id": "C1", "monthly_debt": 100.0}
        for loan_id in ("L1", "L1", "L2")
    ]
    report = credit_score_migration(
        spark, write_archive(tmp_path, credits=credits, loans=loans)
    )
    assert_rows_equal(report, [(700, 600, 1, 200.0, 0.5), (700, 700, 1, 0.0, 0.5)])


def test_master_record_uses_latest_valid_value_per_field(spark, tmp_path):
    rows = [
        ("C1", "ann vale", "ann@bank.test", "1/5/1990", None, SPRING),
        ("C2", "Ann Vail", "ANN@bank.test (home)", "01/05/1990", 2000000001, MIDYEAR),
        ("C3", " anne vail", "none", "1/5/1990", 2000000001, AUTUMN),
        ("twin", "Beatrix Vale", "ann@bank.test", "1/5/1990", None, AUTUMN),
        ("namesake", "Ann Vale", None, "1/5/1990", 7, AUTUMN),
    ]
    customers = [dict(zip([*CUSTOMERS.columns, "landed_at"], row)) for row in rows]
    dob = date(1990, 1, 5)
    expected = [
        (customer, "C1", 3, "Anne Vail", "ANN@bank.test", dob, 2000000001)
        for customer in ("C1", "C2", "C3")
    ]
    expected.append(("twin", "twin", 1, "Beatrix Vale", "ann@bank.test", dob, None))
    expected.append(("namesake", "namesake", 1, "Ann Vale", None, dob, None))
    assert_rows_equal(
        customer_master_records(spark, write_archive(tmp_path, customers=customers)),
        expected,
    )


def test_master_ids_match_brute_force_pairwise_comparison(
    spark, medium_archive, empty_archive, tmp_path
):
    rows = generate_edge_case_rows(CUSTOMERS, 400, random.Random(6))
    shared_phone_rows = [
        row | {"customer_id": f"C{n}", "customer_phone": 2000000000 + n % 3}
        for n, row in enumerate(rows)
    ]
    customers_sql = f"""
        SELECT {day("dob")} AS born, customer_id, trim(full_name, ' ') AS name,
            [lower(regexp_extract(customer_email, {EMAIL_PATTERN})), regexp_extract(customer_phone::VARCHAR, '^.{{10}}$')]
        FROM {current(CUSTOMERS)} WHERE born <> DATE '1900-01-01' AND name <> ''
    """
    for archive in (
        medium_archive,
        write_archive(tmp_path, customers=shared_phone_rows),
        empty_archive,
    ):
        customers_by_dob = defaultdict(list)
        for dob, customer, name, contacts in table_rows(
            run_sql(archive, customers_sql)
        ):
            customers_by_dob[dob].append(
                (customer, name.lower(), set(filter(None, contacts)))
            )
        matched_pairs = [
            (left_id, right_id)
            for block in customers_by_dob.values()
            for (left_id, left_name, left_contacts), (
                right_id,
                right_name,
                right_contacts,
            ) in combinations(block, 2)
            if left_contacts & right_contacts
            and edit_distance(left_name, right_name) <= 2
        ]
        assert matched_pairs or archive == empty_archive
        linked_df = customer_master_records(spark, archive).filter("id_count > 1")
        assert_rows_equal(
            linked_df.select("customer_id", "master_id"),
            lowest_connected(matched_pairs).items(),
        )
