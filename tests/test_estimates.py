"""Tests for approximate, sampling and fuzzy-matching jobs against exact and brute-force results."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

from bankstrata.feeds import CUSTOMERS, FEEDS, TRANSACTIONS
from bankstrata.plans.common_sql import columns, current, day, label, month, union_all
from bankstrata.plans.gold.customer_reports import customer_near_duplicates
from bankstrata.plans.quality import estimates
from bankstrata.plans.quality.audits import transaction_audit_sample
from tests.archives import generate_edge_case_rows, write_archive
from tests.brute_force import edit_distance
from tests.compare import assert_rows_equal, run_sql, table_rows

OPERATION = f"coalesce({label('transaction_operation')}, 'UNKNOWN')"


def query_exact_rows(archive_dir, query):
    return table_rows(run_sql(archive_dir, query))


def test_active_account_estimates_are_within_five_percent(spark, any_archive):
    expected = query_exact_rows(
        any_archive,
        f"""SELECT {month("transaction_date")} AS month, count(*), count(DISTINCT account_id) FROM bank_transactions
        WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ROLLUP (month) HAVING count(*) > 0""",
    )
    actual = {
        row.month_start: row
        for row in estimates.approx_active_accounts(spark, any_archive).collect()
    }
    assert len(actual) == len(expected)
    for month_start, transaction_count, account_count in expected:
        assert actual[month_start].transaction_count == transaction_count
        assert abs(actual[month_start].active_accounts - account_count) <= max(
            2, 0.05 * account_count
        )


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark, tmp_path):
    rows = [
        {"account_id": f"A{n}", "transaction_date": datetime(2024, 5, 5)}
        for n in range(60_000)
    ]
    actual = set()
    for name, variant in [("once", rows), ("reversed and twice", rows[::-1] * 2)]:
        monthly_df = estimates.approx_active_accounts(
            spark, write_archive(tmp_path / name, transactions=variant)
        )
        actual |= {row.active_accounts for row in monthly_df.collect()}
    assert len(actual) == 1 and abs(actual.pop() - len(rows)) < 0.02 * len(rows)


def test_column_cardinalities_are_within_ten_percent(spark, any_archive):
    expected = query_exact_rows(
        any_archive,
        union_all(
            f"SELECT '{feed.archive_name}', '{name}', count({name}), count(DISTINCT {name}) FROM {feed.archive_name}"
            for feed in FEEDS.values()
            for name in feed.columns
        ),
    )
    actual = {
        row[:2]: row
        for row in estimates.approx_column_cardinality(spark, any_archive).collect()
    }
    assert len(actual) == 43
    for table, column, value_count, distinct_count in expected:
        assert actual[table, column].value_count == value_count
        assert (
            abs(actual[table, column].distinct_estimate - distinct_count)
            <= 0.1 * distinct_count
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, any_archive):
    query = f"""
        SELECT {OPERATION}, list(amount ORDER BY amount) FROM bank_transactions WHERE isfinite(amount) GROUP BY 1
    """
    amounts = dict(query_exact_rows(any_archive, query))
    actual = estimates.approx_amount_quantiles(spark, any_archive).collect()
    assert {row.transaction_operation: row.amount_count for row in actual} == {
        k: len(v) for k, v in amounts.items()
    }
    for row in actual:
        for name, quantile in estimates.QUANTILES.items():
            ranks = [
                rank
                for rank, amount in enumerate(amounts[row.transaction_operation], 1)
                if amount == row[name]
            ]
            assert (
                min(abs(rank - quantile * row.amount_count) for rank in ranks)
                <= 0.001 * row.amount_count + 1
            )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    counts = {"barely heavy": 1001, "": 5000, "light": 499, None: 9000} | {
        f"A{n}": 1 for n in range(93_500)
    }
    rows = [
        {"account_id": account_id}
        for account_id, count in counts.items()
        for _ in range(count)
    ]
    actual = estimates.approx_heavy_accounts(
        spark, write_archive(tmp_path, transactions=rows)
    ).collect()
    assert {(row.account_id, row.total_count) for row in actual} == {
        ("barely heavy", 100_000),
        ("", 100_000),
    }
    assert all(
        abs(row.estimated_count - counts[row.account_id]) <= 500 for row in actual
    )


def test_no_heavy_hitters_without_transactions(spark, empty_archive):
    assert estimates.approx_heavy_accounts(spark, empty_archive).isEmpty()


def test_audit_sample_takes_one_percent_per_operation(spark, any_archive):
    population = query_exact_rows(
        any_archive,
        f"SELECT DISTINCT {OPERATION}, {columns(TRANSACTIONS)} FROM bank_transactions",
    )
    sizes = Counter(row[0] for row in population)
    sample = table_rows(transaction_audit_sample(spark, any_archive).toArrow())
    assert Counter(row[:2] for row in sample) == {
        (name, size): math.ceil(size / 100) for name, size in sizes.items()
    }

    def to_row_key(row):
        return repr(row).replace("-0.0)", "0.0)")

    sampled_keys = {to_row_key((row[0], *row[2:])) for row in sample}
    assert len(sampled_keys) == len(sample) and sampled_keys <= set(
        map(to_row_key, population)
    )


def test_near_duplicates_match_brute_force_pairwise_comparison(
    spark, medium_archive, empty_archive, tmp_path
):
    rows = generate_edge_case_rows(CUSTOMERS, 400, random.Random(5))
    customers = [row | {"customer_id": f"C{n // 2}"} for n, row in enumerate(rows)]
    edge_case_archive = write_archive(tmp_path, customers=customers)
    latest_customers_sql = (
        f"SELECT customer_id, {day('dob')}, full_name FROM {current(CUSTOMERS)}"
    )
    for archive in (medium_archive, edge_case_archive, empty_archive):
        customers_by_dob = defaultdict(list)
        for customer_id, birth_date, name in query_exact_rows(
            archive, latest_customers_sql
        ):
            if birth_date and name and name.strip(" "):
                customers_by_dob[birth_date].append(
                    (customer_id, name.strip(" ").lower())
                )
        expected = [
            (left_id, right_id, birth_date, distance)
            for birth_date, candidates in customers_by_dob.items()
            for (left_id, left_name), (right_id, right_name) in combinations(
                sorted(candidates), 2
            )
            if (distance := edit_distance(left_name, right_name)) <= 2
        ]
        assert expected or archive == empty_archive
        assert_rows_equal(customer_near_duplicates(spark, archive), expected)
