"""Test audit edge cases against hand-computed results. All records and malformed lines are synthetic."""

from datetime import date, datetime, timedelta

from bankstrata.plans.bronze import file_audits
from bankstrata.plans.quality import audits
from tests.archives import AUTUMN, INF, MIDYEAR, NAN, SPRING, write_archive
from tests.compare import assert_rows_equal

END_OF_JUNE = MIDYEAR - timedelta(microseconds=1)


def test_type_inference_picks_first_type_matching_all_values(spark, tmp_path):
    lines = [
        "",
        '\ufeffsmall,large,huge,"a,b",time,no time,padded,empty',
        "-2147483648,2147483648,9223372036854775808,1e3,2025-01-05T10:00:00.5,2025-02-30 10:00:00, 1,",
        "+7,1,1,NaN,2025-01-05 10:00:00",
    ]
    files = [
        ("loans/a.csv", SPRING, "\n".join(lines)),
        ("loans/b.csv", SPRING, " \n"),
        ("credits/c.csv", SPRING, "x"),
    ]
    expected = [
        ("small", "int", 2),
        ("large", "bigint", 2),
        ("huge", "double", 2),
        ("a,b", "double", 2),
    ]
    expected += [
        ("time", "timestamp", 2),
        ("no time", "string", 1),
        ("padded", "string", 1),
        ("empty", "string", 0),
    ]
    result = file_audits.csv_type_inference(spark, write_archive(tmp_path, files))
    assert_rows_equal(
        result,
        [
            ("loans/a.csv", position, *column)
            for position, column in enumerate(expected, start=1)
        ],
    )


def test_malformed_line_numbers_account_for_blank_lines(spark, tmp_path):
    files = [
        (
            "branches/a.csv",
            SPRING,
            '\r\nshort header\r\n,,,\r\n \r\na,"b,c",d\r\na,"b\\",",c,d\r\n,,,,\r\n,,,,',
        ),
        ("credits/a.json", SPRING, '[]\n{"Credit Score": "high"}\n\n{}{}\n'),
        ("branches/last_run/a.csv", SPRING, "last_run\nx\n"),
    ]
    expected = [("branches/a.csv", 5, "too_few_fields", 'a,"b,c",d')]
    expected += [
        ("branches/a.csv", line_number, "too_many_fields", ",,,,")
        for line_number in (7, 8)
    ]
    expected += [
        ("credits/a.json", 1, "invalid_json", "[]"),
        ("credits/a.json", 4, "invalid_json", "{}{}"),
    ]
    assert_rows_equal(
        file_audits.malformed_line_quarantine(spark, write_archive(tmp_path, files)),
        expected,
    )


def test_version_count_distinguishes_exact_duplicates_from_conflicts(spark, tmp_path):
    duplicate = {"loan_id": "L1", "monthly_debt": NAN}
    loans = [
        duplicate,
        duplicate | {"landed_at": AUTUMN, "source_file": "again.csv"},
        {"loan_id": "l1"},
        {},
        {},
    ]
    loans += [{"loan_id": "L2"}, {"loan_id": "L2"}, {"loan_id": "L2", "term": ""}]
    expected = [
        ("bank_loans", "L1", 2, 1, SPRING, AUTUMN),
        ("bank_loans", "L2", 3, 2, SPRING, SPRING),
    ]
    assert_rows_equal(
        audits.duplicate_key_audit(spark, write_archive(tmp_path, loans=loans)),
        expected,
    )


def test_reference_is_early_only_if_it_lands_strictly_before_all_parent_rows(
    spark, tmp_path
):
    customers = [
        {"customer_id": "C1", "landed_at": landed_at}
        for landed_at in (MIDYEAR, MIDYEAR, AUTUMN)
    ]
    loans = [
        {"customer_id": "C1", "landed_at": landed_at}
        for landed_at in (END_OF_JUNE, MIDYEAR)
    ]
    loans += [{"customer_id": key} for key in ("c1", "c1", "C1 ", None)]
    empty_relationships = zip(
        ("accounts", "credits", "accounts", "transactions"),
        ("customers", "customers", "branches", "accounts"),
    )
    expected = [
        (f"bank_{child}", f"bank_{parent}", 0, 0, 0, 0, 0)
        for child, parent in empty_relationships
    ]
    result = audits.orphan_reference_audit(
        spark, write_archive(tmp_path, customers=customers, loans=loans)
    )
    assert_rows_equal(
        result, [*expected, ("bank_loans", "bank_customers", 6, 1, 3, 2, 1)]
    )


def test_format_validation_counts_null_valid_and_invalid_values(spark, tmp_path):
    values = [
        ("2/29/2024", -123456789, "a@b.c and more"),
        ("02/29/2023", 2000000001, " a@b.c"),
        (" 1/5/2020", 200000000, "a@b"),
        ("", None, None),
    ]
    customers = [
        dict(zip(("dob", "customer_phone", "customer_email"), row)) for row in values
    ]
    expected_counts = {
        "dob": (0, 1, 3),
        "customer_phone": (1, 2, 1),
        "customer_email": (1, 1, 2),
    }
    result = audits.format_validation_report(
        spark, write_archive(tmp_path, customers=customers)
    )
    assert_rows_equal(
        result,
        [(column, "feed.csv", *counts) for column, counts in expected_counts.items()],
    )


def test_tied_labels_are_ranked_by_code_point(spark, tmp_path):
    loans = [
        {"term": term} for term in ("z", "z", "z", "b", "a", "B", " a", "é", None, None)
    ]
    ranked = [("z", 3), (" a", 1), ("B", 1), ("a", 1), ("b", 1)]
    expected = [
        ("term", rank, label, count, count / 8)
        for rank, (label, count) in enumerate(ranked, start=1)
    ]
    assert_rows_equal(
        audits.label_top_values(spark, write_archive(tmp_path, loans=loans)), expected
    )


def test_reconciliation_counts_duplicates_per_month_before_null_keys(spark, tmp_path):
    june_row = {"landed_at": END_OF_JUNE}
    loans = (
        [june_row | {"loan_id": "L1"}] * 2
        + [june_row] * 3
        + [{"loan_id": "L1", "landed_at": MIDYEAR}]
    )
    expected = [
        ("bank_loans", date(2024, 6, 1), 5, 3, 1, 1),
        ("bank_loans", date(2024, 7, 1), 1, 0, 0, 1),
    ]
    result = audits.load_reconciliation(
        spark, write_archive(tmp_path, loans=loans, branches=[june_row] * 2)
    )
    assert_rows_equal(
        result, [*expected, ("bank_branches", date(2024, 6, 1), 2, 0, 0, 2)]
    )


def test_imputation_uses_filtered_rows_and_breaks_mode_ties_by_lowest_label(
    spark, tmp_path
):
    loans = [{"loan_id": "L1", "term": "short", "annual_income": 10.0}] * 3
    loans += [
        {"loan_id": "L2", "term": "Tall", "annual_income": 15.0},
        {"loan_id": "L3", "annual_income": NAN},
    ]
    loans += [{"term": "short", "annual_income": 99.0}, {"landed_at": AUTUMN}]
    result = audits.batch_fill_statistics(spark, write_archive(tmp_path, loans=loans))
    assert_rows_equal(result, [(date(2024, 3, 1), 3, "Tall", None, 12.5, 1, 3, 1)])


def test_arrival_delays_are_counted_in_calendar_days(spark, tmp_path):
    next_day_end = datetime(2024, 7, 1, 23, 59)
    two_days_later = datetime(2024, 7, 2)
    arrivals = [
        (next_day_end, 1.0),
        (two_days_later, 10.0),
        (two_days_later, INF),
        (datetime(2024, 6, 29, 23), 100.0),
    ]
    rows = [
        {"transaction_date": END_OF_JUNE, "landed_at": landed_at, "amount": amount}
        for landed_at, amount in arrivals
    ]
    result = audits.late_arrival_report(
        spark, write_archive(tmp_path, transactions=[*rows, {"amount": 5.0}])
    )
    assert_rows_equal(result, [(date(2024, 6, 30), 4, 2, 1, 10.0, 2, two_days_later)])
