"""Test monitoring and repair reports against hand-calculated results. All records are synthetic."""

from datetime import date, datetime

from bankstrata.feeds import ACCOUNTS
from bankstrata.plans.bronze import file_audits
from bankstrata.plans.quality import monitoring, repairs
from tests.archives import AUTUMN, MIDYEAR, NAN, SPRING, csv_text, write_archive
from tests.compare import assert_rows_equal


def test_volume_monitor_flags_high_low_and_late_deliveries(spark, tmp_path):
    rows_by_day = {1: 10, 2: 11, 3: 9, 4: 30, 5: 4, 8: 10, 9: 10}
    loans = [
        {"landed_at": datetime(2024, 1, day)}
        for day, count in rows_by_day.items()
        for _ in range(count)
    ]
    report = monitoring.delivery_volume_monitor(
        spark, write_archive(tmp_path, loans=loans)
    )
    assert [
        row.status for row in report.orderBy("landed_day").collect()
    ] == "ok ok ok high low late ok".split()


def test_volume_monitor_flags_stale_feed_as_overdue(spark, tmp_path):
    daily = [{"landed_at": datetime(2024, 1, day)} for day in range(1, 31)]
    archive = write_archive(
        tmp_path, transactions=daily[:10], loans=daily, accounts=daily[:25:7]
    )

    def get_alerts(**kwargs):
        return monitoring.delivery_volume_monitor(spark, archive, **kwargs).filter(
            "status != 'ok'"
        )

    assert_rows_equal(
        get_alerts(),
        [("bank_transactions", date(2024, 1, 30), 0, 0, 1.0, 20, "overdue")],
    )
    assert get_alerts(as_of=date(2024, 1, 11)).isEmpty()
    assert_rows_equal(
        get_alerts(as_of=date(2024, 2, 1)).select("table_name"),
        zip(["bank_transactions", "bank_loans"]),
    )


def test_label_drift_measures_distribution_shift(spark, tmp_path):
    types = {
        MIDYEAR: ["Savings"] * 3 + ["Current"],
        AUTUMN: ["Current", "Business", None],
    }
    accounts = [
        {"account_type": name, "landed_at": time}
        for time, names in types.items()
        for name in names
    ]
    archive = write_archive(tmp_path, accounts=accounts, loans=[{"term": "Long Term"}])
    expected = [
        ("account_type", 4, 2, "Savings", "Business", 0.75),
        ("term", 1, 0, "Long Term", None, None),
    ]
    assert_rows_equal(monitoring.label_drift_report(spark, archive), expected)


def test_cleaning_impact_counts_filled_blanked_and_rewritten_values_separately(
    spark, tmp_path
):
    accounts = [
        {"account_id": "A1", "balance": 100_000_000, "account_created": "1/5/2020"}
    ] * 2
    accounts += [{"account_id": "A2", "account_created": "01/05/2020"}, {"balance": 1}]
    report = monitoring.cleaning_impact_report(
        spark, write_archive(tmp_path, accounts=accounts)
    )
    changed_df = report.filter(
        "filled_count + blanked_count + rewritten_count > 0"
    ).drop("table_name")
    assert_rows_equal(
        changed_df, [("balance", 2, 1, 1, 0), ("account_created", 2, 0, 0, 1)]
    )


def test_key_is_repairable_only_with_exactly_one_match(spark, tmp_path):
    customers = [{"customer_id": key} for key in ("C1", "C2", "c2")]
    loans = [{"customer_id": key} for key in ("C1", " c1", " c1", "C2 ", "c3", None)]
    actual = repairs.repairable_keys(
        spark, write_archive(tmp_path, customers=customers, loans=loans)
    )
    assert_rows_equal(actual, [("bank_loans", "customer_id", " c1", "C1", 2)])


def test_date_is_recoverable_only_if_unambiguous(spark, tmp_path):
    recoverable = {
        " 1/13/1990": "month first",
        "13/1/1990 10:00": "day first",
        "1990-01-13": "year first",
    }
    customers = [
        {"dob": text}
        for text in [*recoverable, "1/13/1990", "1/13/90", "2/30/1990", "n/a", None]
    ]
    actual = repairs.recoverable_dates(
        spark, write_archive(tmp_path, customers=customers)
    )
    assert_rows_equal(
        actual,
        [("dob", text, date(1990, 1, 13), fmt, 1) for text, fmt in recoverable.items()],
    )


def test_transaction_corrections_exclude_reverted_changes(spark, tmp_path):
    amounts = {"T1": [10.0, 12.5, NAN], "T2": [10.0, 99.0, 10.0], None: [1.0, 2.0, 3.0]}
    transactions = [
        {"transaction_id": key, "amount": amount, "landed_at": time}
        for key, history in amounts.items()
        for amount, time in zip(history, (SPRING, MIDYEAR, AUTUMN))
    ]
    actual = repairs.transaction_corrections(
        spark, write_archive(tmp_path, transactions=transactions)
    )
    assert_rows_equal(actual, [("T1", SPRING, MIDYEAR, 10.0, 12.5, 2.5)])


def test_duplicate_files_reference_oldest_and_unreadable_values_group_by_pattern(
    spark, tmp_path
):
    records = csv_text(ACCOUNTS, "A1,C1,x,12.50", "A2,C1,x,$7", "A3,C1,x,7", "A4,C1,x,")
    files = [("accounts/a.csv", AUTUMN, records), ("accounts/b.csv", SPRING, records)]
    files += [
        (f"accounts/header only {number}.csv", SPRING, csv_text(ACCOUNTS))
        for number in (1, 2)
    ]
    archive = write_archive(tmp_path, files)
    duplicates_df = file_audits.copied_file_audit(spark, archive)
    assert_rows_equal(
        duplicates_df, [("accounts", "accounts/a.csv", AUTUMN, "accounts/b.csv")]
    )
    assert_rows_equal(
        file_audits.unreadable_value_report(spark, archive),
        [
            ("accounts", "balance", "9.9", 2, 2, "12.50"),
            ("accounts", "balance", "$9", 2, 0, "$7"),
        ],
    )


def test_duplicate_branch_record_doubles_its_kpi(spark, tmp_path):
    accounts = [{"account_id": "A1", "branch_id": "B1"}]
    archive = write_archive(
        tmp_path, branches=[{"branch_id": "B1"}] * 2, accounts=accounts
    )
    report = monitoring.kpi_inflation_report(spark, archive).filter(
        "inflation IS NOT NULL"
    )
    assert_rows_equal(report, [("kpi_accounts_per_branch", 1, 2.0, 1, 1.0, 1.0)])
