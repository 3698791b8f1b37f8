"""Tests for incremental loads and the end-to-end pipeline, using files on disk. All records are synthetic."""

from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pytest

from bankstrata.feeds import ACCOUNTS, BRANCHES, CUSTOMERS, FEEDS, TRANSACTIONS
from bankstrata.plans.controls import transaction_totals_per_run
from bankstrata.plans.incremental import NullLimitExceededError
from bankstrata.plans.lakehouse import Lakehouse
from bankstrata.plans.silver.backfill import MissingBronzeFilesError, backfill_silver
from bankstrata.plans.silver.handover import CsvKpiReport
from bankstrata.plans.silver.loads import SilverLoad
from bankstrata.plans.silver.reloads import (
    branches_keyed_reload,
    reload_linked_accounts,
)
from bankstrata.sources.tables import BatchTable
from tests.archives import csv_text, write_archive, write_bronze_folder, write_file
from tests.compare import assert_rows_equal


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


@pytest.fixture
def new_load(spark, tmp_path):
    """Return a factory for loads that start from persisted state only, simulating a job restart."""
    dirs = [f"{tmp_path}/{name}" for name in ("bronze", "silver", "checkpoints")]
    return lambda feed, **options: SilverLoad(spark, feed, *dirs, **options)


@pytest.fixture
def deliver(tmp_path):
    def write_bronze_file(feed, file_name, modified_at, *lines):
        write_file(
            tmp_path / "bronze" / feed.name / file_name,
            csv_text(feed, *lines),
            modified_at,
        )

    return write_bronze_file


@pytest.mark.parametrize("silver_format", ["parquet", "csv"])
def test_each_batch_is_cleaned_independently(new_load, deliver, silver_format):
    load = new_load(ACCOUNTS, silver_format=silver_format)
    deliver(ACCOUNTS, "a.csv", day(1), "A1,C1,Savings", "A2,C1,", "A2,C1,", ",C1,")
    deliver(ACCOUNTS, "b.csv", day(3), "A3,C1,Current", "A2,C1,")
    first_report = load.run(day(2))
    second_report = load.run(day(4))

    assert (first_report.checkpoint_before, second_report.checkpoint_before) == (
        None,
        day(2),
    )
    assert (
        first_report.null_counts["account_type"]
        == load.table.note(1)["null_counts"]["account_type"]
        == 1
    )
    account_type_nulls = load.null_report().filter("column_name = 'account_type'")
    assert_rows_equal(
        account_type_nulls, [(1, "account_type", 2, 1), (2, "account_type", 2, 1)]
    )
    assert_rows_equal(
        load.read_silver().select("account_id", "account_type", "run_no"),
        [
            ("A1", "Savings", 1),
            ("A2", "Savings", 1),
            ("A2", "Current", 2),
            ("A3", "Current", 2),
        ],
    )


def test_run_without_files_advances_checkpoint_and_writes_no_data(
    new_load, deliver, tmp_path
):
    (tmp_path / "bronze").mkdir()
    load = new_load(ACCOUNTS)
    assert load.run(day(1)).null_counts is None
    assert load.checkpoints.read("accounts").last_run == day(1)
    assert load.read_silver().isEmpty() and not (tmp_path / "silver").exists()

    deliver(ACCOUNTS, "a.csv", None, "A1")
    load.run()
    assert_rows_equal(load.read_silver().select("account_id", "run_no"), [("A1", 2)])


def test_missing_bronze_directory_raises_without_advancing_checkpoint(new_load):
    load = new_load(ACCOUNTS)
    with pytest.raises(FileNotFoundError, match="bronze"):
        load.run(day(1))
    assert load.checkpoints.read("accounts").last_run is None


def test_load_succeeds_when_all_rows_are_filtered_out(new_load, deliver):
    deliver(ACCOUNTS, "a.csv", day(1), ",C1,Savings")
    load = new_load(ACCOUNTS.with_null_limits({"balance": 0}))
    report = load.run(day(1))
    assert (report.row_count, report.null_counts) == (
        0,
        dict.fromkeys(ACCOUNTS.columns, 0),
    )
    assert load.read_silver().isEmpty()


def test_batch_exceeding_null_limit_is_rejected_until_file_is_fixed(new_load, deliver):
    load = new_load(TRANSACTIONS.with_null_limits({"amount": 0.5}))
    deliver(TRANSACTIONS, "a.csv", day(1), "T1,A1,fee,debit,,$1", "T2,A1,fee,debit,,$2")
    with pytest.raises(NullLimitExceededError, match="amount is null in 2 of 2"):
        load.run(day(1))
    assert (
        load.read_silver().isEmpty()
        and load.checkpoints.read("transactions").last_run is None
    )

    deliver(TRANSACTIONS, "a.csv", day(2), "T1,A1,fee,debit,,1", "T2,A1,fee,debit,,$2")
    assert load.run(day(2)).row_count == 2
    assert_rows_equal(
        load.read_silver().select("amount", "run_no"), [(1.0, 1), (None, 1)]
    )


@pytest.mark.parametrize("other_options", [{"strict": True}, {"silver_format": "csv"}])
def test_batch_with_incompatible_schema_or_format_is_rejected(
    new_load, deliver, other_options
):
    for run_no in (1, 2):
        deliver(CUSTOMERS, f"{run_no}.csv", day(run_no), "C1,,,,2000000001")
    new_load(CUSTOMERS).run(day(1))
    with pytest.raises(ValueError, match="cannot take"):
        new_load(CUSTOMERS, **other_options).run(day(2))
    assert new_load(CUSTOMERS).run(day(2)).row_count == 1


def test_reuploaded_file_is_appended_again(new_load, deliver):
    for run_no in (1, 2):
        deliver(BRANCHES, "same.csv", day(run_no), "B1,a,b,c")
        new_load(BRANCHES).run(day(run_no))
    assert_rows_equal(
        new_load(BRANCHES).read_silver(),
        [("B1", "A", "b", "C", 1), ("B1", "A", "b", "C", 2)],
    )


@pytest.mark.parametrize(
    ("part", "step", "expected"),
    [
        ("table", "stage", [(1, "DEBIT", 1, 1.0), (2, "DEBIT", 2, 110.0)]),
        ("table", "publish", [(1, "DEBIT", 1, 1.0), (2, "DEBIT", 2, 110.0)]),
        (
            "checkpoints",
            "advance",
            [(1, "DEBIT", 1, 1.0), (2, "DEBIT", 1, 10.0), (3, "DEBIT", 1, 100.0)],
        ),
    ],
)
def test_rows_are_loaded_exactly_once_after_failure_at_any_step(
    new_load, deliver, part, step, expected
):
    deliver(TRANSACTIONS, "a.csv", day(1), "T1,A1,fee,debit,,1")
    new_load(TRANSACTIONS).run(day(1))

    deliver(TRANSACTIONS, "b.csv", day(2), "T2,A1,fee,debit,,10")
    failing_load = new_load(TRANSACTIONS)
    with patch.object(
        getattr(failing_load, part), step, side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        failing_load.run(day(2))
    assert failing_load.checkpoints.read("transactions").last_run == day(1)

    deliver(TRANSACTIONS, "c.csv", day(3), "T3,A1,fee,debit,,100")
    restarted_load = new_load(TRANSACTIONS)
    restarted_load.run(day(3))
    assert_rows_equal(
        transaction_totals_per_run(restarted_load.read_silver()), expected
    )


def test_backfill_replaces_single_run_and_is_reversible(
    spark, new_load, deliver, tmp_path
):
    def backfill(**options):
        backfill_silver(
            spark,
            TRANSACTIONS,
            f"{tmp_path}/bronze",
            f"{tmp_path}/silver",
            range(2, 3),
            **options,
        )

    def read_silver():
        return load.read_silver().select("transaction_id", "run_no")

    load = new_load(TRANSACTIONS)
    all_rows = [("T1", 1), ("T2", 2), ("T3", 3)]
    for run_no in (1, 2, 3):
        deliver(TRANSACTIONS, f"{run_no}.csv", day(run_no), f"T{run_no},A1,fee,debit,,")
        load.run(day(run_no))
    other_files = set(read_silver().inputFiles()) - {
        file for file in read_silver().inputFiles() if "run_no=2" in file
    }

    with patch.object(
        BatchTable, "publish", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        backfill(strict=True)
    assert_rows_equal(read_silver(), all_rows)
    backfill(strict=True)
    assert_rows_equal(read_silver(), all_rows[::2])
    assert other_files < set(read_silver().inputFiles()) and load.checkpoints.read(
        "transactions"
    ).last_run == day(3)
    backfill()
    assert load.run(day(4)).row_count == 0

    deliver(TRANSACTIONS, "2.csv", day(5), "T2,A1,fee,debit,,")
    with pytest.raises(MissingBronzeFilesError):
        backfill()
    assert_rows_equal(read_silver(), all_rows)


def test_incremental_load_appends_to_csv_table_created_by_keyed_reload(
    spark, new_load, deliver, tmp_path
):
    archive = write_archive(
        tmp_path, branches=[{"branch_id": "B1", "bank_name": "\t", "bank_city": " a,b"}]
    )
    branches_keyed_reload(spark, archive, f"{tmp_path}/silver", "plain-csv")
    deliver(BRANCHES, "a.csv", day(1), 'B1,\t,," a,b"')
    new_load(BRANCHES, silver_format="plain-csv").run(day(1))
    expected = [("B1", None, None, "A,b", 1), ("B1", None, None, "A,B", 2)]
    assert_rows_equal(
        spark.read.csv(f"{tmp_path}/silver/branches", header=True), expected
    )


def test_reload_and_incremental_loads_can_share_silver_table(
    spark, new_load, deliver, tmp_path
):
    write_bronze_folder(tmp_path / "bronze", day(1))
    new_load(ACCOUNTS).run(day(1))
    source_dirs = [
        f"{tmp_path}/bronze/{name}" for name in ("accounts", "customers", "branches")
    ]
    reload_linked_accounts(spark, *source_dirs, f"{tmp_path}/silver")
    deliver(ACCOUNTS, "later.csv", day(2), "A2,C1,Savings,1")
    new_load(ACCOUNTS).run(day(2))

    balances = (
        new_load(ACCOUNTS)
        .read_silver()
        .filter("account_id = 'A2'")
        .select("run_no", "balance")
    )
    assert_rows_equal(
        balances, [(1, Decimal("0.00")), (2, Decimal("12.50")), (3, Decimal("1.00"))]
    )


@pytest.mark.parametrize("silver_format", ["parquet", "csv"])
def test_pipeline_builds_gold_and_rerun_is_idempotent(spark, tmp_path, silver_format):
    write_bronze_folder(tmp_path / "bronze", day(1))
    silver = [
        ("accounts", 2, 100.0),
        ("branches", 2, 2.0),
        ("credits", 1, 12000.0),
        ("customers", 2, 1.0),
    ]
    silver += [("loans", 1, 9000.0), ("transactions", 3, 37.0)]
    gold = [
        ("kpi_account_mix", 2, 2.0),
        ("kpi_accounts_per_branch", 1, 2.0),
        ("kpi_accounts_per_customer", 2, 2.0),
    ]
    gold += [("kpi_customer_transactions", 1, 37.0), ("kpi_debt_to_income", 1, 0.5)]

    for run_day in (2, 3):
        lakehouse = Lakehouse(spark, str(tmp_path), silver_format=silver_format)
        assert [report.table_name for report in lakehouse.run(day(run_day))] == list(
            FEEDS
        )
        assert_rows_equal(
            lakehouse.control_totals(),
            [("silver", *row) for row in silver] + [("gold", *row) for row in gold],
        )
    if silver_format == "csv":
        report = CsvKpiReport(spark, f"{tmp_path}/silver")
        assert_rows_equal(report.summary(), gold)
        assert all(file.endswith(".parquet") for file in report.summary().inputFiles())
        assert_rows_equal(
            report.preview("kpi_accounts_per_customer", 1), [(1, "Ann Vale", 1)]
        )


def test_strict_pipeline_preserves_cents_and_drops_incomplete_rows(spark, tmp_path):
    write_bronze_folder(tmp_path / "bronze", day(1))
    lakehouse = Lakehouse(spark, str(tmp_path), strict=True)
    lakehouse.run()
    totals = {
        row.table_name: (row.row_count, row.money_total)
        for row in lakehouse.money_totals().collect()
    }
    assert len(totals) == 11
    assert (totals["accounts"], totals["branches"]) == ((2, 112.5), (1, None))
    assert (
        totals["transactions"]
        == totals["kpi_customer_average_transaction"]
        == (2, 30.0)
    )


def test_strict_pipeline_bounds_task_count_for_many_small_files(spark, tmp_path):
    write_bronze_folder(tmp_path / "bronze", day(1))
    for i in range(3000):
        record = f"M{i},A0,Fee,Debit,2025-01-01 00:00:00,1"
        write_file(
            tmp_path / f"bronze/transactions/small-{i}.csv",
            csv_text(TRANSACTIONS, record),
            day(1),
        )
    lakehouse = Lakehouse(spark, str(tmp_path), strict=True)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "many-files")
    try:
        lakehouse.run()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many-files"))
    stages = [
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= max(
        32, 2 * sc.defaultParallelism
    )
    assert lakehouse.read_silver()["transactions"].selectExpr(
        "count(*)", "sum(amount)"
    ).first() == (3002, 3030.0)


def test_gold_is_not_written_when_silver_load_fails(spark, tmp_path):
    write_bronze_folder(tmp_path / "bronze", day(1))
    lakehouse = Lakehouse(spark, str(tmp_path))
    with patch.object(
        lakehouse.loads["loans"], "run", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        lakehouse.run()
    assert lakehouse.read_silver()["accounts"].count() == 2
    assert not (tmp_path / "gold").exists()
