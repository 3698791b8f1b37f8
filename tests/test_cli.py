"""Tests for the CLI, run in the shared test Spark session."""

import shutil
from datetime import datetime

import pytest

from bankstrata.cli import main
from bankstrata.feeds import FEEDS
from bankstrata.plans.catalog import JOBS
from bankstrata.plans.incremental import NullLimitExceededError
from bankstrata.sources.tables import SnapshotTable
from tests.archives import write_bronze_folder, write_file


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Run a CLI command and return its stdout. ``@`` expands to a temporary directory with a bronze layer."""
    write_bronze_folder(tmp_path / "bronze", datetime(2025, 1, 1))

    def run_command(command: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_jobs_lists_every_job_with_description(run):
    lines = run("jobs").splitlines()
    assert [line.partition(":")[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_then_report_over_csv_silver(run):
    assert "kpi_debt_to_income" in run("run @ --silver-format csv")
    assert "VALE BANK VEL" in run("report --silver @/silver")


def test_export_uses_declared_column_names_and_is_readable_by_report(run, tmp_path):
    run("run @")
    run("export @ @/handover")
    (file,) = tmp_path.glob("handover/branches/*.csv")
    assert file.read_text().startswith(
        "BranchId,Bank_Name,Branch_Registration,Bank_city\nB1,VALE BANK,R1,VEL\n"
    )
    assert "VALE BANK VEL" in run("report --silver @/handover")


def test_load_then_compact(run):
    assert "transactions/first.csv" in run(
        "pending --bronze @/bronze --checkpoints @/state"
    )
    assert "DEBIT" in run(
        "load transactions --bronze @/bronze --silver @/silver --checkpoints @/state"
    )
    assert "transactions/first.csv" not in run(
        "pending --bronze @/bronze --checkpoints @/state"
    )
    assert "2025-01-01" in run("compact --silver @/silver --table @/monthly")


def test_publish_then_backfill(run):
    assert "|silver|3 " in run(
        "publish --bronze @/bronze --silver @/silver --gold @/gold --checkpoints @/state"
    )
    assert "UNKNOWN" in run(
        "backfill transactions --bronze @/bronze --silver @/silver --runs 1 1 --strict"
    )
    assert run("show --table @/silver/transactions").count("|T") == 2
    assert run("superseded --table @/silver/transactions").count("run_no=1") == 1


def test_adopted_checkpoints_prevent_reloading_old_files(run, tmp_path):
    write_file(
        tmp_path / "bronze/loans/last_run/a.csv", "last_run\n2025-01-02T00:00:00.000Z\n"
    )
    run("adopt-checkpoints --bronze @/bronze --checkpoints @/state")
    assert "L1" not in run(
        "load loans --bronze @/bronze --silver @/silver --checkpoints @/state"
    )


def test_stream_and_reload(run):
    assert "5550001234" in run(
        "stream customers --strict --bronze @/bronze --silver @/streamed --checkpoints @/state"
    )
    source_args = "--accounts @/bronze/accounts --customers @/bronze/customers --branches @/bronze/branches"
    assert "12.50" in run(f"reload-accounts {source_args} --silver @/silver")


def test_max_nulls_enforces_limit_and_rejects_invalid_arguments(run):
    load_command = "load accounts --bronze @/bronze --silver @/silver --checkpoints @/state --max-nulls"
    with pytest.raises(NullLimitExceededError):
        run(f"{load_command} balance=0.1")
    for invalid_arg in ("balanse=0.1", "balance=10", "balance"):
        with pytest.raises(SystemExit):
            run(f"{load_command} {invalid_arg}")


def test_jobs_and_streams_run_on_archive_built_from_bronze_files(run):
    assert "loans/first.csv" in run("archive --bronze @/bronze --archive @/archive")
    assert "loans/first.csv" in run("capture --bronze @/bronze --archive @/archive")
    assert "VALE BANK VEL" in run("job kpi_accounts_per_branch --archive @/archive")
    assert "|ok" in run("job header_drift_check --archive @/archive")
    assert "|A2" in run(
        "follow current-accounts --archive @/archive --table @/table --checkpoints @/state"
    )


@pytest.mark.parametrize(
    ("result", "value"),
    [("daily-totals", "|2024-"), ("customer-totals", "|C0"), ("loan-credit", "|L0")],
)
def test_follow_streams_from_archive(run, small_archive, tmp_path, result, value):
    for name in (f"{feed.archive_name}.parquet" for feed in FEEDS.values()):
        (tmp_path / name).mkdir()
        shutil.copyfile(f"{small_archive}/{name}", tmp_path / name / "first.parquet")
    assert value in run(
        f"follow {result} --archive @ --table @/table --checkpoints @/state"
    )


@pytest.mark.parametrize("name", ["kpi_accounts_per_branch", "null_profile"])
def test_output_table_is_named_after_job(spark, run, small_archive, tmp_path, name):
    run(f"job {name} --archive {small_archive} --output @/gold")
    assert SnapshotTable(spark, f"{tmp_path}/gold/{name}").read().count() > 20


def test_job_accepts_parameter_overrides(run, small_archive):
    preview_command = f"job transactions_preview --archive {small_archive} --set"
    assert run(f"{preview_command} count=2").count("|T0") == 2
    with pytest.raises(SystemExit):
        run(f"{preview_command} count=two")


def test_rerun_supersedes_previous_snapshot(run, small_archive, tmp_path):
    for _ in range(2):
        run(f"job branches_strict_clean --archive {small_archive} --output @/gold")
    table = f"{tmp_path}/gold/branches_strict_clean"
    assert "|BR0" in run(f"show --table {table}")
    assert (
        run(f"superseded --table {table} --keep-versions 1")
        == f"{str(*tmp_path.rglob('version=1/*'))}\n"
    )
