"""Tests for bronze readers and checkpoints. All file contents, including malformed lines, are synthetic."""

import random
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest

from bankstrata.feeds import ACCOUNTS, BRANCHES, CREDITS, CUSTOMERS, TRANSACTIONS
from bankstrata.plans.bronze.archiving import snapshot_raw_files
from bankstrata.plans.bronze.file_audits import malformed_line_quarantine
from bankstrata.plans.bronze.intake import list_changed_files, register_new_files
from bankstrata.sources import scans
from bankstrata.sources.bronze import read_feed, read_increment
from bankstrata.sources.checkpoints import (
    Checkpoint,
    CheckpointStore,
    read_legacy_checkpoints,
)
from bankstrata.sources.csv_files import (
    export_csv,
    read_by_header,
    read_export,
    read_inferred,
)
from bankstrata.sources.filesystem import Folder
from bankstrata.sources.listing import list_files
from tests.archives import NAN, csv_text, write_archive, write_file
from tests.compare import assert_rows_equal, table_rows

LAST_RUN = datetime(2025, 1, 5, 6)
THIS_RUN = datetime(2025, 1, 30)
TICK = timedelta(milliseconds=1)


@pytest.fixture
def bronze(tmp_path):
    return tmp_path / "bronze layer"


@pytest.fixture
def new_paths(bronze):
    """Populate the bronze folder with branch files and unrelated files, and return the paths in the increment."""
    in_window = {
        "branches/new.csv": LAST_RUN + TICK,
        "branches/2025/01/30/on time (1)+%41.csv": THIS_RUN,
        "branches/day=2/last_run/nested.csv": THIS_RUN,
        **{
            f"branches/{name}": THIS_RUN
            for name in ("_x.csv", ".x.csv", "_late/x.csv", "_day=3/x.csv")
        },
    }
    out_of_window = {
        "branches/edge.csv": LAST_RUN,
        "branches/_edge.csv": LAST_RUN,
        "branches/next.csv": THIS_RUN + TICK,
    }
    ignored_paths = [
        "branches/a.json",
        "branches/b.CSV",
        "branches/c.csv.tmp",
        "branches/last_run/d.csv",
    ]
    ignored_paths.append("branches_old/e.csv")
    for path, modified_at in (
        in_window | out_of_window | dict.fromkeys(ignored_paths, THIS_RUN)
    ).items():
        write_file(bronze / path, csv_text(BRANCHES, "B1,a,b,c"), modified_at)
    return list(in_window)


@pytest.mark.parametrize("listed_by_tasks", [True, False])
def test_increment_excludes_checkpoint_time_and_includes_run_start(
    spark, bronze, new_paths, monkeypatch, listed_by_tasks
):
    monkeypatch.setattr(Folder, "opens_with_arrow", lambda _: listed_by_tasks)
    increment = read_increment(spark, str(bronze), BRANCHES, LAST_RUN, THIS_RUN)
    assert_rows_equal(increment.rows.select("path"), zip(new_paths))
    assert increment.next_checkpoint == THIS_RUN


def test_increment_scans_only_folders_with_new_files(spark, bronze):
    for folder, modified_at in {
        "2024/12": LAST_RUN,
        "2025/[01]": THIS_RUN,
        "2025/[01]/late": THIS_RUN,
    }.items():
        write_file(
            bronze / f"branches/{folder}/a.csv", csv_text(BRANCHES, folder), modified_at
        )
    increment_df = read_increment(spark, str(bronze), BRANCHES, LAST_RUN, THIS_RUN).rows
    assert len(increment_df.inputFiles()) == 2
    assert_rows_equal(
        increment_df.select("branch_id"), zip(["2025/[01]", "2025/[01]/late"])
    )
    assert read_increment(spark, str(bronze), BRANCHES, THIS_RUN).rows.isEmpty()


def test_many_small_files_are_packed_before_query_planning(spark, bronze):
    for i in range(1200):
        write_file(bronze / f"branches/{i % 3}/{i}.csv", csv_text(BRANCHES, f"B{i}"))
    df = read_feed(spark, str(bronze), BRANCHES)
    assert len(df.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert_rows_equal(df.select("branch_id"), [(f"B{i}",) for i in range(1200)])


@pytest.mark.parametrize("packed_bytes", [0, 1000])
def test_file_packing_preserves_increment_bounds(
    spark, bronze, new_paths, monkeypatch, packed_bytes
):
    monkeypatch.setattr(scans, "_MAX_PLANNED_FILES", 0)
    monkeypatch.setattr(scans, "_MAX_PACKED_BYTES", packed_bytes)
    assert_rows_equal(
        read_increment(spark, str(bronze), BRANCHES, LAST_RUN, THIS_RUN).rows.select(
            "path"
        ),
        zip(new_paths),
    )


def test_packed_read_matches_direct_scan(spark, bronze, tmp_path, monkeypatch):
    rng = random.Random(1)
    tokens = [
        *',,,""\\ \t\n\n\r#\0a1é\ufeff\ufffe\uffff\u2028',
        "\r\n",
        '\n{"Customer_id": "C1"}\n',
    ]
    tokens = [b"\xff", b"\xe2\x82", *(token.encode() for token in tokens)]
    for i in range(120):
        prefix = rng.choice(
            ["", "\ufeff", "\ufeff\n", "a,b\n", " \nb,a\n2025-01-05T06:00:00Z\n"]
        ).encode()
        content = prefix + b"".join(rng.choices(tokens, k=i))
        for path in (
            f"branches/{i}.csv",
            f"credits/{i}.json",
            f"loans/last_run/{i}.csv",
        ):
            (bronze / path).parent.mkdir(parents=True, exist_ok=True)
            (bronze / path).write_bytes(content)

    def read_all_sources(archive_name: str) -> list:
        feed_dfs = [
            read_increment(spark, str(bronze), feed, None).landed_rows
            for feed in (BRANCHES, CREDITS)
        ]
        by_header_df = read_by_header(spark, str(bronze), "branches", ["a", "b"])
        snapshot_df = snapshot_raw_files(
            spark, str(bronze), f"{tmp_path}/{archive_name}"
        )
        snapshot_df = snapshot_df.selectExpr(
            "path", "unix_millis(timestamp(modified_at))", "hex(content)"
        )
        return [
            *feed_dfs,
            by_header_df,
            read_legacy_checkpoints(spark, str(bronze)),
            snapshot_df,
        ]

    scanned_rows = [table_rows(df.toArrow()) for df in read_all_sources("scanned")]
    monkeypatch.setattr(scans, "_MAX_PLANNED_FILES", 0)
    for packed_df, expected in zip(read_all_sources("packed"), scanned_rows):
        assert_rows_equal(packed_df, expected)


def test_list_changed_files_returns_increment_files_and_empty_files(
    spark, bronze, new_paths, tmp_path
):
    write_file(bronze / "loans/empty.csv", "", LAST_RUN)
    CheckpointStore(spark, f"{tmp_path}/state").advance("branches", LAST_RUN)
    changed_df = list_changed_files(spark, str(bronze), f"{tmp_path}/state", THIS_RUN)
    size = (bronze / new_paths[0]).stat().st_size
    expected = [("branches", path, size) for path in new_paths] + [
        ("loans", "loans/empty.csv", 0)
    ]
    assert_rows_equal(changed_df.drop("modified_at"), expected)


def test_each_new_file_is_registered_exactly_once(spark, bronze, new_paths, tmp_path):
    folders = (str(bronze), f"{tmp_path}/state", f"{tmp_path}/manifest")
    runs_df = register_new_files(spark, *folders, LAST_RUN).union(
        register_new_files(spark, *folders, THIS_RUN)
    )
    assert runs_df.count() == 12
    assert_rows_equal(
        runs_df.filter("table_name IN ('branches', 'loans')"),
        [
            (1, "branches", None, 2, LAST_RUN),
            (1, "loans", None, 0, LAST_RUN),
            (2, "branches", LAST_RUN, len(new_paths), THIS_RUN),
            (2, "loans", LAST_RUN, 0, THIS_RUN),
        ],
    )


def test_registration_interrupted_before_checkpointing_is_not_repeated(
    spark, bronze, new_paths, tmp_path
):
    folders = (str(bronze), f"{tmp_path}/state", f"{tmp_path}/manifest")
    with patch.object(
        CheckpointStore, "advance", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        register_new_files(spark, *folders, LAST_RUN)
    retry_df = register_new_files(spark, *folders, THIS_RUN)
    assert_rows_equal(
        retry_df.filter("table_name = 'branches'"),
        [(2, "branches", LAST_RUN, len(new_paths), THIS_RUN)],
    )


@pytest.mark.parametrize("spread_levels", [0, 2])
def test_list_files_is_recursive(spark, bronze, spread_levels):
    paths = ["top", "a/é", "a/b/one", "a/b/c/d/two"]
    for path in paths:
        write_file(bronze / path, "é", THIS_RUN + TICK)
    assert_rows_equal(
        list_files(spark, str(bronze), spread_levels=spread_levels),
        [(p, THIS_RUN + TICK, 2) for p in paths],
    )


def test_missing_feed_folder_returns_empty_dataframe_with_schema(spark, bronze):
    df = read_feed(spark, str(bronze), ACCOUNTS)
    assert df.isEmpty() and dict(df.dtypes)["balance"] == "int"


def test_unparseable_fields_become_null_without_dropping_rows(spark, bronze):
    lines = [
        "",
        "  ",
        "any,header",
        "A1,,x,12.50",
        r'A2," C,\"2\"",x,7,a,b,c,extra',
        "\t",
        "AccountId,CustomerID",
    ]
    write_file(bronze / "accounts/a.csv", "\r\n".join(lines))
    columns = ["account_id", "customer_id", "balance"]
    header = ("AccountId", "CustomerID", None)
    assert_rows_equal(
        read_feed(spark, str(bronze), ACCOUNTS)[columns],
        [("A1", None, None), ("A2", ' C,"2"', 7), header],
    )
    strict_df = read_feed(spark, str(bronze), ACCOUNTS.strict())
    assert_rows_equal(
        strict_df.select("balance"), zip([Decimal("12.50"), Decimal("7.00"), None])
    )


def test_only_strict_schema_preserves_long_phone_numbers_and_leading_zeros(
    spark, bronze
):
    write_file(
        bronze / "customers/a.csv",
        csv_text(CUSTOMERS, "C1,,,,5550001234", "C2,,,,0001234567"),
    )
    assert_rows_equal(
        read_feed(spark, str(bronze), CUSTOMERS).select("customer_phone"),
        zip([None, 1234567]),
    )
    strict_df = read_feed(spark, str(bronze), CUSTOMERS.strict())
    assert_rows_equal(
        strict_df.select("customer_phone"), zip(["5550001234", "0001234567"])
    )


def test_feed_supports_custom_timestamp_format(spark, bronze):
    write_file(
        bronze / "transactions/a.csv",
        csv_text(TRANSACTIONS, "T1,,,,3/10/2024 02:30,1", "T2,,,,soon,1"),
    )
    feed = replace(TRANSACTIONS, timestamp_format="M/d/yyyy HH:mm")
    assert_rows_equal(
        read_feed(spark, str(bronze), TRANSACTIONS).select("transaction_date"),
        zip([None, None]),
    )
    timestamps_df = read_feed(spark, str(bronze), feed).select("transaction_date")
    assert_rows_equal(timestamps_df, zip([datetime(2024, 3, 10, 2, 30), None]))


def test_json_keys_match_exactly_and_malformed_lines_become_null_rows(spark, bronze):
    lines = [
        '{"Tax Liens": 1, "Credit Score": "712", "Customer_id": "C1", "Bureau": {"Tax Liens": 9}}',
        '{"customer_id": "C2", "Credit Score": "NaN"}',
        " ",
        '{"Customer_id": "C3", "Credit Sc',
    ]
    write_file(bronze / "credits/a.json", "\n".join(lines))
    columns = ["customer_id", "credit_score", "tax_liens"]
    common_rows = [("C1", None, 1.0), (None, None, None)]
    assert_rows_equal(
        read_feed(spark, str(bronze), CREDITS)[columns],
        [*common_rows, (None, NAN, None)],
    )
    assert_rows_equal(
        read_feed(spark, str(bronze), CREDITS.strict())[columns],
        [*common_rows, (None, None, None)],
    )


@pytest.mark.parametrize(
    "feed", [CREDITS, CREDITS.strict()], ids=["standard", "strict"]
)
def test_reader_and_quarantine_agree_on_malformed_json_lines(
    spark, bronze, tmp_path, feed
):
    record = '{"Customer_id": "C1"}'
    invalid = [
        f"{record} junk",
        f"{record},",
        record * 2,
        f"[{record},{record}]",
        "[]",
        f"{record},{record}",
        "null",
    ]
    files = [
        (f"credits/{i}.json", THIS_RUN, line)
        for i, line in enumerate([*invalid, f" {record}\t"])
    ]
    for path, _, line in files:
        write_file(bronze / path, line)
    null_rows = [(path, None) for path, _, _ in files[:-1]]
    assert_rows_equal(
        read_feed(spark, str(bronze), feed)["path", "customer_id"],
        [*null_rows, (files[-1][0], "C1")],
    )
    assert_rows_equal(
        malformed_line_quarantine(spark, write_archive(tmp_path, files)).selectExpr(
            "path", "NULL"
        ),
        null_rows,
    )


def test_read_by_header_uses_per_file_headers_across_splits(spark, bronze, set_conf):
    set_conf({"spark.sql.files.maxPartitionBytes": 256})
    write_file(
        bronze / "loans/a.csv",
        "\n".join(["", "Monthly Debt,Channel,Loan_id", *[" 5,web,L1"] * 100, "6"]),
    )
    write_file(bronze / "loans/_b.csv", "\ufeffLOAN_ID,loan_id\nL2,second\n")
    expected = [("loans/a.csv", "L1", " 5")] * 100 + [
        ("loans/a.csv", None, "6"),
        ("loans/_b.csv", "L2", None),
    ]
    assert_rows_equal(
        read_by_header(spark, str(bronze), "loans", ["loan_id", "monthly_debt"]),
        expected,
    )


def test_schema_inference_types_measures_but_keeps_ids_and_dates_as_strings(
    spark, bronze
):
    write_file(
        bronze / "dump.csv",
        "Balance,ACCOUNTID,account_created,Visits\n12.50,007,2020-01-05,3\n",
    )
    df = read_inferred(spark, f"{bronze}/dump.csv", ACCOUNTS)
    assert df.columns == ["balance", "account_id", "account_created", "Visits"]
    assert_rows_equal(df, [(12.5, "007", "2020-01-05", 3)])


def test_export_csv_appends_without_modifying_existing_files(spark, frame, tmp_path):
    export_csv(frame("a string, n int", [(" x\t", 1)]), str(tmp_path))
    first_files = {path: path.read_bytes() for path in tmp_path.glob("*.csv")}
    export_csv(frame("a string, n int", [('y,"\nz', 2), (" ", 3)]), str(tmp_path))
    assert first_files == {path: path.read_bytes() for path in first_files}
    assert_rows_equal(
        read_export(spark, str(tmp_path)), [("x", "1"), ('y,"\nz', "2"), (None, "3")]
    )


def test_checkpoint_is_monotonic(spark, tmp_path):
    store = CheckpointStore(spark, f"{tmp_path}/state")
    assert store.read("loans") == Checkpoint(None, 0)
    store.advance("loans", THIS_RUN)
    store.advance("loans", LAST_RUN)
    assert store.read("loans") == Checkpoint(THIS_RUN, 2)
    assert store.last_runs(["loans", "accounts"]) == {
        "loans": THIS_RUN,
        "accounts": None,
    }
    history_df = spark.read.json(store.root).select(
        "table_name", "run_no", "started_at"
    )
    assert_rows_equal(
        history_df,
        [("loans", 1, THIS_RUN.isoformat()), ("loans", 2, LAST_RUN.isoformat())],
    )


def test_legacy_checkpoints_can_be_migrated(spark, bronze, tmp_path):
    write_file(
        bronze / "loans/last_run/.a.csv", "last_run\n2025-01-05T06:00:00.000Z\nnever\n"
    )
    write_file(bronze / "loans/last_run/older/b.csv", "last_run\n2024-12-08T06:00:00\n")
    write_file(bronze / "loans/2025/last_run/c.csv", "last_run\n2030-01-01T00:00:00Z\n")
    write_file(bronze / "cards/last_run/empty.csv", "")
    legacy_df = read_legacy_checkpoints(spark, str(bronze))
    assert_rows_equal(legacy_df, [("loans", 2, LAST_RUN), ("cards", 1, None)])

    store = CheckpointStore(spark, f"{tmp_path}/state")
    store.adopt(legacy_df)
    assert store.last_runs(["loans", "cards"]) == {"loans": LAST_RUN, "cards": None}
