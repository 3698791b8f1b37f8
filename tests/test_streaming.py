"""Tests for streaming queries across restarts, batch replays and late data. All records are synthetic."""

import uuid
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bankstrata.feeds import CREDITS, LOANS, TRANSACTIONS
from bankstrata.plans.silver.merges import MERGED_TABLES
from bankstrata.runtime import SHUFFLE_PARTITIONS_KEY
from bankstrata.sources.tables import BatchTable
from bankstrata.streaming.bursts import detect_bursts
from bankstrata.streaming.matching import match_loans_to_credits, build_salt_plan
from bankstrata.streaming.merging import merge_stream
from bankstrata.streaming.runner import LateDataError, stream_archive
from bankstrata.streaming.silver import SilverStream, deduplicate_transactions
from bankstrata.streaming.totals import update_customer_totals, keep_daily_totals
from tests.archives import (
    AUTUMN,
    MIDYEAR,
    NAN,
    SPRING,
    archive_table,
    csv_text,
    write_file,
)
from tests.compare import assert_rows_equal, table_rows


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends one file to a feed's archive table and returns a stream of that table."""

    def append_file(feed, *rows):
        folder = tmp_path / f"{feed.archive_name}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            archive_table(feed, rows), folder / f"{uuid.uuid4().hex}.parquet"
        )
        return stream_archive(spark, str(tmp_path), feed, files_per_batch=1)

    return append_file


@pytest.fixture
def folders(tmp_path):
    return f"{tmp_path}/table", f"{tmp_path}/checkpoint"


def run_with_replay(run_stream):
    """Run a stream, inject a failure right after its first publish, and restart it to replay that batch."""
    original_publish = BatchTable.publish

    def publish_and_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise InterruptedError

    with patch.object(BatchTable, "publish", publish_and_fail), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    return run_stream()


def test_each_file_is_ingested_once_regardless_of_modification_time(
    spark, tmp_path, folders
):
    def run_stream():
        stream = SilverStream(spark, TRANSACTIONS, f"{tmp_path}/bronze", *folders)
        stream.run()
        return stream.read_silver()

    def write_bronze_file(name, modified_at, *lines):
        write_file(
            tmp_path / "bronze/transactions" / name,
            csv_text(TRANSACTIONS, *lines),
            modified_at,
        )

    assert run_stream().isEmpty()
    write_bronze_file("a.csv", AUTUMN, "T1,A1, fee ", "T1,A1, fee ")
    write_bronze_file("last_run/state.csv", AUTUMN, "no transaction")
    run_with_replay(run_stream)
    write_bronze_file("copied/b.csv", SPRING, "T2,A1,")
    run_stream()
    silver_df = run_stream().select(
        "transaction_id", "transaction_operation", "arrival_no"
    )
    assert_rows_equal(silver_df, [("T1", "FEE", 1), ("T1", "FEE", 1), ("T2", None, 2)])


def test_imputation_statistics_are_computed_per_arrival_batch(spark, tmp_path, folders):
    stream = SilverStream(spark, CREDITS, f"{tmp_path}/bronze", *folders)
    for batch_index, incomes in enumerate([(10, 30, "null", "null"), (50, "null")]):
        for file_index, income in enumerate(incomes):
            record = f'{{"Customer_id": "C1", "Annual Income": {income}}}'
            write_file(
                tmp_path / f"bronze/credits/{batch_index}-{file_index}.json", record
            )
        stream.run()
    silver_df = stream.read_silver()
    assert_rows_equal(
        silver_df.select("arrival_no", "annual_income"),
        [(1, 10.0), (1, 30.0), (1, 20.0), (2, 50.0), (2, 50.0)],
    )


def test_deduplication_removes_arbitrarily_late_duplicates(arrive, folders):
    dated = {"transaction_id": "T1", "transaction_date": SPRING, "amount": NAN}
    undated = {"amount": 0.0}
    deduplicate_transactions(arrive(TRANSACTIONS, dated, dated, undated), *folders)
    arrive(
        TRANSACTIONS,
        {"transaction_id": "T2", "transaction_date": AUTUMN, "landed_at": AUTUMN},
    )
    stream = arrive(
        TRANSACTIONS,
        dated | {"landed_at": AUTUMN},
        dated | {"amount": 5.0},
        {"amount": -0.0},
    )
    deduped_df = run_with_replay(lambda: deduplicate_transactions(stream, *folders))
    assert_rows_equal(
        deduped_df.select("transaction_id", "amount"),
        [("T1", NAN), ("T1", 5.0), ("T2", None), (None, 0.0)],
    )


def test_deduplication_handles_sentinel_dates(arrive, folders):
    sentinel_dates = [datetime.min, datetime.max]
    for _ in range(2):
        stream = arrive(
            TRANSACTIONS,
            *[{"transaction_date": event_time} for event_time in sentinel_dates],
        )
        assert_rows_equal(
            deduplicate_transactions(stream, *folders).select("transaction_date"),
            zip(sentinel_dates),
        )


def test_late_row_updates_past_daily_total(arrive, folders):
    def make_debit(event_time, amount):
        return {
            "transaction_type": " debit",
            "transaction_date": event_time,
            "amount": amount,
        }

    stream = arrive(
        TRANSACTIONS,
        make_debit(SPRING, -2.0),
        {"transaction_date": AUTUMN, "amount": NAN},
        make_debit(None, 1.0),
    )
    unknown_type_row = (date(2024, 10, 1), "UNKNOWN", 1, 0.0, None)
    assert_rows_equal(
        keep_daily_totals(stream, *folders),
        [(date(2024, 3, 1), "DEBIT", 1, -2.0, -2.0), unknown_type_row],
    )
    stream = arrive(TRANSACTIONS, make_debit(SPRING, 5.0))
    totals_df = run_with_replay(lambda: keep_daily_totals(stream, *folders))
    assert_rows_equal(
        totals_df, [(date(2024, 3, 1), "DEBIT", 2, 3.0, 5.0), unknown_type_row]
    )


@pytest.mark.parametrize("chosen", [None, "3"])
def test_state_partitions_use_default_parallelism_unless_configured(
    spark, set_conf, arrive, folders, chosen
):
    set_conf({SHUFFLE_PARTITIONS_KEY: chosen})
    keep_daily_totals(arrive(TRANSACTIONS, {"transaction_date": SPRING}), *folders)
    state_metadata = spark.read.load(folders[1], "state-metadata").first()
    assert state_metadata.numPartitions == int(
        chosen or spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) == chosen


def test_customer_totals_count_every_row_once(arrive, frame, folders):
    owners_df = frame(
        "account_id string, customer_id string",
        [("A1", "C1"), ("A2", "C1"), ("A3", None)],
    )
    first_row = {"account_id": "A1", "amount": 1.0, "transaction_date": AUTUMN}
    update_customer_totals(
        arrive(TRANSACTIONS, first_row, {"account_id": "gone", "amount": NAN}),
        owners_df,
        *folders,
    )
    late_row = {"account_id": "A2", "amount": 2.0, "transaction_date": SPRING}
    stream = arrive(TRANSACTIONS, late_row, {"account_id": "A3"}, {})
    totals_df = run_with_replay(
        lambda: update_customer_totals(stream, owners_df, *folders)
    )
    assert_rows_equal(totals_df, [("C1", 2, 3.0, AUTUMN), (None, 3, 0.0, None)])


def test_late_row_merges_sessions_across_month_boundary(arrive, folders):
    def at_minute(offset):
        return MIDYEAR + timedelta(minutes=offset)

    def make_rows(account_id, *minutes):
        return [
            {
                "account_id": account_id,
                "transaction_date": at_minute(minute),
                "amount": -1.0,
            }
            for minute in minutes
        ]

    april_offset = -100_000
    stream = arrive(
        TRANSACTIONS,
        *make_rows("A1", -25, -15, 5, 5, 15.001),
        *make_rows("A2", *[april_offset] * 5),
        *make_rows(None, *[0] * 5),
    )
    old_burst = ("A2", at_minute(april_offset), at_minute(april_offset), 5, 5.0)
    assert_rows_equal(detect_bursts(stream, *folders), [old_burst])
    stream = arrive(TRANSACTIONS, *make_rows("A1", -5))
    assert_rows_equal(
        run_with_replay(lambda: detect_bursts(stream, *folders)),
        [old_burst, ("A1", at_minute(-25), at_minute(5), 5, 5.0)],
    )


def test_loans_join_credits_across_batches_within_thirty_days(arrive, folders):
    def make_loan(loan_id, customer_id, landed_at):
        return {
            "loan_id": loan_id,
            "customer_id": customer_id,
            "monthly_debt": 500.0,
            "landed_at": landed_at,
        }

    def make_credit(customer_id, landed_at, income):
        return {
            "customer_id": customer_id,
            "annual_income": income,
            "landed_at": landed_at,
        }

    window_end = SPRING + timedelta(days=30)
    after_window = window_end + timedelta(microseconds=1)
    hot_key_loans = [make_loan(f"B{n}", "busy", SPRING) for n in range(9)]
    loans = arrive(
        LOANS,
        make_loan("L1", "C1", SPRING),
        make_loan(None, "C1", SPRING),
        *hot_key_loans,
    )
    credits = arrive(CREDITS, make_credit("C2", SPRING, 0.0))
    salt_plan = {"loan": {"busy": 8, "C1": 5}, "credit": {"busy": 3}}
    assert match_loans_to_credits(loans, credits, *folders, salt_plan).isEmpty()

    loans = arrive(
        LOANS, make_loan("L2", "C2", window_end), make_loan("L3", "C2", after_window)
    )
    credits = arrive(
        CREDITS,
        make_credit("C1", window_end, 12000.0),
        make_credit("C1", after_window, 1.0),
        *[make_credit("busy", window_end, NAN)] * 2,
    )
    joined_df = match_loans_to_credits(
        loans, credits, *folders, lanes={"credit": {"C1": 8}}
    )
    expected = [("L1", 0.5), ("L2", None)] + [(f"B{n}", None) for n in range(9)] * 2
    assert_rows_equal(joined_df.select("loan_id", "debt_income_ratio"), expected)


def test_join_key_is_salted_only_on_skewed_sides(spark):
    def make_skewed_df(hot_key):
        return spark.range(60_000).selectExpr(
            f"elt(int(id % 3) + 1, '{hot_key}', 'both', string(id)) AS customer_id"
        )

    salt_plan = build_salt_plan(make_skewed_df("borrower"), make_skewed_df("rated"))
    assert salt_plan == {
        "loan": {"borrower": 32, "both": 5},
        "credit": {"rated": 32, "both": 5},
    }


def test_stream_join_evicts_expired_state(spark, arrive, folders):
    for landed_at in (SPRING, AUTUMN):
        row = {"loan_id": "L1", "customer_id": "C1", "landed_at": landed_at}
        joined_df = match_loans_to_credits(
            arrive(LOANS, row), arrive(CREDITS, row), *folders
        )
    assert_rows_equal(
        joined_df.select("loan_landed", "credit_landed"),
        [(SPRING, SPRING), (AUTUMN, AUTUMN)],
    )
    for side in ("left", "right"):
        state_df = spark.read.load(folders[1], "statestore", joinSide=side)
        assert_rows_equal(state_df.select("value.landed_at"), [(AUTUMN,)])


def test_row_behind_watermark_fails_current_and_next_run(arrive, folders):
    def run_join(landed_at):
        row = {"loan_id": "L1", "customer_id": "C1", "landed_at": landed_at}
        return match_loans_to_credits(
            arrive(LOANS, row), arrive(CREDITS, row), *folders
        )

    run_join(AUTUMN)
    for landed_at in (SPRING, AUTUMN):
        with pytest.raises(LateDataError, match="dropped 2 rows"):
            run_join(landed_at)


@pytest.mark.parametrize("table", MERGED_TABLES, ids=lambda table: table.name)
def test_streaming_merge_matches_backfill(
    spark, arrive, folders, awkward_archive, table
):
    rows = pq.read_table(
        f"{awkward_archive}/{table.feed.archive_name}.parquet"
    ).to_pylist()
    merge_stream(
        table,
        arrive(table.feed, *[row for row in rows if row["landed_at"] <= MIDYEAR]),
        *folders,
    )
    stream = arrive(table.feed, *[row for row in rows if row["landed_at"] > MIDYEAR])
    backfill_df = table.catch_up(spark, awkward_archive, None, [MIDYEAR])
    assert_rows_equal(
        run_with_replay(lambda: merge_stream(table, stream, *folders)),
        table_rows(backfill_df.toArrow()),
    )
