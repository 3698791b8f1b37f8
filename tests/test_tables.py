"""Tests for table storage: lossless round trips, atomic commits and retries."""

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.feeds import TRANSACTIONS
from bankstrata.plans.silver.compaction import (
    RowCountMismatchError,
    compact_by_month,
    summarize_monthly_partitions,
)
from bankstrata.sources.archive import read_archive
from bankstrata.sources.filesystem import Folder
from bankstrata.sources.tables import BatchTable, SnapshotTable, open_table
from tests.archives import INF, NAN
from tests.compare import assert_rows_equal, run_sql, table_rows

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def make_failing_df(spark) -> DataFrame:
    """Return a DataFrame whose write fails after some tasks have succeeded."""
    return spark.range(100).select(
        F.when(F.col("id") < 99, 7).otherwise(F.raise_error("lost")).alias("n")
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_round_trip_preserves_values(spark, frame, tmp_path, file_format):
    strings = [
        None,
        "",
        " ",
        " a\t",
        'q"q',
        "a,b\\",
        "two\nlines",
        "cr\r\nlf",
        "#",
        "null",
        "\xa0é",
    ]
    doubles = [NAN, -INF, 0.1 + 0.2, None]
    amount = Decimal("-0.50")
    rows = [
        (text, doubles[n % 4], datetime(2024, 3, 10, 2, 30, 0, n), amount)
        for n, text in enumerate(strings)
    ]
    rows.append((None, None, None, None))
    table = BatchTable(spark, str(tmp_path), file_format=file_format)
    table.append(frame("s string, x double, t timestamp_ntz, d decimal(10,2)", rows))
    assert_rows_equal(table.read(), [(*row, 1) for row in rows])


def test_batch_number_is_published_only_once(spark, frame, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(frame("n int", [(1,)]), 3)
    table.append(frame("n int", [(2,)]), 3)
    table.append(frame("n int", [(3,)]))
    with pytest.raises(FileExistsError):
        table.publish(table.stage(frame("n int", [(4,)]), 4))
    assert_rows_equal(table.read(), [(1, 3), (3, 4)])
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(1, 3), (3, 4)])


@pytest.mark.parametrize("renames", [True, False])
def test_uncommitted_batch_leaves_orphan_folder_invisible_to_readers(
    spark, frame, tmp_path, monkeypatch, renames
):
    monkeypatch.setattr(Folder, "renames_atomically", lambda _: renames)
    table = BatchTable(spark, str(tmp_path), "batch_no")
    table.append(frame("n int", [(1,)]))
    uncommitted_batch = table.stage(frame("n int", [(2,)]), 2)
    assert_rows_equal(table.read(), [(1, 1)])
    table.append(frame("n int", [(2,)]))
    assert_rows_equal(open_table(spark, str(tmp_path)).read(), [(1, 1), (2, 2)])
    assert table.leftover_folders() == [f"{tmp_path}/{uncommitted_batch.folder}"]
    assert (tmp_path / "batch_no=2").exists() == renames


def test_batch_replacement_applies_on_commit_and_is_exposed_by_next_append(
    spark, frame, tmp_path
):
    table = BatchTable(spark, str(tmp_path))
    for batch_no in (1, 2):
        table.append(frame("n int", [(batch_no,)]))
    with patch.object(table, "expose", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        table.publish(table.stage(frame("n int", [(10,)]), 1), replace=True)
    assert_rows_equal(table.read(), [(10, 1), (2, 2)])
    table.append(frame("n int", [(3,)]))
    for df in (table.read(), spark.read.parquet(str(tmp_path))):
        assert_rows_equal(df, [(10, 1), (2, 2), (3, 3)])
    assert_rows_equal(spark.read.parquet(*table.leftover_folders()), [(1,)])


def test_direct_parquet_read_cannot_mix_snapshot_versions(spark, frame, tmp_path):
    for version in (1, 2):
        SnapshotTable(spark, str(tmp_path)).overwrite(frame("n int", [(version,)]))
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_reads_before_and_after_append_are_isolated_in_one_query(
    spark, frame, tmp_path
):
    table = BatchTable(spark, str(tmp_path))
    count_dfs = []
    for _ in range(2):
        table.append(frame("n int", [(7,)]))
        count_dfs.append(table.read().groupBy("n").count())
    assert_rows_equal(count_dfs[0].union(count_dfs[1]), [(7, 1), (7, 2)])


@pytest.mark.parametrize("kind", [BatchTable, SnapshotTable])
def test_reading_missing_table_requires_schema(spark, frame, tmp_path, kind):
    table = kind(spark, f"{tmp_path}/absent")
    assert table.read(frame("n int", []).schema).isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_leaves_previous_version_readable(spark, frame, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.overwrite(frame("n int", [(1,)]))
    # Two stages read the changes. If both fail concurrently, Spark wraps the failures in a single Py4JJavaError.
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.merge(make_failing_df(spark), ["n"], lambda df: df, 2)
    assert_rows_equal(table.read(), [(1,)])
    table.merge(frame("n int", [(2,)]), ["n"], lambda df: df, 2)
    assert_rows_equal(table.read(), [(1,), (2,)])


def test_merge_rewrites_only_affected_partitions(spark, frame, tmp_path):
    def sum_by_month(df):
        return df.groupBy("month").agg(F.sum("n").alias("n"))

    def merge(rows, version):
        table.merge(frame("month date, n long", rows), ["month"], sum_by_month, version)

    table = SnapshotTable(spark, str(tmp_path), "month")
    merge([(MAY, 1), (JUNE, 2), (None, 3)], 1)
    first_version_df = table.read()
    merge([(JUNE, 10), (None, 10)], 3)
    merge([(JUNE, 10), (None, 10)], 3)
    merge([], 4)

    assert_rows_equal(table.read(), [(MAY, 1), (JUNE, 12), (None, 13)])
    assert_rows_equal(first_version_df, [(MAY, 1), (JUNE, 2), (None, 3)])
    assert [path.parts[-3] for path in tmp_path.rglob(f"month={MAY}")] == ["version=1"]
    with pytest.raises(ValueError, match="missing version 2"):
        merge([(MAY, 1)], 2)


def test_overwrite_with_no_rows_clears_partition(spark, frame, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "month")
    table.overwrite(frame("month date, n int", [(MAY, 1), (JUNE, 2)]))
    table.overwrite(frame("month date, n int", []), partitions=[MAY])
    assert_rows_equal(table.read(), [(JUNE, 2)])


def test_folder_is_superseded_when_no_retained_version_references_it(
    spark, frame, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), "month")
    table.overwrite(frame("month date, n int", [(MAY, 1), (JUNE, 1)]))
    for version in (2, 3):
        table.overwrite(
            frame("month date, n int", [(JUNE, version)]), partitions=[JUNE]
        )

    v1_path, v2_path = (
        str(*tmp_path.rglob(f"version={version}/*/month={JUNE}")) for version in (1, 2)
    )
    assert [
        table.superseded_folders(num_retained) for num_retained in (1, 2, 3, 4)
    ] == [[v1_path, v2_path], [v1_path], [], []]
    with pytest.raises(ValueError, match="current version"):
        table.superseded_folders(0)


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, any_archive, tmp_path
):
    transactions_df = read_archive(spark, any_archive, TRANSACTIONS)
    transactions_df.repartition(20).write.parquet(f"{tmp_path}/appended")
    compact_by_month(spark.read.parquet(f"{tmp_path}/appended"), f"{tmp_path}/monthly")

    compacted_df = (
        SnapshotTable(spark, f"{tmp_path}/monthly").read().drop("month_start")
    )
    assert_rows_equal(compacted_df, table_rows(transactions_df.toArrow()))
    summary_sql = """
        SELECT date_trunc('month', transaction_date)::DATE, count(*), count(DISTINCT account_id),
            coalesce(sum(amount) FILTER (isfinite(amount)), 0), 1
        FROM bank_transactions GROUP BY 1
    """
    assert_rows_equal(
        summarize_monthly_partitions(spark, f"{tmp_path}/monthly"),
        table_rows(run_sql(any_archive, summary_sql)),
    )


def test_compaction_splits_large_partition_with_identical_timestamps(spark, tmp_path):
    skewed_df = spark.range(0, 400_000, 1, 40).selectExpr(
        "id", "TIMESTAMP_NTZ '2024-05-05' AS transaction_date"
    )
    compact_by_month(skewed_df, str(tmp_path))
    files_df = (
        SnapshotTable(spark, str(tmp_path))
        .read()
        .select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    rows_per_file = [row["count"] for row in files_df.collect()]
    assert sum(rows_per_file) == 400_000 and max(rows_per_file) < 100_000


def test_compaction_does_not_commit_on_row_count_mismatch(
    spark, feed_rows, tmp_path, monkeypatch
):
    transactions_df = feed_rows(TRANSACTIONS, {"transaction_id": "T1"})
    monkeypatch.setattr(transactions_df, "count", lambda: 2)
    with pytest.raises(RowCountMismatchError):
        compact_by_month(transactions_df, str(tmp_path))
    assert SnapshotTable(spark, str(tmp_path)).version() == 0
