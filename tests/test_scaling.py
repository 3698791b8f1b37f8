"""Test the physical plan properties that jobs need to scale to large and skewed data."""

import re
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bankstrata.feeds import ACCOUNTS, BRANCHES, LOANS
from bankstrata.operators.frames import repeat_rows
from bankstrata.operators.prefilter import WORDS_SETTING, split_by_keys
from bankstrata.operators.ranking import top_per_key
from bankstrata.operators.skew import find_hot_keys, skew_join
from bankstrata.plans.gold.account_reports import dormant_accounts
from bankstrata.plans.gold.kpis import accounts_per_branch, compute_kpi
from bankstrata.plans.silver.cleaning import clean
from bankstrata.runtime import run_in_parallel, materialize, new_scratch_path
from bankstrata.sources.archive import read_archive, read_current
from bankstrata.sources.bronze import read_increment
from bankstrata.sources.tables import SnapshotTable
from tests.archives import csv_text, write_file


@pytest.fixture
def final_plan(capsys, set_conf):
    """Provide a function that executes a query and returns its final physical plan."""
    set_conf({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table and a lookup freshly aggregated on the join key.

    A third of the fact rows are exact duplicates with the same hot key.
    """
    facts = spark.range(0, 90_000, 1, 24).selectExpr("if(id % 3 = 0, -1, id) AS k")
    return facts, facts.groupBy("k").count()


def test_salting_spreads_exact_duplicates_across_partitions(skewed, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    facts, lookup = skewed

    def get_max_partition_fraction(joined_df):
        return (
            max(
                row["count"]
                for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
            / 90_000
        )

    assert get_max_partition_fraction(facts.join(lookup, "k")) > 1 / 3
    assert (
        get_max_partition_fraction(
            skew_join(facts, lookup, ["k"], hot=find_hot_keys(facts, "k"))
        )
        < 0.2
    )


def test_composite_key_salting_is_deterministic(skewed, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    facts, lookup = (df.withColumn("day", F.col("k") % 7) for df in skewed)

    def count_rows_per_partition():
        joined_df = skew_join(
            facts, lookup, ["k", "day"], hot=find_hot_keys(facts, "k", "day")
        )
        return dict(joined_df.groupBy(F.spark_partition_id()).count().collect())

    first_run_counts = count_rows_per_partition()
    assert (
        sum(first_run_counts.values()) == 90_000
        and max(first_run_counts.values()) < 0.2 * 90_000
    )
    assert count_rows_per_partition() == first_run_counts


def test_left_join_spreads_null_keys_across_partitions(skewed, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    facts, lookup = skewed
    joined_df = skew_join(facts.selectExpr("nullif(k, -1) AS k"), lookup, ["k"], "left")
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 0.2 * 90_000
    )


def test_aqe_splits_skewed_partitions_in_join_with_aggregate(
    spark, skewed, set_conf, final_plan
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )
    facts, lookup = skewed
    facts = facts.withColumn("payload", F.xxhash64(F.monotonically_increasing_id()))
    assert "skew=true" not in final_plan(facts.join(lookup, "k"))
    assert "skew=true" in final_plan(skew_join(facts, lookup, ["k"]))


def test_repeat_rows_spreads_large_counts_across_partitions(frame):
    repeated_df = repeat_rows(
        frame("k string, copies long", [("hot", 200_000)]), "copies"
    )
    assert (
        max(
            row["count"]
            for row in repeated_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 50_000
    )


def test_repeat_rows_avoids_shuffle_for_small_counts(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id DIV 25 AS origin", "3L AS copies")
    assert (
        repeat_rows(df, "copies")
        .filter(F.col("origin") == F.spark_partition_id())
        .count()
        == 300
    )


@pytest.mark.parametrize(("words", "most_extra_rows"), [(None, 0), (16, 5000)])
def test_prefilter_matches_all_increment_keys_with_few_false_positives(
    spark, set_conf, words, most_extra_rows
):
    set_conf({WORDS_SETTING: words})
    existing_df = spark.range(100_000).selectExpr("nullif(string(id), '0') AS k", "id")
    matched_df, unmatched_df = split_by_keys(
        existing_df, existing_df.filter("id % 1000 = 0"), ["k"]
    )
    assert unmatched_df.filter("id % 1000 = 0").isEmpty()
    assert 100_000 - unmatched_df.count() == matched_df.count() <= 100 + most_extra_rows


def test_merge_shuffles_only_increment_keys(spark, tmp_path):
    def sum_by_id(df):
        return (
            df.observe(observation, F.count("*").alias("rows"))
            .groupBy("id")
            .agg(F.sum("n").alias("n"))
        )

    table = SnapshotTable(spark, str(tmp_path))
    observation = Observation()
    table.overwrite(spark.range(100_000).selectExpr("id", "1L AS n"))
    table.merge(spark.range(-5, 5).selectExpr("id", "1L AS n"), ["id"], sum_by_id, 2)
    assert observation.get["rows"] == 15
    assert table.read().selectExpr("count(*)", "sum(n)").first() == (100_005, 100_010)


def test_accounts_per_branch_uses_three_shuffles(
    spark, small_archive, set_conf, final_plan
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    plan = final_plan(
        accounts_per_branch(
            *(read_archive(spark, small_archive, feed) for feed in (ACCOUNTS, BRANCHES))
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 3)


def test_ranking_applies_group_limit_before_shuffle(spark, small_archive, final_plan):
    accounts = read_archive(spark, small_archive, ACCOUNTS)
    for df in (
        read_current(spark, small_archive, ACCOUNTS),
        top_per_key(accounts, ["branch_id"], ["balance"], 10),
    ):
        pre_shuffle_plan = (
            final_plan(df)
            .partition("Exchange hashpartitioning")[2]
            .partition("FileScan")[0]
        )
        assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_imputation_values_use_single_pass_and_reuse_deduplication_shuffle(
    spark, small_archive, final_plan
):
    plan = final_plan(clean(read_archive(spark, small_archive, LOANS), LOANS))
    assert len(set(re.findall(r"subquery#\d+", plan))) == 1
    assert "ReusedExchange" in plan
    assert not any(operator in plan for operator in ("Join", "Cartesian", "Python"))


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, small_archive, final_plan
):
    plan = final_plan(dormant_accounts(spark, small_archive))
    assert (
        "ReadSchema: struct<account_id:string,transaction_date:timestamp_ntz>" in plan
    )
    assert "LessThan(transaction_date,2025-01-01T00:00)" in plan


def test_incremental_read_uses_single_scan_and_skips_old_files(
    spark, tmp_path, final_plan, set_conf
):
    set_conf({"spark.sql.files.maxPartitionBytes": "4m"})
    for day in range(1, 21):
        write_file(
            tmp_path / f"branches/{day}.csv",
            csv_text(BRANCHES, "B1"),
            datetime(2025, 1, day),
        )
    increment = read_increment(
        spark, str(tmp_path), BRANCHES, checkpoint=datetime(2025, 1, 18)
    ).rows
    assert final_plan(increment).count("FileScan") == 1
    assert increment.rdd.getNumPartitions() == 2


def test_materialize_truncates_lineage_with_files_in_scratch_dir(spark):
    scratch_dir = (
        new_scratch_path(spark, "any").rpartition("/")[0].removeprefix("file:")
    )
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(f"{scratch_dir}/numbers-" in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def mock_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        mock_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_session({}), "x")


def test_parallel_actions_inherit_caller_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert (
            run_in_parallel(
                spark, context.getLocalProperty, ["spark.scheduler.pool"] * 2
            )
            == ["nightly"] * 2
        )
    finally:
        context.setLocalProperty("spark.scheduler.pool", None)


@pytest.mark.parametrize(
    "kpi",
    [
        "kpi_accounts_per_customer",
        "kpi_customer_average_transaction",
        "kpi_debt_to_income",
    ],
)
def test_kpis_do_not_broadcast_tables_that_scale_with_customer_count(
    spark, feed_rows, final_plan, kpi
):
    def build_silver_table(feed):
        id_columns = {
            name: F.col("id").cast("string")
            for name in feed.columns
            if name.endswith("_id")
        }
        return materialize(
            spark.range(110_000).crossJoin(feed_rows(feed, {})).withColumns(id_columns),
            feed.name,
        )

    kpi_df = compute_kpi(kpi, build_silver_table)
    assert "Broadcast" not in final_plan(kpi_df)
    assert kpi_df.count() == 110_000
