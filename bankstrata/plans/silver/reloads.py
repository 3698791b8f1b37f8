"""Full reloads, which clean a feed's entire history as a single batch rather than incrementally."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import ACCOUNTS, BRANCHES, CUSTOMERS, LOANS, TRANSACTIONS, Feed
from bankstrata.plans.outputs import append_table, overwrite_table
from bankstrata.plans.silver import cleaning
from bankstrata.runtime import run_in_parallel, materialize
from bankstrata.sources.archive import read_archive, read_business_rows
from bankstrata.sources.csv_files import read_inferred


def reload_linked_accounts(
    spark: SparkSession,
    accounts_path: str,
    customers_path: str,
    branches_path: str,
    silver_dir: str,
    silver_format: str = "parquet",
    multiline: bool = False,
) -> DataFrame:
    """Clean a full CSV dump of accounts against the customer and branch dumps, and append it to silver.

    No explicit schema is required: columns are matched by header name and types are inferred.
    """
    paths_by_feed = {
        ACCOUNTS: accounts_path,
        CUSTOMERS: customers_path,
        BRANCHES: branches_path,
    }

    def read_dump(feed: Feed) -> DataFrame:
        df = read_inferred(
            spark, paths_by_feed[feed], replace(feed, multiline=multiline)
        )
        # Hot customer key detection and the job itself both read accounts, so materialize to avoid parsing twice.
        return (
            materialize(df.select(*feed.columns), feed.name) if feed is ACCOUNTS else df
        )

    accounts_df, customers_df, branches_df = run_in_parallel(
        spark, read_dump, paths_by_feed
    )
    # The balance is inferred as a string if any value is malformed or there are no values.
    if dict(accounts_df.dtypes)["balance"] == "string":
        accounts_df = accounts_df.withColumn(
            "balance", F.col("balance").try_cast("double")
        )
    linked_df = cleaning.clean_linked_accounts(accounts_df, customers_df, branches_df)
    return append_table(linked_df, silver_dir, ACCOUNTS.name, silver_format)


def branches_keyed_reload(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    silver_format: str = "parquet",
) -> DataFrame:
    """Deduplicate branches by id, normalise their casing and append them to silver."""
    branches_df = cleaning.clean_keyed_branches(
        read_business_rows(spark, archive_dir, BRANCHES)
    )
    return append_table(branches_df, output_dir, BRANCHES.name, silver_format)


def branches_keyed_strict_clean(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Deduplicate branches by id, filling missing names and cities with a placeholder."""
    return cleaning.clean_keyed_branches(
        read_business_rows(spark, archive_dir, BRANCHES), strict=True
    )


def branches_strict_clean(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Drop incomplete branch rows and normalise names and cities."""
    return cleaning.clean_branches(
        read_business_rows(spark, archive_dir, BRANCHES), strict=True
    )


def customers_strict_clean(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Keep one row with a name per customer id, clearing invalid phone numbers and emails."""
    return cleaning.clean_customers(
        read_business_rows(spark, archive_dir, CUSTOMERS), strict=True
    )


def loans_strict_clean(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Drop duplicate loans and those with null keys, and fill missing values, including the loan amount."""
    return cleaning.clean_loans(
        read_business_rows(spark, archive_dir, LOANS), strict=True
    )


def transactions_strict_clean(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Drop transactions missing an id, account or amount, and normalise both categorical columns."""
    return cleaning.clean_transactions(
        read_business_rows(spark, archive_dir, TRANSACTIONS), strict=True
    )


def transactions_reject_list(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the transactions rejected by strict cleaning, with their source file and missing columns."""
    rejected_df = cleaning.rejected_transactions(
        read_archive(spark, archive_dir, TRANSACTIONS)
    )
    return overwrite_table(rejected_df, output_dir, "quarantine/transactions")
