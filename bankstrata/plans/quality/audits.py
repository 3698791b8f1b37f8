"""Audits of the bronze archive for missing, duplicate, orphaned, malformed and late data before cleaning."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import (
    ACCOUNTS,
    BRANCHES,
    CREDITS,
    CUSTOMERS,
    LOANS,
    TRANSACTIONS,
    Feed,
)
from bankstrata.functions.dates import month_start, parse_day
from bankstrata.functions.money import finite_or_null, total
from bankstrata.functions.text import (
    extract_email,
    normalize_label,
    valid_email,
    valid_phone,
)
from bankstrata.operators.frames import count_by_keys, union_all
from bankstrata.operators.missing import (
    nan_to_null,
    count_missing_values,
    compute_imputation_values,
)
from bankstrata.operators.ranking import first_rows, stratified_sample, top_per_key
from bankstrata.operators.skew import skew_join
from bankstrata.plans.silver.cleaning import (
    LOAN_MEAN_COLUMNS,
    LOAN_MODE_COLUMNS,
    DEDUPLICATED_FEEDS,
    UNKNOWN_LABEL,
    drop_null_keys_and_duplicates,
)
from bankstrata.sources.archive import (
    union_table_reports,
    read_archive,
    read_business_rows,
)

# Each child table's foreign key has the same column name as its parent table's key.
CHILD_PARENT_FEEDS = (
    (ACCOUNTS, CUSTOMERS),
    (ACCOUNTS, BRANCHES),
    (TRANSACTIONS, ACCOUNTS),
    (LOANS, CUSTOMERS),
    (CREDITS, CUSTOMERS),
)

LABEL_COLUMNS = {
    ACCOUNTS: ["account_type"],
    TRANSACTIONS: ["transaction_operation", "transaction_type"],
    LOANS: ["term", "years_in_current_job", "home_ownership", "purpose"],
}

# Validators for columns with a fixed format. Each returns null for an invalid value.
FORMAT_CHECKS: dict[Feed, dict[str, Callable[[str], Column]]] = {
    CUSTOMERS: {
        "dob": parse_day,
        "customer_phone": valid_phone,
        "customer_email": valid_email,
    },
    ACCOUNTS: {"last_kyc_updated": parse_day, "account_created": parse_day},
    LOANS: {"loan_sanctioned_date": parse_day},
}


def null_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the nulls and NaNs in every business column, with one pass over each table."""
    return union_table_reports(
        spark,
        archive_dir,
        lambda df, feed: count_missing_values(df.select(*feed.columns)),
    )


def duplicate_key_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the keys that occur more than once, since duplicates inflate the KPIs.

    A ``version_count`` of 1 means exact duplicates; a higher count means conflicting records.
    """

    def find_duplicate_keys(df: DataFrame, feed: Feed) -> DataFrame:
        versions = (
            df.filter(F.col(feed.key).isNotNull())
            .groupBy(*feed.columns)
            .agg(
                F.count("*").alias("copies"),
                F.min("landed_at").alias("first"),
                F.max("landed_at").alias("last"),
            )
        )
        key_stats = versions.groupBy(F.col(feed.key).alias("key_value")).agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("first").alias("first_landed"),
            F.max("last").alias("last_landed"),
        )
        return key_stats.filter("row_count > 1")

    return union_table_reports(spark, archive_dir, find_duplicate_keys)


def orphan_reference_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the rows that have a null or unmatched foreign key, or that landed before their parent row.

    The KPIs silently drop rows with null or unmatched foreign keys.
    """

    def audit_foreign_key(child: Feed, parent: Feed) -> DataFrame:
        join_key = parent.key
        child_counts = count_by_keys(
            read_archive(spark, archive_dir, child), join_key, "landed_at", name="rows"
        )
        parent_keys = (
            read_archive(spark, archive_dir, parent)
            .groupBy(join_key)
            .agg(F.min("landed_at").alias("known_since"))
        )
        row_count = F.col("rows")
        is_orphan = F.col(join_key).isNotNull() & F.isnull("known_since")
        return skew_join(child_counts, parent_keys, [join_key], "left").agg(
            F.lit(child.archive_name).alias("child_table"),
            F.lit(parent.archive_name).alias("parent_table"),
            total(row_count).alias("row_count"),
            total(F.when(F.isnull(join_key), row_count)).alias("null_count"),
            total(F.when(is_orphan, row_count)).alias("orphan_count"),
            F.count_distinct(F.when(is_orphan, F.col(join_key))).alias("orphan_ids"),
            total(F.when(F.col("landed_at") < F.col("known_since"), row_count)).alias(
                "early_count"
            ),
        )

    return union_all(
        audit_foreign_key(child, parent) for child, parent in CHILD_PARENT_FEEDS
    )


def format_validation_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count null, valid and invalid dates, phone numbers and emails per file, to trace bad data to its source."""

    def count_validation_results(
        column: str, validator: Callable[[str], Column]
    ) -> Column:
        non_null_count = F.count(column)
        valid_count = F.count(validator(column))
        return F.struct(
            F.lit(column),
            F.count("*") - non_null_count,
            valid_count,
            non_null_count - valid_count,
        )

    return union_all(
        read_archive(spark, archive_dir, feed)
        .groupBy("source_file")
        .agg(
            F.array(
                *[
                    count_validation_results(column, validator)
                    for column, validator in validators.items()
                ]
            ).alias("outcomes")
        )
        .select(
            "source_file",
            F.inline("outcomes").alias(
                "column_name", "null_count", "valid_count", "invalid_count"
            ),
        )
        for feed, validators in FORMAT_CHECKS.items()
    ).select("column_name", "source_file", "null_count", "valid_count", "invalid_count")


def email_address_extract(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the extracted email address and the validated email field for each customer row."""
    return read_archive(spark, archive_dir, CUSTOMERS).select(
        "customer_id",
        extract_email("customer_email").alias("email_match"),
        valid_email("customer_email").alias("valid_email"),
    )


def label_top_values(
    spark: SparkSession, archive_dir: str, count: int = 5
) -> DataFrame:
    """Rank the most frequent values of each label column to reveal inconsistent spellings."""
    labels = union_all(
        read_archive(spark, archive_dir, feed).unpivot(
            [], columns, "column_name", "label"
        )
        for feed, columns in LABEL_COLUMNS.items()
    )
    label_counts = count_by_keys(
        labels.filter(F.col("label").isNotNull()),
        "column_name",
        "label",
        name="row_count",
    )
    column_totals = label_counts.groupBy("column_name").agg(
        F.sum("row_count").alias("filled")
    )
    return (
        top_per_key(
            label_counts, ["column_name"], [F.desc("row_count"), "label"], count
        )
        .join(F.broadcast(column_totals), "column_name")
        .select(
            "column_name",
            "rank_no",
            "label",
            "row_count",
            F.expr("row_count / filled AS row_share"),
        )
    )


def load_reconciliation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconcile row counts for each monthly load: duplicates dropped, null keys dropped and rows kept."""

    def reconcile(df: DataFrame, feed: Feed) -> DataFrame:
        monthly_df = _with_landing_month(df, feed)
        if feed not in DEDUPLICATED_FEEDS:
            return count_by_keys(
                monthly_df, "month_start", name="rows_read"
            ).selectExpr(
                "*",
                "0L AS repeats_removed",
                "0L AS null_keys_removed",
                "rows_read AS rows_kept",
            )
        return (
            count_by_keys(monthly_df, *monthly_df.columns, name="copies")
            .groupBy("month_start")
            .agg(
                F.sum("copies").alias("rows_read"),
                F.sum(F.col("copies") - 1).alias("repeats_removed"),
                F.count_if(F.isnull(feed.key)).alias("null_keys_removed"),
                F.count(feed.key).alias("rows_kept"),
            )
        )

    return union_table_reports(spark, archive_dir, reconcile)


def batch_fill_statistics(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report imputation values and missing counts per monthly loan load, since imputation depends on batching."""
    loans = drop_null_keys_and_duplicates(
        _with_landing_month(read_archive(spark, archive_dir, LOANS), LOANS), LOANS
    )
    income = nan_to_null("annual_income")
    null_checks = {
        "terms_missing": "term",
        "home_ownerships_missing": "home_ownership",
        "incomes_missing": income,
    }
    batch_counts = loans.groupBy("month_start").agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(F.isnull(column)).alias(name)
            for name, column in null_checks.items()
        ],
    )
    imputation_values = compute_imputation_values(
        loans, LOAN_MODE_COLUMNS, LOAN_MEAN_COLUMNS, by=["month_start"]
    )
    # An inner join would push a null filter down to one side only, preventing shuffle reuse.
    return batch_counts.join(imputation_values, "month_start", "left").select(
        "month_start",
        "row_count",
        *[F.col(name).alias(f"{name}_mode") for name in LOAN_MODE_COLUMNS],
        F.col("annual_income").alias("income_mean"),
        *null_checks,
    )


def late_arrival_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report how many transactions landed more than one day late, and the maximum delay, per transaction date."""
    delay_days = F.datediff(F.to_date("landed_at"), F.to_date("transaction_date"))
    return (
        read_archive(spark, archive_dir, TRANSACTIONS)
        .filter(F.col("transaction_date").isNotNull())
        .groupBy(F.to_date("transaction_date").alias("transaction_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay_days > 1).alias("late_count"),
            F.count_if(delay_days < 0).alias("early_count"),
            total(F.when(delay_days > 1, finite_or_null("amount"))).alias(
                "late_amount"
            ),
            F.max(delay_days).alias("max_delay_days"),
            F.max("landed_at").alias("last_landed"),
        )
    )


def transactions_preview(
    spark: SparkSession, archive_dir: str, count: int = 20
) -> DataFrame:
    """Return the latest transactions, with ties broken deterministically."""
    tiebreakers = [
        F.asc_nulls_last(column)
        for column in TRANSACTIONS.columns
        if column != "transaction_date"
    ]
    transactions = read_business_rows(spark, archive_dir, TRANSACTIONS)
    return first_rows(
        transactions, [F.desc_nulls_last("transaction_date"), *tiebreakers], count
    )


def transaction_audit_sample(
    spark: SparkSession, archive_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of distinct transactions, stratified by operation, for manual review."""
    transactions = read_business_rows(spark, archive_dir, TRANSACTIONS).distinct()
    strata = transactions.withColumn(
        "stratum", normalize_label("transaction_operation", UNKNOWN_LABEL)
    )
    return stratified_sample(strata, "stratum", one_in, seed).select(
        "stratum", F.col("group_size").alias("stratum_size"), *TRANSACTIONS.columns
    )


def _with_landing_month(df: DataFrame, feed: Feed) -> DataFrame:
    return df.select(month_start("landed_at").alias("month_start"), *feed.columns)
