"""Customer reports: overview, shared-contact groups, near-duplicate detection and master records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import ACCOUNTS, CREDITS, CUSTOMERS, LOANS, TRANSACTIONS
from bankstrata.functions.dates import parse_day
from bankstrata.functions.money import sum_finite
from bankstrata.functions.text import extract_email, valid_phone
from bankstrata.operators.components import connected_components
from bankstrata.operators.similarity import build_similarity_edges, find_similar_pairs
from bankstrata.operators.skew import find_hot_keys, skew_join
from bankstrata.plans.outputs import overwrite_table
from bankstrata.runtime import materialize
from bankstrata.sources.archive import get_latest_rows, read_archive, read_current

# Sentinel value that source systems use for an unknown birth date.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def customer_overview(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table with one row per customer: accounts, transactions, loans and credit score.

    Unlike the KPIs, this deduplicates customers, accounts, loans and credit records to the latest row per key.
    """
    transaction_stats = (
        read_archive(spark, archive_dir, TRANSACTIONS)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("transactions"),
            F.max("transaction_date").alias("last_transaction"),
        )
    )
    account_stats = (
        read_current(spark, archive_dir, ACCOUNTS, "customer_id", "balance")
        .join(transaction_stats, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("account_count"),
            F.sum("balance").alias("total_balance"),
            F.sum("transactions").alias("transaction_count"),
            F.max("last_transaction").alias("last_transaction"),
        )
    )
    loan_stats = (
        read_current(spark, archive_dir, LOANS, "customer_id", "monthly_debt")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("loan_count"),
            sum_finite("monthly_debt").alias("monthly_debt"),
        )
    )
    overview = (
        read_current(spark, archive_dir, CUSTOMERS, "full_name")
        .join(account_stats, "customer_id", "left")
        .join(loan_stats, "customer_id", "left")
        .join(
            read_current(spark, archive_dir, CREDITS, "credit_score"),
            "customer_id",
            "left",
        )
        .fillna(
            0,
            [
                "account_count",
                "total_balance",
                "transaction_count",
                "loan_count",
                "monthly_debt",
            ],
        )
    )
    return overwrite_table(overview, output_dir, "customer_overview")


def customer_contact_groups(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group customer ids linked directly or transitively by a shared email or phone number.

    All valid contacts in a customer's history are used. The group id is the lowest customer id in the group.
    """
    customers = read_archive(spark, archive_dir, CUSTOMERS).filter(
        F.col("customer_id").isNotNull()
    )
    contacts = materialize(
        _explode_contacts(customers).select("customer_id", "contact"), "contacts"
    )

    # Link customers sharing a contact to the lowest id among them to avoid generating all pairs.
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .filter("lowest < highest")
        .drop("highest")
    )
    edges = skew_join(
        contacts, shared_contacts, ["contact"], hot=find_hot_keys(contacts, "contact")
    )
    components = connected_components(edges.select("customer_id", "lowest")).toDF(
        "customer_id", "lowest", "size"
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "nvl(lowest, customer_id) AS group_id",
            "nvl(size, 1L) AS group_size",
        )
    )


def customer_near_duplicates(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find likely duplicate customers: pairs with the same birth date and a name edit distance of at most 2."""
    customers = (
        read_current(spark, archive_dir, CUSTOMERS, "full_name", "dob")
        .select(
            "customer_id",
            parse_day("dob").alias("birth_date"),
            _normalize_full_name().alias("name"),
        )
        .filter(F.col("birth_date").isNotNull() & (F.col("name") != ""))
    )
    pairs = find_similar_pairs(
        materialize(customers, "people"), "customer_id", "birth_date", "name"
    )
    return pairs.toDF("customer_id_a", "customer_id_b", "birth_date", "name_distance")


def customer_master_records(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run entity resolution and overwrite the gold table mapping each customer id to its master record.

    Two ids match if their latest rows have the same non-placeholder birth date, a shared email or phone
    number, and a name edit distance of at most 2. Matches are transitive. The lowest id in a cluster is
    the master id, and each attribute takes the latest valid value in the cluster.
    """
    attributes = {
        "full_name": F.nullif(F.initcap(F.trim("full_name")), F.lit("")),
        "customer_email": F.nullif(extract_email("customer_email"), F.lit("")),
        "birth_date": F.nullif(parse_day("dob"), F.lit(PLACEHOLDER_BIRTH_DATE)),
        "customer_phone": valid_phone("customer_phone"),
    }
    latest_rows = get_latest_rows(
        read_archive(spark, archive_dir, CUSTOMERS), CUSTOMERS
    )
    customers = materialize(
        latest_rows.withColumns(attributes | {"name": _normalize_full_name()}),
        "registrations",
    )

    match_candidates = _explode_contacts(
        customers.dropna(subset=["full_name", "birth_date"])
    ).select(
        "customer_id", F.concat_ws(" ", "birth_date", "contact").alias("shared"), "name"
    )
    components = connected_components(
        build_similarity_edges(match_candidates, "customer_id", "shared", "name")
    )
    members = customers.join(
        components, F.col("customer_id") == F.col("node"), "left"
    ).withColumn("master_id", F.coalesce("lowest", "customer_id"))

    def get_latest_non_null(column: str) -> Column:
        return F.max_by(
            column, F.when(F.isnotnull(column), F.struct("landed_at", "customer_id"))
        ).alias(column)

    masters = members.groupBy("master_id").agg(
        F.count("*").alias("id_count"), *map(get_latest_non_null, attributes)
    )
    records = skew_join(
        members.select("master_id", "customer_id"), masters, ["master_id"]
    )
    return overwrite_table(
        records.select("customer_id", *masters.columns),
        output_dir,
        "customer_master_records",
    )


def _normalize_full_name() -> Column:
    return F.lower(F.trim("full_name"))


def _explode_contacts(customers: DataFrame) -> DataFrame:
    """Explode each customer row into one row per valid ``contact`` (lowercase email address or phone number)."""
    # Emails contain an @ and phone numbers do not, so they can share a column without collisions.
    contacts = F.array(
        F.lower(extract_email("customer_email")),
        valid_phone("customer_phone").cast("string"),
    )
    return customers.withColumn("contact", F.explode(contacts)).filter(
        F.col("contact") != ""
    )
