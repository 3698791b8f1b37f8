"""Cleaning rules that transform a batch of bronze rows into silver rows.

Each function cleans a feed's business columns, passes other columns through, and performs no I/O.
Deduplication and imputation statistics are scoped to the batch. The standard rules keep as many rows as possible;
``strict`` adds rules that drop incomplete rows or fill missing values with defaults.

An ``Observation`` passed as ``nulls`` receives the row count and each column's null count, measured after
duplicates and null-key rows are dropped and before any value is changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankstrata.feeds import (
    ACCOUNTS,
    BRANCHES,
    CREDITS,
    CUSTOMERS,
    LOANS,
    TRANSACTIONS,
    Feed,
)
from bankstrata.functions.dates import normalize_date
from bankstrata.functions.text import (
    concat_matching_names,
    normalize_label,
    valid_email,
    valid_phone,
)
from bankstrata.operators.frames import empty_frame, repeat_rows, count_by_keys
from bankstrata.operators.missing import (
    impute_missing,
    nan_to_null,
    compute_imputation_values,
    observe_nulls,
)
from bankstrata.operators.ranking import first_per_key
from bankstrata.operators.skew import find_hot_keys, skew_join

# Placeholders for missing values in silver.
UNKNOWN_NAME = "Unknown"
UNKNOWN_LABEL = "UNKNOWN"
OTHER_PURPOSE = "Other"
NO_CREDIT_SCORE = -1

# Columns imputed with the batch mode or the batch mean.
ACCOUNT_MODE_COLUMNS = ("account_type",)
LOAN_MODE_COLUMNS = ("term", "home_ownership")
CREDIT_MEAN_COLUMNS = ("annual_income",)
LOAN_MEAN_COLUMNS = ("annual_income",)

# Feeds whose standard rules drop duplicates and null-key rows.
DEDUPLICATED_FEEDS = (ACCOUNTS, LOANS, CREDITS)

# The silver schema places months_since_last_delinquent directly after years_of_credit_history.
_SILVER_CREDIT_COLUMNS = [
    *CREDITS.columns[:4],
    CREDITS.columns[-1],
    *CREDITS.columns[4:-1],
]


def drop_null_keys_and_duplicates(rows: DataFrame, feed: Feed) -> DataFrame:
    """Drop rows with a null key and remove exact duplicates."""
    return rows.filter(F.col(feed.key).isNotNull()).distinct()


def clean_accounts(
    rows: DataFrame, strict: bool = False, nulls: Observation | None = None
) -> DataFrame:
    """Drop null keys and duplicates, impute type with the mode and balance with 0, and normalise both dates.

    A balance that overflows ``decimal(10,2)`` becomes null. ``strict`` has no effect.
    """
    accounts = drop_null_keys_and_duplicates(rows, ACCOUNTS)
    return _repair_accounts(
        observe_nulls(accounts, nulls),
        compute_imputation_values(accounts, ACCOUNT_MODE_COLUMNS),
    )


def clean_linked_accounts(
    accounts: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Clean accounts, left-joining them to their customers and branches.

    An unmatched customer id becomes null, while an unmatched branch id is kept. An account appears once per
    combination of matching customer and branch rows, and the account type mode is computed between the two joins.
    The joins only attach match counts; the row fan-out is deferred to the last step.
    """
    customer_counts = count_by_keys(customers, "customer_id", name="owner_rows")
    with_owners = skew_join(
        drop_null_keys_and_duplicates(accounts, ACCOUNTS),
        customer_counts,
        ["customer_id"],
        "left",
        find_hot_keys(accounts, "customer_id"),
    ).withColumn("customer_id", F.when(F.isnotnull("owner_rows"), F.col("customer_id")))
    with_owners = with_owners.fillna({"owner_rows": 1})
    repaired = _repair_accounts(
        with_owners,
        compute_imputation_values(
            with_owners, ACCOUNT_MODE_COLUMNS, weight="owner_rows"
        ),
    )

    with_branches = skew_join(
        repaired,
        count_by_keys(branches, "branch_id", name="branch_rows"),
        ["branch_id"],
        "left",
    )
    fan_out = F.col("owner_rows") * F.coalesce("branch_rows", F.lit(1))
    return repeat_rows(
        with_branches.select(*ACCOUNTS.columns, fan_out.alias("copies")), "copies"
    )


def _repair_accounts(accounts: DataFrame, imputation_values: DataFrame) -> DataFrame:
    filled = impute_missing(accounts, imputation_values).fillna({"balance": 0})
    return filled.withColumns(
        {
            "balance": F.col("balance").try_cast("decimal(10,2)"),
            "last_kyc_updated": normalize_date("last_kyc_updated"),
            "account_created": normalize_date("account_created"),
        }
    )


def clean_customers(
    rows: DataFrame, strict: bool = False, nulls: Observation | None = None
) -> DataFrame:
    """Normalise birth dates, nullify invalid phone numbers and title-case names.

    Strict rules also fill missing names, deduplicate by id and nullify invalid emails. The placeholders for
    a missing email or phone only affect which duplicate is kept; validation resets them to null.
    """
    customers = observe_nulls(rows, nulls).withColumn("dob", normalize_date("dob"))
    if strict:
        filled = customers.fillna(
            {
                "full_name": UNKNOWN_NAME,
                "customer_email": UNKNOWN_NAME,
                "customer_phone": 0,
            }
        )
        customers = first_per_key(filled, [CUSTOMERS.key]).withColumn(
            "customer_email", valid_email("customer_email")
        )
    return nullify_invalid_phones(customers).withColumn(
        "full_name", F.initcap("full_name")
    )


def nullify_invalid_phones(customers: DataFrame) -> DataFrame:
    """Nullify phone numbers, numeric or string, that are not exactly ten characters long."""
    return customers.withColumn("customer_phone", valid_phone("customer_phone"))


def clean_branches(
    rows: DataFrame, strict: bool = False, nulls: Observation | None = None
) -> DataFrame:
    """Trim and upper-case bank names and cities. Strict rules drop rows with any missing value."""
    branches = observe_nulls(rows, nulls)
    if strict:
        branches = branches.dropna()
    return branches.withColumns(
        {name: normalize_label(name) for name in ("bank_name", "bank_city")}
    )


def clean_keyed_branches(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per non-null branch id, with the name upper-cased and the city title-cased, both untrimmed.

    Strict rules fill missing names and cities before deduplication.
    """
    branches = rows.dropna(subset=BRANCHES.key)
    if strict:
        branches = branches.fillna(UNKNOWN_NAME, ["bank_name", "bank_city"])
    return first_per_key(branches, [BRANCHES.key]).withColumns(
        {"bank_name": F.upper("bank_name"), "bank_city": F.initcap("bank_city")}
    )


def clean_credits(
    rows: DataFrame, strict: bool = False, nulls: Observation | None = None
) -> DataFrame:
    """Drop null keys and duplicates, then impute credit score with -1, income with the mean and the rest with 0.

    ``strict`` has no effect.
    """
    records = drop_null_keys_and_duplicates(rows, CREDITS)
    defaults = dict.fromkeys(CREDITS.columns[3:], 0) | {"credit_score": NO_CREDIT_SCORE}
    filled = impute_missing(
        observe_nulls(records, nulls),
        compute_imputation_values(records, means=CREDIT_MEAN_COLUMNS),
    ).fillna(defaults)
    return filled.select(
        *_SILVER_CREDIT_COLUMNS,
        *[name for name in rows.columns if name not in CREDITS.columns],
    )


def clean_loans(
    rows: DataFrame, strict: bool = False, nulls: Observation | None = None
) -> DataFrame:
    """Drop null keys and duplicates, then impute term, home ownership, income, purpose and monthly debt.

    Strict rules also fill the loan amount, which is a string column.
    """
    loans = drop_null_keys_and_duplicates(rows, LOANS)
    defaults = {"purpose": OTHER_PURPOSE, "monthly_debt": 0} | (
        {"current_loan_amount": "0"} if strict else {}
    )
    return impute_missing(
        observe_nulls(loans, nulls),
        compute_imputation_values(loans, LOAN_MODE_COLUMNS, LOAN_MEAN_COLUMNS),
    ).fillna(defaults)


def clean_transactions(
    rows: DataFrame, strict: bool = False, nulls: Observation | None = None
) -> DataFrame:
    """Trim and upper-case the operation and type labels. Duplicates are kept.

    Strict rules drop the rows returned by ``rejected_transactions`` and fill missing labels.
    """
    transactions = observe_nulls(rows, nulls)
    if strict:
        transactions = transactions.dropna(
            subset=["transaction_id", "account_id", "amount"]
        )
    default = UNKNOWN_LABEL if strict else None
    return transactions.withColumns(
        {
            name: normalize_label(name, default)
            for name in ("transaction_operation", "transaction_type")
        }
    )


def rejected_transactions(rows: DataFrame) -> DataFrame:
    """Return transactions missing an id, account or amount, listing the affected columns in ``missing_columns``."""
    null_checks = {
        "transaction_id": F.isnull("transaction_id"),
        "account_id": F.isnull("account_id"),
        "amount": nan_to_null("amount").isNull(),
    }
    return rows.withColumn(
        "missing_columns", concat_matching_names(null_checks)
    ).filter(F.col("missing_columns") != "")


CLEANING_RULES = {
    ACCOUNTS.name: clean_accounts,
    BRANCHES.name: clean_branches,
    CREDITS.name: clean_credits,
    CUSTOMERS.name: clean_customers,
    LOANS.name: clean_loans,
    TRANSACTIONS.name: clean_transactions,
}


def clean(
    rows: DataFrame, feed: Feed, strict: bool = False, nulls: Observation | None = None
) -> DataFrame:
    """Apply a feed's cleaning rules to one batch. Lineage columns are dropped."""
    return CLEANING_RULES[feed.name](rows.select(*feed.columns), strict, nulls)


def silver_schema(spark: SparkSession, feed: Feed, strict: bool = False) -> StructType:
    """Return the output schema of ``clean`` for a feed."""
    return clean(empty_frame(spark, feed.schema), feed, strict).schema
