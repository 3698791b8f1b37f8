"""DuckDB SQL equivalents of the archive audits."""

from bankstrata.feeds import FEEDS, LOANS, TRANSACTIONS
from bankstrata.plans.common_sql import (
    EMAIL_PATTERN,
    columns,
    day,
    sum_finite,
    nan_to_null,
    month,
    union_all,
)

NULL_PROFILE = union_all(f"""
    SELECT '{feed.archive_name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count({field.name}) AS null_count,
        count(*) FILTER ({f"isnan({field.name})" if field.type == "double" else "false"}) AS nan_count
    FROM {feed.archive_name}
    """ for feed in FEEDS.values() for field in feed.fields)

DUPLICATE_KEY_AUDIT = union_all(f"""
    SELECT '{feed.archive_name}' AS table_name, {feed.key} AS key_value, count(*) AS row_count,
        count(DISTINCT ({columns(feed)})) AS version_count,
        min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM {feed.archive_name} WHERE {feed.key} IS NOT NULL
    GROUP BY {feed.key} HAVING count(*) > 1
    """ for feed in FEEDS.values())

ORPHAN_REFERENCE_AUDIT = union_all(
    f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS row_count,
        count(*) - count({key}) AS null_count,
        count({key}) FILTER (since IS NULL) AS orphan_count,
        count(DISTINCT {key}) FILTER (since IS NULL) AS orphan_ids,
        count(*) FILTER (landed_at < since) AS early_count
    FROM {child} LEFT JOIN (SELECT {key}, min(landed_at) AS since FROM {parent} GROUP BY 1) USING ({key})
    """
    for child, parent, key in [
        ("bank_accounts", "bank_customers", "customer_id"),
        ("bank_accounts", "bank_branches", "branch_id"),
        ("bank_transactions", "bank_accounts", "account_id"),
        ("bank_loans", "bank_customers", "customer_id"),
        ("bank_credits", "bank_customers", "customer_id"),
    ]
)

FORMAT_VALIDATION_REPORT = union_all(
    f"""
    SELECT '{column}' AS column_name, source_file, count(*) - count({column}) AS null_count,
        count(*) FILTER ({is_valid}) AS valid_count, count({column}) - valid_count AS invalid_count
    FROM {table} GROUP BY source_file
    """
    for table, column, is_valid in [
        ("bank_customers", "dob", f"{day('dob')} IS NOT NULL"),
        ("bank_customers", "customer_phone", "length(customer_phone::VARCHAR) = 10"),
        (
            "bank_customers",
            "customer_email",
            f"regexp_matches(customer_email, {EMAIL_PATTERN})",
        ),
        ("bank_accounts", "last_kyc_updated", f"{day('last_kyc_updated')} IS NOT NULL"),
        ("bank_accounts", "account_created", f"{day('account_created')} IS NOT NULL"),
        (
            "bank_loans",
            "loan_sanctioned_date",
            f"{day('loan_sanctioned_date')} IS NOT NULL",
        ),
    ]
)

EMAIL_ADDRESS_EXTRACT = f"""
SELECT customer_id, regexp_extract(customer_email, {EMAIL_PATTERN}) AS email_match,
    CASE WHEN email_match <> '' THEN customer_email END AS valid_email
FROM bank_customers
"""

LABEL_TOP_VALUES = union_all(
    f"""
    SELECT '{column}' AS column_name, (row_number() OVER (ORDER BY count(*) DESC, {column}))::INT AS rank_no,
        {column} AS label, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share
    FROM {table} WHERE {column} IS NOT NULL
    GROUP BY {column} QUALIFY rank_no <= 5
    """
    for table, label_columns in {
        "bank_accounts": ["account_type"],
        "bank_transactions": ["transaction_operation", "transaction_type"],
        "bank_loans": ["term", "years_in_current_job", "home_ownership", "purpose"],
    }.items()
    for column in label_columns
)

LOAD_RECONCILIATION = union_all(f"""
    SELECT '{feed.archive_name}' AS table_name, {month("landed_at")} AS month_start, count(*) AS rows_read,
        count(*) FILTER (screened) - count(DISTINCT ({columns(feed)})) FILTER (screened) AS repeats_removed,
        count(DISTINCT ({columns(feed)})) FILTER (screened AND {feed.key} IS NULL) AS null_keys_removed,
        rows_read - repeats_removed - null_keys_removed AS rows_kept
    FROM (SELECT *, '{feed.name}' IN ('accounts', 'loans', 'credits') AS screened FROM {feed.archive_name})
    GROUP BY month_start
    """ for feed in FEEDS.values())


def _monthly_mode(column: str) -> str:
    return f"""(
        SELECT {column} FROM kept same_month
        WHERE same_month.month_start = kept.month_start AND {column} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS {column}_mode"""


BATCH_FILL_STATISTICS = f"""
WITH kept AS (
    SELECT DISTINCT {month("landed_at")} AS month_start, {columns(LOANS)} FROM bank_loans WHERE loan_id IS NOT NULL
)
SELECT month_start, count(*) AS row_count, {_monthly_mode("term")}, {_monthly_mode("home_ownership")},
    avg({nan_to_null("annual_income")}) AS income_mean,
    count(*) - count(term) AS terms_missing,
    count(*) - count(home_ownership) AS home_ownerships_missing,
    count(*) - count({nan_to_null("annual_income")}) AS incomes_missing
FROM kept GROUP BY month_start
"""

LATE_ARRIVAL_REPORT = f"""
SELECT transaction_date::DATE AS transaction_day, count(*) AS row_count,
    count(*) FILTER (delay > 1) AS late_count, count(*) FILTER (delay < 0) AS early_count,
    {sum_finite("CASE WHEN delay > 1 THEN amount END")} AS late_amount,
    max(delay)::INT AS max_delay_days, max(landed_at) AS last_landed
FROM (SELECT *, landed_at::DATE - transaction_date::DATE AS delay FROM bank_transactions)
WHERE transaction_date IS NOT NULL
GROUP BY 1
"""

TRANSACTIONS_PREVIEW = f"""
SELECT (row_number() OVER newest)::INT AS row_no, {columns(TRANSACTIONS)}
FROM bank_transactions
WINDOW newest AS (
    ORDER BY transaction_date DESC, transaction_id, account_id, transaction_operation, transaction_type, amount
)
QUALIFY row_no <= 20
"""
