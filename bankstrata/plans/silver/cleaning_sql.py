"""The cleaning rules in DuckDB SQL. Each statement cleans the business columns of the table ``batch``."""

from bankstrata.feeds import CREDITS, Feed
from bankstrata.plans.common_sql import (
    EMAIL_PATTERN,
    columns,
    normalize_date,
    nan_to_null,
    label,
    title,
    upper,
)

_PHONE = "CASE WHEN length(customer_phone::VARCHAR) = 10 THEN customer_phone END"
_INCOME = f"coalesce({nan_to_null('annual_income')}, (SELECT avg({nan_to_null('annual_income')}) FROM kept))"


def _fill_with_mode(column: str) -> str:
    mode_query = f"SELECT {column} FROM kept WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce({column}, ({mode_query})) AS {column}"


def _fill_with_zero(*names: str) -> str:
    return ", ".join(f"coalesce({nan_to_null(name)}, 0) AS {name}" for name in names)


REPAIRED_ACCOUNT_COLUMNS = f"""
    {_fill_with_mode("account_type")},
    TRY_CAST(coalesce(balance, 0) AS DECIMAL(10, 2)) AS balance,
    {normalize_date("last_kyc_updated")} AS last_kyc_updated,
    {normalize_date("account_created")} AS account_created
"""

CLEAN_ACCOUNTS = f"""
WITH kept AS (SELECT DISTINCT * FROM batch WHERE account_id IS NOT NULL)
SELECT * REPLACE ({REPAIRED_ACCOUNT_COLUMNS}) FROM kept
"""

CLEAN_CUSTOMERS = f"""
SELECT * REPLACE ({title("full_name")} AS full_name, {normalize_date("dob")} AS dob, {_PHONE} AS customer_phone)
FROM batch
"""

STRICT_CUSTOMERS = f"""
WITH filled AS (
    SELECT customer_id, coalesce(full_name, 'Unknown') AS name, coalesce(customer_email, 'Unknown') AS email,
        {normalize_date("dob")} AS dob, coalesce(customer_phone, '0') AS customer_phone
    FROM batch
), chosen AS (
    FROM filled
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY name, email, dob, customer_phone) = 1
)
SELECT customer_id, {title("name")} AS full_name,
    CASE WHEN regexp_matches(email, {EMAIL_PATTERN}) THEN email END AS customer_email, dob, {_PHONE} AS customer_phone
FROM chosen
"""

CLEAN_BRANCHES = f"""
SELECT * REPLACE ({label("bank_name")} AS bank_name, {label("bank_city")} AS bank_city) FROM batch
"""

STRICT_BRANCHES = f"{CLEAN_BRANCHES} WHERE COLUMNS(*) IS NOT NULL"

KEYED_BRANCHES = f"""
SELECT * REPLACE ({upper("bank_name")} AS bank_name, {title("bank_city")} AS bank_city)
FROM (
    FROM batch WHERE branch_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY bank_name, branch_registration, bank_city) = 1
)
"""

CLEAN_CREDITS = f"""
WITH kept AS (SELECT DISTINCT * FROM batch WHERE customer_id IS NOT NULL)
SELECT customer_id, coalesce({nan_to_null("credit_score")}, -1) AS credit_score, {_INCOME} AS annual_income,
    {_fill_with_zero("years_of_credit_history", "months_since_last_delinquent", "number_of_open_accounts")},
    {_fill_with_zero("number_of_credit_problems", "current_credit_balance", "maximum_open_credit")},
    {_fill_with_zero("bankruptcies", "tax_liens")},
    * EXCLUDE ({columns(CREDITS)})
FROM kept
"""

CLEAN_LOANS = f"""
WITH kept AS (SELECT DISTINCT * FROM batch WHERE loan_id IS NOT NULL)
SELECT * REPLACE (
    {_fill_with_mode("term")}, {_INCOME} AS annual_income, {_fill_with_mode("home_ownership")},
    coalesce(purpose, 'Other') AS purpose, {_fill_with_zero("monthly_debt")}
)
FROM kept
"""

STRICT_LOANS = f"SELECT * REPLACE (coalesce(current_loan_amount, '0') AS current_loan_amount) FROM ({CLEAN_LOANS})"

CLEAN_TRANSACTIONS = f"""
SELECT * REPLACE (
    {label("transaction_operation")} AS transaction_operation, {label("transaction_type")} AS transaction_type
)
FROM batch
"""

STRICT_TRANSACTIONS = f"""
SELECT * REPLACE (
    coalesce(transaction_operation, 'UNKNOWN') AS transaction_operation,
    coalesce(transaction_type, 'UNKNOWN') AS transaction_type
)
FROM ({CLEAN_TRANSACTIONS})
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND NOT isnan(amount)
"""

STANDARD_RULES = {
    "accounts": CLEAN_ACCOUNTS,
    "branches": CLEAN_BRANCHES,
    "credits": CLEAN_CREDITS,
    "customers": CLEAN_CUSTOMERS,
    "loans": CLEAN_LOANS,
    "transactions": CLEAN_TRANSACTIONS,
}
STRICT_RULES = STANDARD_RULES | {
    "branches": STRICT_BRANCHES,
    "customers": STRICT_CUSTOMERS,
    "loans": STRICT_LOANS,
    "transactions": STRICT_TRANSACTIONS,
}


def apply_rules(rules: str, feed: Feed, source: str | None = None) -> str:
    """Build a query that applies ``rules`` to ``source``, which defaults to the feed's full archive table."""
    return f"WITH batch AS (SELECT {columns(feed)} FROM {source or feed.archive_name}) FROM ({rules})"
