"""DuckDB SQL equivalents of the merged tables, each computed in full rather than incrementally."""

from bankstrata.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from bankstrata.plans.common_sql import RUN_NO, columns, current, sum_finite, month

ACCOUNTS_UPSERT = f"""
SELECT {columns(ACCOUNTS)}, first_landed, landed_at AS last_landed
FROM {current(ACCOUNTS)}
JOIN (SELECT account_id, min(landed_at) AS first_landed FROM bank_accounts GROUP BY 1) USING (account_id)
"""

CUSTOMERS_HISTORY_MERGE = f"""
WITH states AS (
    FROM bank_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY {columns(CUSTOMERS)}) = 1
), changes AS (
    FROM states
    QUALIFY ({columns(CUSTOMERS)})
        IS DISTINCT FROM lag(({columns(CUSTOMERS)})) OVER (PARTITION BY customer_id ORDER BY landed_at)
)
SELECT {columns(CUSTOMERS)}, (row_number() OVER timeline)::INT AS version_no,
    landed_at AS valid_from, lead(landed_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY landed_at)
"""

TRANSACTIONS_INSERT_NEW_MERGE = f"""
SELECT {columns(TRANSACTIONS)}, landed_at
FROM bank_transactions WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, {columns(TRANSACTIONS)}) = 1
"""

GOLD_TOTALS_INCREMENTAL_REFRESH = f"""
SELECT account_id, {month("transaction_date")} AS month_start, count(*) AS transaction_count,
    {sum_finite("amount")} AS amount_total, max({RUN_NO}) AS last_run_no
FROM bank_transactions WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
"""

REUPLOADED_FILE_REPLACE = f"""
SELECT source_file, count(DISTINCT landed_at) AS upload_count, max(landed_at) AS landed_at,
    count(*) FILTER (is_latest) AS row_count,
    {sum_finite("CASE WHEN is_latest THEN amount END")} AS amount_total,
    count(*) FILTER (NOT is_latest) AS rows_replaced
FROM (SELECT *, landed_at = max(landed_at) OVER (PARTITION BY source_file) AS is_latest FROM bank_transactions)
GROUP BY source_file
"""
