"""DuckDB reference queries for the account reports."""

from bankstrata.feeds import ACCOUNTS, TRANSACTIONS
from bankstrata.plans.common_sql import (
    MIDYEAR,
    round_to_cents,
    columns,
    current,
    day,
    label,
    month,
)

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in ACCOUNTS.columns
)

ACCOUNT_CHANGE_FEED = f"""
SELECT n.account_id, CASE WHEN o.account_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    CASE WHEN o.account_id IS NOT NULL THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns,
    o.balance AS old_balance, n.balance AS new_balance
FROM {current(ACCOUNTS)} n
LEFT JOIN {current(ACCOUNTS, f"landed_at <= {MIDYEAR}")} o ON o.account_id = n.account_id
WHERE changed_columns IS DISTINCT FROM ''
"""

ACCOUNT_DAILY_STATEMENT = f"""
WITH days AS (
    SELECT account_id, transaction_date::DATE AS transaction_day,
        coalesce(sum({round_to_cents("amount")}) FILTER (kind = 'CREDIT'), 0) AS credit_total,
        coalesce(sum({round_to_cents("amount")}) FILTER (kind = 'DEBIT'), 0) AS debit_total
    FROM (SELECT DISTINCT {columns(TRANSACTIONS)}, {label("transaction_type")} AS kind FROM bank_transactions)
    WHERE kind IN ('CREDIT', 'DEBIT') AND account_id IS NOT NULL AND transaction_date IS NOT NULL
        AND isfinite(amount) AND abs(amount) < 1e15
    GROUP BY 1, 2
)
SELECT *, sum(credit_total - debit_total) OVER (PARTITION BY account_id ORDER BY transaction_day) AS running_net
FROM days
"""

DORMANT_ACCOUNTS = f"""
SELECT account_id, customer_id, branch_id, balance, last_transaction,
    (DATE '2025-01-01' - last_transaction::DATE)::INT AS idle_days
FROM {current(ACCOUNTS)} LEFT JOIN (
    SELECT account_id, max(transaction_date) AS last_transaction
    FROM bank_transactions WHERE transaction_date < TIMESTAMP '2025-01-01' GROUP BY 1
) USING (account_id)
WHERE last_transaction IS NULL OR last_transaction < {MIDYEAR}
"""

ACCOUNT_OPENING_COHORTS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT account_id, {month(day("account_created"))} AS cohort_month FROM {current(ACCOUNTS)})
)
SELECT cohort_month, date_diff('month', cohort_month, {month("transaction_date")})::INT AS months_since_opening,
    cohort_size, count(DISTINCT account_id) AS active_accounts, active_accounts / cohort_size AS active_share
FROM members JOIN bank_transactions USING (account_id)
WHERE transaction_date >= cohort_month
GROUP BY 1, 2, 3
"""
