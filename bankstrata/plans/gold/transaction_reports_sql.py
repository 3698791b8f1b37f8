"""The transaction reports in DuckDB SQL."""

from bankstrata.feeds import ACCOUNTS, TRANSACTIONS
from bankstrata.plans.common_sql import round_to_cents, current, label, month

TRANSACTION_FACTS = f"""
SELECT transaction_id, t.account_id, {label("transaction_operation")} AS transaction_operation,
    {label("transaction_type")} AS transaction_type, transaction_date, amount,
    customer_id, branch_id, account_type, {month("transaction_date")} AS month_start
FROM {current(TRANSACTIONS)} t
JOIN (SELECT transaction_id, min(landed_at) AS first_landed FROM bank_transactions GROUP BY 1) USING (transaction_id)
LEFT JOIN bank_accounts a ON a.account_id = t.account_id AND a.landed_at <= first_landed
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY a.landed_at DESC, customer_id, branch_id, account_type
) = 1
"""

_DEBITS = f"""
SELECT transaction_id, account_id, coalesce({label("transaction_operation")}, 'UNKNOWN') AS operation,
    transaction_date AS charged, {round_to_cents("amount")} AS cents
FROM {current(TRANSACTIONS)}
WHERE {label("transaction_type")} = 'DEBIT' AND amount > 0 AND amount < 1e15
    AND account_id IS NOT NULL AND transaction_date IS NOT NULL
"""

DOUBLE_CHARGE_SUSPECTS = f"""
WITH paused AS (
    SELECT *, charged - lag(charged) OVER (PARTITION BY account_id, operation, cents ORDER BY charged) AS pause
    FROM ({_DEBITS})
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE)
        OVER (PARTITION BY account_id, operation, cents ORDER BY charged) AS run
    FROM paused
)
SELECT account_id, operation AS transaction_operation, cents::DECIMAL(18, 2) AS amount,
    min(charged) AS first_charged, max(charged) AS last_charged, count(*) AS charge_count,
    sum(cents) - cents AS excess_amount
FROM numbered
GROUP BY account_id, operation, cents, run HAVING count(*) > 1
"""

ACCOUNT_PEAK_OUTFLOWS = f"""
WITH debits AS ({_DEBITS}), peaks AS (
    SELECT account_id, period_end, sum(cents) AS peak_outflow, count(*) AS debit_count
    FROM (SELECT DISTINCT account_id, charged::DATE AS period_end FROM debits) JOIN debits USING (account_id)
    WHERE charged::DATE BETWEEN period_end - 29 AND period_end
    GROUP BY account_id, period_end
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY peak_outflow DESC, period_end) = 1
)
SELECT peaks.*, balance, balance / nullif(peak_outflow, 0)::DOUBLE AS balance_cover
FROM peaks LEFT JOIN {current(ACCOUNTS)} USING (account_id)
"""
