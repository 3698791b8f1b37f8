"""The branch reports in DuckDB SQL."""

from bankstrata.feeds import ACCOUNTS
from bankstrata.plans.common_sql import (
    round_to_cents,
    columns,
    current,
    day,
    label,
    month,
)

BRANCH_MONTHLY_FLOWS = f"""
SELECT branch_id, {month("transaction_date")} AS month_start, count(*) AS transaction_count,
    count(DISTINCT account_id) AS active_accounts,
    sum(CASE WHEN kind = 'CREDIT' THEN amount ELSE 0 END) AS credit_total,
    sum(CASE WHEN kind = 'DEBIT' THEN amount ELSE 0 END) AS debit_total,
    sum(CASE WHEN kind IN ('CREDIT', 'DEBIT') THEN 0 ELSE amount END) AS other_total
FROM (SELECT *, {label("transaction_type")} AS kind FROM bank_transactions)
LEFT JOIN {current(ACCOUNTS)} USING (account_id)
WHERE transaction_date IS NOT NULL AND isfinite(amount)
GROUP BY 1, 2
"""

TOP_CUSTOMERS_PER_BRANCH = f"""
SELECT branch_id, (row_number() OVER (PARTITION BY branch_id ORDER BY turnover DESC, customer_id))::INT AS rank_no,
    customer_id, turnover, transaction_count
FROM (
    SELECT branch_id, customer_id, sum(abs({round_to_cents("amount")})) AS turnover, count(*) AS transaction_count
    FROM bank_transactions JOIN {current(ACCOUNTS)} USING (account_id)
    WHERE branch_id IS NOT NULL AND customer_id IS NOT NULL AND isfinite(amount) AND abs(amount) < 1e15
    GROUP BY 1, 2
)
QUALIFY rank_no <= 10
"""

KYC_AGE_BY_BRANCH = f"""
SELECT branch_id,
    CASE WHEN checked IS NULL THEN 'unknown' WHEN checked < DATE '2023-01-01' THEN 'overdue' ELSE 'current' END
        AS kyc_status,
    count(*) AS account_count, coalesce(sum(balance), 0)::BIGINT AS total_balance, min(checked) AS oldest_check
FROM (SELECT *, {day("last_kyc_updated")} AS checked FROM {current(ACCOUNTS)})
GROUP BY 1, 2
"""

DEPOSIT_GUARANTEE_BY_BRANCH = f"""
WITH deposits AS (
    SELECT branch_id, customer_id, balance,
        least(1, 100000 / sum(balance) OVER (PARTITION BY customer_id)) AS covered,
        sum(balance) OVER (PARTITION BY customer_id, branch_id) AS held
    FROM {current(ACCOUNTS)} WHERE balance > 0
)
SELECT branch_id, count(DISTINCT customer_id) AS depositor_count, sum(balance)::BIGINT AS deposit_total,
    coalesce(sum(balance * covered) FILTER (customer_id IS NOT NULL), 0) AS covered_total,
    coalesce(sum(balance * (1 - covered)) FILTER (customer_id IS NOT NULL), 0) AS uncovered_total,
    coalesce(sum(balance) FILTER (customer_id IS NULL), 0)::BIGINT AS ownerless_total,
    max(held) FILTER (customer_id IS NOT NULL) / deposit_total AS largest_share
FROM deposits GROUP BY branch_id
"""

BRANCH_MONTH_END_BALANCES = f"""
WITH months AS (
    SELECT unnest(generate_series({month("min(landed_at)")}, {month("max(landed_at)")}, INTERVAL 1 MONTH)) AS first_day
    FROM bank_accounts
), stock AS (
    SELECT first_day, account_id, branch_id, balance
    FROM months JOIN bank_accounts ON landed_at < first_day + INTERVAL 1 MONTH AND account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY first_day, account_id ORDER BY landed_at DESC, {columns(ACCOUNTS)}) = 1
), compared AS (
    SELECT s.*, p.branch_id AS old_branch, p.account_id IS NULL AS is_new,
        p.account_id IS NOT NULL AND p.branch_id IS DISTINCT FROM s.branch_id AS has_moved
    FROM stock s LEFT JOIN stock p ON p.account_id = s.account_id AND p.first_day = s.first_day - INTERVAL 1 MONTH
)
SELECT first_day::DATE AS month_start, branch_id, count(account_id) AS account_count,
    coalesce(sum(balance), 0)::BIGINT AS total_balance, count(*) FILTER (is_new) AS accounts_added,
    count(*) FILTER (has_moved) AS accounts_moved_in, count(*) FILTER (account_id IS NULL) AS accounts_moved_out
FROM (FROM compared UNION ALL BY NAME SELECT first_day, old_branch AS branch_id FROM compared WHERE has_moved)
GROUP BY 1, 2
"""
