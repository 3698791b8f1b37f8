"""The customer reports in DuckDB SQL. Near duplicates are omitted because DuckDB's edit distance is byte-based."""

from bankstrata.feeds import ACCOUNTS, CREDITS, CUSTOMERS, LOANS
from bankstrata.plans.common_sql import EMAIL_PATTERN, current, sum_finite

CUSTOMER_OVERVIEW = f"""
WITH accounts AS {current(ACCOUNTS)}, loans AS {current(LOANS)}, credits AS {current(CREDITS)},
    activity AS (SELECT customer_id, transaction_date FROM bank_transactions JOIN accounts USING (account_id))
SELECT customer_id, full_name,
    (SELECT count(*) FROM accounts WHERE customer_id = c.customer_id) AS account_count,
    (SELECT coalesce(sum(balance), 0)::BIGINT FROM accounts WHERE customer_id = c.customer_id) AS total_balance,
    (SELECT count(*) FROM activity WHERE customer_id = c.customer_id) AS transaction_count,
    (SELECT max(transaction_date) FROM activity WHERE customer_id = c.customer_id) AS last_transaction,
    (SELECT count(*) FROM loans WHERE customer_id = c.customer_id) AS loan_count,
    (SELECT {sum_finite("monthly_debt")} FROM loans WHERE customer_id = c.customer_id) AS monthly_debt,
    (SELECT credit_score FROM credits WHERE customer_id = c.customer_id) AS credit_score
FROM {current(CUSTOMERS)} c
"""

CUSTOMER_CONTACT_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(regexp_extract(customer_email, {EMAIL_PATTERN})) AS contact
    FROM bank_customers WHERE contact <> ''
    UNION
    SELECT customer_id, customer_phone::VARCHAR AS contact FROM bank_customers WHERE length(contact) = 10
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS neighbour FROM contacts a JOIN contacts b USING (contact)
), reached AS (
    SELECT customer_id, customer_id AS origin FROM bank_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (customer_id) WHERE origin < neighbour
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY 1)
"""
