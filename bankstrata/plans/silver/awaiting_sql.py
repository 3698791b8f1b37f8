"""The released and pending transactions in DuckDB SQL, computed from the full history in one query."""

from bankstrata.feeds import TRANSACTIONS
from bankstrata.plans.common_sql import ARRIVAL_NO, columns

TRANSACTIONS_AWAIT_ACCOUNT = f"""
SELECT {columns(TRANSACTIONS)}, {ARRIVAL_NO} AS arrived_run,
    CASE WHEN known_run IS NOT NULL THEN greatest(arrived_run, known_run) END AS released_run
FROM bank_transactions
LEFT JOIN (SELECT account_id, min({ARRIVAL_NO}) AS known_run FROM bank_accounts GROUP BY 1) USING (account_id)
"""
