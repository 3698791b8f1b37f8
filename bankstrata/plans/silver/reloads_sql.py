"""DuckDB SQL equivalents of the full reload jobs."""

from bankstrata.feeds import BRANCHES, CUSTOMERS, LOANS, TRANSACTIONS
from bankstrata.plans.silver import cleaning_sql as rules
from bankstrata.plans.silver.cleaning_sql import apply_rules

_NAMED_BRANCHES = """(
    SELECT * REPLACE (coalesce(bank_name, 'Unknown') AS bank_name, coalesce(bank_city, 'Unknown') AS bank_city)
    FROM bank_branches
)"""

BRANCHES_KEYED_RELOAD = apply_rules(rules.KEYED_BRANCHES, BRANCHES)
BRANCHES_KEYED_STRICT_CLEAN = apply_rules(
    rules.KEYED_BRANCHES, BRANCHES, _NAMED_BRANCHES
)
BRANCHES_STRICT_CLEAN = apply_rules(rules.STRICT_BRANCHES, BRANCHES)
CUSTOMERS_STRICT_CLEAN = apply_rules(rules.STRICT_CUSTOMERS, CUSTOMERS)
LOANS_STRICT_CLEAN = apply_rules(rules.STRICT_LOANS, LOANS)
TRANSACTIONS_STRICT_CLEAN = apply_rules(rules.STRICT_TRANSACTIONS, TRANSACTIONS)

TRANSACTIONS_REJECT_LIST = """
SELECT *, concat_ws(
    ',',
    CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
    CASE WHEN account_id IS NULL THEN 'account_id' END,
    CASE WHEN amount IS NULL OR isnan(amount) THEN 'amount' END
) AS missing_columns
FROM bank_transactions
WHERE transaction_id IS NULL OR account_id IS NULL OR amount IS NULL OR isnan(amount)
"""
