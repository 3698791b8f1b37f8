"""The repair reports in DuckDB SQL."""

from bankstrata.plans.common_sql import day, label, union_all
from bankstrata.plans.quality.audits import CHILD_PARENT_FEEDS

REPAIRABLE_KEYS = union_all(f"""
    WITH known AS (SELECT DISTINCT {parent.key} AS known_key FROM {parent.archive_name})
    SELECT '{child.archive_name}' AS table_name, '{parent.key}' AS column_name, {parent.key} AS delivered_key,
        min(known_key) AS repaired_key, count(*) AS row_count
    FROM (FROM {child.archive_name} ANTI JOIN known ON known_key = {parent.key})
    JOIN known ON {label("known_key")} = {label(parent.key)}
    GROUP BY {parent.key} HAVING count(DISTINCT known_key) = 1
    """ for child, parent in CHILD_PARENT_FEEDS)

RECOVERABLE_DATES = union_all(
    rf"""
    SELECT '{column}' AS column_name, {column} AS delivered_text,
        coalesce(month_first, day_first, year_first) AS recovered_day,
        CASE WHEN month_first NOT NULL THEN 'month first' WHEN day_first NOT NULL THEN 'day first'
            ELSE 'year first' END AS written_as,
        count(*) AS row_count
    FROM (
        SELECT {column}, regexp_replace(trim({column}, ' '), '[ T]\d\d?:[\d:]+$', '') AS bare,
            regexp_replace(bare, '^(\d+)/(\d+)', '\2/\1') AS swapped,
            {day("bare")} AS month_first, {day("swapped")} AS day_first,
            TRY_CAST(regexp_extract(bare, '^\d{{4}}-\d\d-\d\d$') AS DATE) AS year_first
        FROM {table} WHERE {day(column)} IS NULL
    )
    WHERE recovered_day IS NOT NULL
    GROUP BY ALL
    """
    for table, column in [
        ("bank_customers", "dob"),
        ("bank_accounts", "last_kyc_updated"),
        ("bank_accounts", "account_created"),
        ("bank_loans", "loan_sanctioned_date"),
    ]
)

TRANSACTION_CORRECTIONS = """
SELECT transaction_id, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
    first(amount ORDER BY landed_at, amount) AS first_amount,
    first(amount ORDER BY landed_at DESC, amount) AS last_amount,
    last_amount - first_amount AS difference
FROM bank_transactions WHERE transaction_id IS NOT NULL AND isfinite(amount)
GROUP BY transaction_id HAVING difference <> 0
"""
