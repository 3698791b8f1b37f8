"""The KPIs in DuckDB SQL, using plain joins that fan out on duplicate keys."""

from collections.abc import Callable

from bankstrata.feeds import FEEDS, Feed
from bankstrata.plans.silver.cleaning_sql import STANDARD_RULES, apply_rules

# One query per KPI, reading from the silver tables (``accounts``, ``branches``, etc.).
GOLD_QUERIES = {
    "kpi_account_mix": """
        SELECT a.branch_id, bank_name || ' ' || bank_city AS branch,
            nullif(count(*) FILTER (account_type = 'Business'), 0) AS business_accounts,
            nullif(count(*) FILTER (account_type = 'Current'), 0) AS current_accounts,
            nullif(count(*) FILTER (account_type = 'Savings'), 0) AS savings_accounts
        FROM accounts a RIGHT JOIN branches b ON a.branch_id = b.branch_id
        GROUP BY 1, 2
    """,
    "kpi_accounts_per_branch": """
        SELECT branch_id, bank_name || ' ' || bank_city AS bank_name, count(*) AS count_of_accounts
        FROM accounts JOIN branches USING (branch_id)
        GROUP BY 1, 2
    """,
    "kpi_accounts_per_customer": """
        SELECT full_name, count(*) AS total_no_of_accounts
        FROM customers JOIN accounts USING (customer_id)
        GROUP BY customer_id, full_name
    """,
    "kpi_customer_average_transaction": """
        SELECT customer_id, full_name, sum(amount) AS total_transactions, avg(amount) AS avg_transaction
        FROM customers JOIN accounts USING (customer_id) JOIN transactions USING (account_id)
        GROUP BY customer_id, full_name
    """,
    "kpi_customer_transactions": """
        SELECT full_name, sum(amount) AS total_transactions
        FROM customers JOIN accounts USING (customer_id) JOIN transactions USING (account_id)
        GROUP BY full_name
    """,
    "kpi_debt_to_income": """
        SELECT full_name, debt / nullif(annual_income / 12, 0) AS debt_income_ratio,
            credit_score, number_of_open_accounts
        FROM (
            SELECT customer_id, full_name, sum(monthly_debt) AS debt
            FROM customers JOIN loans USING (customer_id)
            GROUP BY customer_id, full_name
        ) JOIN credits USING (customer_id)
    """,
}


def cleaned_archive(feed: Feed) -> str:
    """Return SQL that cleans a feed's archive table as one batch."""
    return apply_rules(STANDARD_RULES[feed.name], feed)


def with_silver_ctes(
    query: str, build_silver_sql: Callable[[Feed], str] = cleaned_archive
) -> str:
    """Wrap ``query`` with CTEs for the six silver tables, each generated by ``build_silver_sql``."""
    ctes = ",\n".join(
        f"{name} AS ({build_silver_sql(feed)})" for name, feed in FEEDS.items()
    )
    return f"WITH {ctes}\nFROM ({query})"


KPI_ACCOUNT_MIX = with_silver_ctes(GOLD_QUERIES["kpi_account_mix"])
KPI_ACCOUNTS_PER_BRANCH = with_silver_ctes(GOLD_QUERIES["kpi_accounts_per_branch"])
KPI_ACCOUNTS_PER_CUSTOMER = with_silver_ctes(GOLD_QUERIES["kpi_accounts_per_customer"])
KPI_CUSTOMER_AVERAGE_TRANSACTION = with_silver_ctes(
    GOLD_QUERIES["kpi_customer_average_transaction"]
)
KPI_CUSTOMER_TRANSACTIONS = with_silver_ctes(GOLD_QUERIES["kpi_customer_transactions"])
KPI_DEBT_TO_INCOME = with_silver_ctes(GOLD_QUERIES["kpi_debt_to_income"])
