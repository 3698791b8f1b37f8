"""DuckDB SQL equivalents of the CSV handover jobs."""

from bankstrata.feeds import TRANSACTIONS, Feed
from bankstrata.plans.common_sql import columns, sum_finite, union_all
from bankstrata.plans.gold.kpis_sql import (
    GOLD_QUERIES,
    cleaned_archive,
    with_silver_ctes,
)

_KPI_MEASURES = {
    "kpi_account_mix": "list_sum([business_accounts, current_accounts, savings_accounts])",
    "kpi_accounts_per_branch": "count_of_accounts",
    "kpi_accounts_per_customer": "total_no_of_accounts",
    "kpi_customer_transactions": "total_transactions",
    "kpi_debt_to_income": "debt_income_ratio",
}


def csv_round_trip(feed: Feed, query: str) -> str:
    """Wrap ``query`` to simulate a CSV round trip, which trims strings and converts empty ones to null."""
    trim_exprs = ", ".join(
        rf"nullif(regexp_replace({field.name}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS {field.name}"
        for field in feed.fields
        if field.type == "string"
    )
    return f"SELECT * REPLACE ({trim_exprs}) FROM ({query})"


KPI_CONTROL_TOTALS = union_all(
    f"""SELECT '{name}' AS kpi, count(*) AS row_count, {sum_finite(f"{measure}::DOUBLE")} AS control_total
    FROM ({GOLD_QUERIES[name]})"""
    for name, measure in _KPI_MEASURES.items()
)

KPI_REPORT_FROM_CSV = with_silver_ctes(
    KPI_CONTROL_TOTALS, lambda feed: csv_round_trip(feed, cleaned_archive(feed))
)

SILVER_CSV_EXPORT = f"""
SELECT * REPLACE (date_trunc('millisecond', transaction_date) AS transaction_date)
FROM ({csv_round_trip(TRANSACTIONS, f"SELECT {columns(TRANSACTIONS)} FROM bank_transactions")})
"""
