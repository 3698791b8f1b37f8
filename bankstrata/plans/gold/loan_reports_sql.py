"""The loan reports in DuckDB SQL."""

from bankstrata.feeds import CREDITS, LOANS
from bankstrata.plans.common_sql import MIDYEAR, columns, current, sum_finite, label

LOAN_PORTFOLIO_ROLLUP = rf"""
SELECT (2 - grouping(term) - grouping(purpose))::INT AS detail_level, term, purpose, count(*) AS loan_count,
    coalesce(sum(amount), 0) AS amount_total, count(*) - count(amount) AS unreadable_amounts,
    {sum_finite("monthly_debt")} AS monthly_debt_total
FROM (
    SELECT coalesce({label("term")}, 'UNKNOWN') AS term, coalesce({label("purpose")}, 'UNKNOWN') AS purpose,
        TRY_CAST(regexp_extract(current_loan_amount, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS amount,
        monthly_debt
    FROM {current(LOANS)}
)
GROUP BY ROLLUP (term, purpose) HAVING count(*) > 0
"""

DEBT_TO_INCOME_BY_SCORE_BAND = f"""
SELECT CASE WHEN credit_score BETWEEN 300 AND 850 THEN (floor(credit_score / 50) * 50)::INT END AS score_band,
    count(*) AS borrower_count,
    avg(debt / (annual_income / 12)) AS mean_ratio, median(debt / (annual_income / 12)) AS median_ratio
FROM {current(CREDITS)}
JOIN (SELECT customer_id, {sum_finite("monthly_debt")} AS debt FROM {current(LOANS)} GROUP BY 1)
    USING (customer_id)
WHERE isfinite(annual_income) AND annual_income > 0
GROUP BY 1
"""

LOAN_CREDIT_AS_OF = """
SELECT loan_id, l.customer_id, l.landed_at AS loan_landed, c.landed_at AS credit_landed,
    credit_score, c.annual_income
FROM (
    FROM bank_loans WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY landed_at, customer_id) = 1
) l
LEFT JOIN bank_credits c ON c.customer_id = l.customer_id AND c.landed_at <= l.landed_at
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY c.landed_at DESC, credit_score, c.annual_income) = 1
"""

CLIPPED_MEAN_INCOME = f"""
WITH RECURSIVE remaining AS (
    SELECT {label("home_ownership")} AS home_ownership, annual_income AS income, 0 AS passes
    FROM (SELECT DISTINCT {columns(LOANS)} FROM bank_loans)
    WHERE loan_id IS NOT NULL AND isfinite(annual_income)
    UNION ALL
    SELECT home_ownership, income, passes + 1
    FROM (
        SELECT *, abs(income - avg(income) OVER peers) / nullif(stddev_pop(income) OVER peers, 0) AS distance
        FROM remaining WINDOW peers AS (PARTITION BY home_ownership)
    )
    QUALIFY round(distance, 11) <= 3 AND round(max(distance) OVER (PARTITION BY home_ownership), 11) > 3
)
SELECT home_ownership, max(incomes) AS value_count, arg_min(mean, passes) AS plain_mean,
    min(incomes) AS kept_count, arg_max(mean, passes) AS clipped_mean, max(passes) AS round_count
FROM (SELECT home_ownership, passes, count(*) AS incomes, avg(income) AS mean FROM remaining GROUP BY 1, 2)
GROUP BY 1
"""

_SCORE_BAND_EXPR = "CASE WHEN credit_score BETWEEN 300 AND 850 THEN (floor(credit_score / 50) * 50)::INTEGER END"

CREDIT_SCORE_MIGRATION = f"""
SELECT from_band, to_band, count(DISTINCT customer_id) AS customer_count,
    {sum_finite("monthly_debt")} AS monthly_debt,
    customer_count / sum(customer_count) OVER (PARTITION BY from_band) AS from_share
FROM (SELECT customer_id, {_SCORE_BAND_EXPR} AS from_band FROM {current(CREDITS, f"landed_at <= {MIDYEAR}")})
JOIN (SELECT customer_id, {_SCORE_BAND_EXPR} AS to_band FROM {current(CREDITS)}) USING (customer_id)
LEFT JOIN {current(LOANS)} USING (customer_id)
GROUP BY from_band, to_band
"""
