"""The monitoring reports in DuckDB SQL."""

from bankstrata.feeds import FEEDS, Feed
from bankstrata.plans.common_sql import MIDYEAR, columns, current, union_all
from bankstrata.plans.gold.kpis_sql import with_silver_ctes
from bankstrata.plans.quality.audits import LABEL_COLUMNS
from bankstrata.plans.silver.cleaning_sql import STANDARD_RULES, apply_rules
from bankstrata.plans.silver.handover_sql import KPI_CONTROL_TOTALS

_DELIVERY_DAYS = union_all(
    f"""SELECT '{feed.archive_name}' AS table_name, landed_at::DATE AS landed_day,
        count(DISTINCT (source_file, landed_at)) AS upload_count, count(*) AS row_count
    FROM {feed.archive_name} GROUP BY landed_day""" for feed in FEEDS.values()
)

DELIVERY_VOLUME_MONITOR = f"""
WITH delivered AS ({_DELIVERY_DAYS}), days AS (
    FROM delivered
    UNION ALL
    SELECT table_name, (SELECT max(landed_day) FROM delivered), 0, 0 FROM delivered
    GROUP BY table_name HAVING max(landed_day) < (SELECT max(landed_day) FROM delivered)
), paused AS (
    SELECT *, (landed_day - lag(landed_day) OVER (PARTITION BY table_name ORDER BY landed_day))::INT AS pause_days
    FROM days
)
SELECT * EXCLUDE (pause_days), median(row_count) OVER recent AS usual_rows, pause_days,
    CASE WHEN pause_days >= 2 * median(pause_days) OVER recent THEN if(upload_count = 0, 'overdue', 'late')
        WHEN 2 * row_count <= usual_rows THEN 'low'
        WHEN row_count >= 2 * usual_rows THEN 'high' ELSE 'ok' END AS status
FROM paused
WINDOW recent AS (PARTITION BY table_name ORDER BY landed_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY upload_count > 0 OR status = 'overdue'
"""

LABEL_DRIFT_REPORT = union_all(f"""
    SELECT '{name}' AS column_name, sum(earlier)::BIGINT AS earlier_count, sum(later)::BIGINT AS later_count,
        first({name} ORDER BY earlier DESC, {name}) FILTER (earlier > 0) AS earlier_mode,
        first({name} ORDER BY later DESC, {name}) FILTER (later > 0) AS later_mode,
        sum(abs(shift)) / 2 AS moved_share
    FROM (
        SELECT {name}, count(*) FILTER (landed_at <= {MIDYEAR}) AS earlier, count(*) - earlier AS later,
            later / nullif(sum(later) OVER (), 0) - earlier / nullif(sum(earlier) OVER (), 0) AS shift
        FROM {feed.archive_name} WHERE {name} IS NOT NULL GROUP BY {name}
    )
    HAVING count(*) > 0
    """ for feed, names in LABEL_COLUMNS.items() for name in names)


def _cleaning_impact_sql(feed: Feed) -> str:
    with_raw = f"SELECT *, delivered FROM (SELECT {columns(feed)} FROM {feed.archive_name}) delivered"
    column_stats = union_all(f"""
        SELECT '{feed.archive_name}' AS table_name, '{name}' AS column_name, count(*) AS rows_kept,
            count({name}) FILTER (delivered.{name} IS NULL) AS filled_count,
            count(delivered.{name}) FILTER ({name} IS NULL) AS blanked_count,
            count(*) FILTER (delivered.{name} <> {name}) AS rewritten_count
        FROM cleaned
        """ for name in feed.columns)
    return f"WITH batch AS ({with_raw}), cleaned AS ({STANDARD_RULES[feed.name]}) {column_stats}"


CLEANING_IMPACT_REPORT = union_all(map(_cleaning_impact_sql, FEEDS.values()))

_DEDUPLICATED_TOTALS = with_silver_ctes(
    KPI_CONTROL_TOTALS,
    lambda feed: apply_rules(STANDARD_RULES[feed.name], feed, current(feed)),
)

KPI_INFLATION_REPORT = f"""
SELECT *, reported_total / nullif(unrepeated_total, 0) - 1 AS inflation
FROM ({with_silver_ctes(KPI_CONTROL_TOTALS)}) reported (kpi, reported_rows, reported_total)
JOIN ({_DEDUPLICATED_TOTALS}) unrepeated (kpi, unrepeated_rows, unrepeated_total) USING (kpi)
"""
