"""DuckDB reference queries for the raw file audits."""

from bankstrata.feeds import FEEDS
from bankstrata.plans.common_sql import union_all

_FEED_SCHEMA_VALUES = ", ".join(
    f"('{feed.name}', '.{feed.file_format}', {[field.declared.lower() for field in feed.fields]})"
    for feed in FEEDS.values()
)

DATA_FILES = f"""(
    FROM bronze_files JOIN (VALUES {_FEED_SCHEMA_VALUES}) feeds (table_name, extension, declared)
        ON starts_with(path, table_name || '/')
    WHERE ends_with(path, extension) AND NOT starts_with(path, table_name || '/last_run/')
)"""

# The non-blank lines of the data files, with their CSV fields.
DATA_LINES = rf"""(
    SELECT *, list_transform(
        regexp_extract_all(
            ',' || CASE WHEN is_header THEN regexp_replace(line_text, '^\x{{FEFF}}', '') ELSE line_text END,
            ',("(?:[^"\\]|\\.)*"|[^,]*)',
            1
        ),
        lambda field: CASE WHEN field LIKE '"%"' THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g')
            ELSE field END
    ) AS fields
    FROM (
        SELECT *, extension = '.csv' AND line_no = min(line_no) OVER (PARTITION BY path) AS is_header
        FROM (
            SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
            FROM (SELECT * EXCLUDE (content), regexp_split_to_array(content, '\r?\n') AS lines FROM {DATA_FILES})
        )
        WHERE regexp_matches(line_text, '[^\x00-\x20]')
    )
)"""

# Number and timestamp formats used in source files.
INTEGER_PATTERN = r"'[+-]?\d+'"
DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)'"
DOUBLE = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN'"
TIMESTAMP_PATTERN = r"'\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?'"

_CONVERSIONS = {
    "int": (INTEGER_PATTERN, "INT"),
    "double": (DOUBLE, "DOUBLE"),
    "decimal(10,2)": (DECIMAL_PATTERN, "DECIMAL(10, 2)"),
    "timestamp_ntz": (TIMESTAMP_PATTERN, "TIMESTAMP"),
}


def parse_as_sql(expr: str, data_type: str) -> str:
    """Build a SQL expression that parses CSV text as ``data_type``, yielding null on failure."""
    if data_type == "string":
        return expr
    pattern, sql_type = _CONVERSIONS[data_type]
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN TRY_CAST({expr} AS {sql_type}) END"


HEADER_DRIFT_CHECK = f"""
SELECT path, table_name,
    CASE WHEN found IS NULL THEN 'empty' WHEN found = declared THEN 'ok'
        WHEN list_sort(found) = list_sort(declared) THEN 'reordered' ELSE 'different' END AS status,
    coalesce(len(found), 0)::INT AS field_count,
    (len(declared) - len(list_intersect(declared, coalesce(found, []))))::INT AS missing_count
FROM {DATA_FILES} LEFT JOIN (
    SELECT path, list_transform(fields, lambda name: lower(name)) AS found FROM {DATA_LINES} WHERE is_header
) USING (path)
WHERE extension = '.csv'
"""

CSV_TYPE_INFERENCE = f"""
WITH cells AS (
    SELECT path, is_header, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS field
    FROM {DATA_LINES}
)
SELECT path, column_no, column_name,
    CASE WHEN count(field) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(field, {INTEGER_PATTERN}) AND TRY_CAST(field AS INT) NOT NULL) THEN 'int'
        WHEN bool_and(regexp_full_match(field, {INTEGER_PATTERN}) AND TRY_CAST(field AS BIGINT) NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, {DOUBLE})) THEN 'double'
        WHEN bool_and(regexp_full_match(field, {TIMESTAMP_PATTERN}) AND TRY_CAST(field AS TIMESTAMP) NOT NULL) THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(field) AS value_count
FROM (SELECT path, column_no, field AS column_name FROM cells WHERE is_header)
LEFT JOIN (FROM cells WHERE NOT is_header AND field <> '') USING (path, column_no)
GROUP BY path, column_no, column_name
"""

MALFORMED_LINE_QUARANTINE = rf"""
SELECT path, line_no::INT AS line_no,
    CASE WHEN extension = '.json' THEN
            CASE WHEN NOT (json_valid(line_text) AND regexp_matches(line_text, '^\s*\{{')) THEN 'invalid_json' END
        WHEN len(fields) < len(declared) THEN 'too_few_fields'
        WHEN len(fields) > len(declared) THEN 'too_many_fields' END AS reason,
    line_text
FROM {DATA_LINES}
WHERE NOT is_header AND reason IS NOT NULL
"""

UNREADABLE_VALUE_REPORT = f"WITH lines AS {DATA_LINES}" + union_all(
    rf"""
    SELECT table_name, '{field.name}' AS column_name,
        regexp_replace(regexp_replace(cell, '\d+', '9', 'g'), '\pL+', 'a', 'g') AS shape, count(*) AS value_count,
        count({parse_as_sql("cell", field.strict_type or field.type)}) AS kept_if_strict, min(cell) AS example
    FROM (SELECT table_name, fields[{position}] AS cell FROM lines WHERE NOT is_header)
    WHERE table_name = '{feed.name}' AND cell <> '' AND {parse_as_sql("cell", field.type)} IS NULL
    GROUP BY ALL
    """
    for feed in FEEDS.values()
    for position, field in enumerate(feed.fields, start=1)
    if feed.file_format == "csv" and field.type != "string"
)

COPIED_FILE_AUDIT = f"""
SELECT table_name, path, modified_at,
    first(path) OVER (PARTITION BY table_name, content ORDER BY modified_at, path) AS original_path
FROM {DATA_FILES}
WHERE path IN (SELECT path FROM {DATA_LINES} WHERE NOT is_header)
QUALIFY path <> original_path
"""
