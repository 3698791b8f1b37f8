"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

from bankstrata.feeds import Feed

MIDYEAR = "TIMESTAMP '2024-07-01'"
RUN_NO = f"CASE WHEN landed_at <= {MIDYEAR} THEN 1 ELSE 2 END"
ARRIVAL_NO = f"CASE WHEN landed_at <= TIMESTAMP '2024-04-01' THEN 1 WHEN landed_at <= {MIDYEAR} THEN 2 ELSE 3 END"
EMAIL_PATTERN = r"'^[^ \t-\r]+@[^ \t-\r]+\.[^ \t-\r]+'"


def upper(expr: str) -> str:
    """Convert to uppercase. DuckDB maps characters one-to-one, whereas Unicode expands a sharp s to two letters."""
    return f"upper(replace({expr}, 'ß', 'ss'))"


def label(expr: str) -> str:
    """Trim surrounding spaces and convert to uppercase."""
    return upper(f"trim({expr}, ' ')")


def title(expr: str) -> str:
    """Convert each space-separated word to title case."""
    words = f"list_transform(string_split({expr}, ' '), lambda word: upper(word[1]) || lower(word[2:]))"
    return f"array_to_string({words}, ' ')"


def day(expr: str) -> str:
    """Parse a month/day/year string as a date."""
    pattern = r"'\d{1,2}/\d{1,2}/\d{4}'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"


def normalize_date(expr: str) -> str:
    """Normalize a month/day/year string to zero-padded ``MM/dd/yyyy``."""
    return f"strftime({day(expr)}, '%m/%d/%Y')"


def month(expr: str) -> str:
    """Truncate a date or timestamp to the first day of the month."""
    return f"date_trunc('month', {expr})::DATE"


def nan_to_null(expr: str) -> str:
    """Replace NaN with null."""
    return f"nullif({expr}, 'NaN'::DOUBLE)"


def sum_finite(expr: str) -> str:
    """Sum the finite values, returning 0 if there are none."""
    return f"coalesce(sum({expr}) FILTER (isfinite({expr})), 0)"


def round_to_cents(expr: str) -> str:
    """Round a double to cents using its shortest decimal representation."""
    return f"TRY_CAST({expr}::VARCHAR AS DECIMAL(38, 2))"


def columns(feed: Feed) -> str:
    """Return the feed's business columns as a comma-separated list."""
    return ", ".join(feed.columns)


def current(feed: Feed, condition: str = "true") -> str:
    """Build a subquery that selects the latest row per key."""
    return f"""(
        SELECT * FROM {feed.archive_name} WHERE {feed.key} IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY {feed.key} ORDER BY landed_at DESC, {columns(feed)}) = 1
    )"""


def union_all(statements: Iterable[str]) -> str:
    """Combine the statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)
