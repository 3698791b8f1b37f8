"""Parse raw text into fields and typed values. Unparseable input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankstrata.functions.text import full_match_or_null

# Expected format of each type in source files. Spark's casts are more permissive: they would parse
# "5d" as 5.0, "2025" as a timestamp and " 12" as 12.
_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_TYPE_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "decimal": _DECIMAL_PATTERN,
    "double": rf"{_DECIMAL_PATTERN}(?:[eE][+-]?\d++)?|NaN",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d++)?",
}

_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as ``data_type``; return null if it is malformed or out of range."""
    if data_type == "string":
        return text
    return full_match_or_null(
        text, _TYPE_PATTERNS[data_type.partition("(")[0]]
    ).try_cast(data_type)


def has_content(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and control characters."""
    return line.rlike(r"[^\x00-\x20]")


def strip_bom(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add to files."""
    return F.regexp_replace(text, r"\A\uFEFF", "")


def split_non_blank_lines(content: Column) -> Column:
    """Split UTF-8 file bytes into an array of non-blank lines, using the same line endings as Spark's readers."""
    return F.filter(F.split(strip_bom(content.cast("string")), r"[\r\n]"), has_content)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields. Empty fields become empty strings.

    Fields may be enclosed in double quotes, inside which a backslash escapes a quote or a backslash.
    ``from_csv`` cannot be used here because it requires a fixed number of fields.
    """

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        is_quoted = field.rlike(rf"(?s)\A{_QUOTED_FIELD_PATTERN}\z")
        return F.when(is_quoted, F.regexp_replace(inner, r'\\(["\\])', "$1")).otherwise(
            field
        )

    field_pattern = F.lit(rf"(?s),({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)")
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), field_pattern)
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def is_json_object(line: Column, allow_nan: bool = False) -> Column:
    """Check whether a line is exactly one standard JSON object. ``allow_nan`` also permits NaN and Infinity.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the line in
    an array, followed by a sentinel element, forces it to parse the whole line.
    """
    options = {"allowSingleQuotes": False, "allowNonNumericNumbers": allow_nan}
    wrapped_json = F.concat(F.lit("["), line, F.lit(',{"end of line":"reached"}]'))
    elements = F.from_json(wrapped_json, "array<struct<`end of line`:string>>", options)
    expected_sentinels = F.array(F.lit(None).cast("string"), F.lit("reached"))
    return line.rlike(r"\A\s*\{") & elements["end of line"].eqNullSafe(
        expected_sentinels
    )
