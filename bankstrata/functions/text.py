"""Normalization and validation of labels, phone numbers and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bank's validation rules for contact details.
PHONE_LENGTH = 10
EMAIL_PATTERN = r"^\S+@\S+\.\S+"


def normalize_label(column: str, default: str | None = None) -> Column:
    """Trim and uppercase a label, replacing null with ``default``. Tabs and non-breaking spaces are preserved."""
    label = F.upper(F.trim(column))
    return label if default is None else F.coalesce(label, F.lit(default))


def valid_phone(column: str) -> Column:
    """Return the phone number (numeric or string) if it is exactly ten characters long, otherwise null."""
    phone = F.col(column)
    return F.when(F.length(phone.cast("string")) == PHONE_LENGTH, phone)


def extract_email(column: str) -> Column:
    """Extract the leading email address, dropping trailing text; return an empty string if there is no match."""
    return F.regexp_extract(column, EMAIL_PATTERN, 0)


def valid_email(column: str) -> Column:
    """Return the whole string if it starts with an email address, otherwise null."""
    email = F.col(column)
    return F.when(email.rlike(EMAIL_PATTERN), email)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return the string if it fully matches the regular expression, otherwise null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)
