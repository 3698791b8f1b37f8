"""Column expressions shared by several operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def split_words(text: Column) -> Column:
    """Split text into an array of words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so this uses O(log n) passes instead of one step per element.
    """

    def scan(items: Column) -> Column:
        passes = F.sequence(F.lit(0), F.floor(F.log2(F.size(items) + 1)).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda exponent: F.pow(2, exponent).cast("int")),
            items.cast("array<int>"),
            lambda acc, stride: F.transform(
                acc,
                lambda value, index: combine(
                    value, F.coalesce(F.get(acc, index - stride), F.lit(0))
                ),
            ),
        )

    return bind(values, scan)
