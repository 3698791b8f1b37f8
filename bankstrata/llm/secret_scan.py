"""Detect credentials in text by regex and entropy, using only built-in Spark functions.

In addition to three regex patterns, every long sequence of key characters is checked as a candidate. It is assigned
to the narrowest matching character class and flagged as a secret if any window reaches the Shannon entropy typical
of random strings in that class. The sliding window updates two character counts per step. An allow-list suppresses
false positives.
"""

from __future__ import annotations

import codecs
import math
from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.columns import bind, prefix_scan
from bankstrata.llm.tasks import text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")

# Patterns for assignments to credential-like names, cloud access keys and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_KEY_PATTERN = "[0-9a-f]{32,}"

ENTROPY_WINDOW_SIZE = 20
KEY_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
CANDIDATE_PATTERN = f"[A-Za-z0-9+/_-]{{{ENTROPY_WINDOW_SIZE},}}"
# Character classes, narrowest first, with the entropy (bits per character) reached by 90% of their random windows.
ENTROPY_THRESHOLDS = (
    ("^[0-9a-fA-F]+$", 3.1),
    ("^([0-9a-z]+|[0-9A-Z]+)$", 3.55),
    ("", 3.8),
)
# Known false positives: placeholders, sequential characters, UUIDs, integrity hashes, and identifiers or paths
# whose digits appear only at the end of a segment.
ALLOW_LIST = (
    "(?i)example|sample|dummy|placeholder|changeme|xxxxxx",
    "(?i)abcdefgh|01234567|12345678",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "^sha(1|256|384|512)-",
    "^(?!.*[0-9][A-Za-z])",
)

_WINDOWS_PER_BLOCK = 1024


def scan_secrets(
    documents: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Scan the full ``text`` and add a ``secrets`` column of (``kind``, ``start``, ``end``) spans.

    Offsets are zero-based, in code points, and the end is exclusive. Only spans of different kinds can overlap.
    Spans are sorted by start, then in ``KINDS`` order. A candidate matching any ``allow_list`` pattern produces
    no ``entropy`` span; the other kinds are always reported.

    A null or empty text has no spans. Rows are processed independently, so duplicates and null ids pass through.
    Other columns are preserved, but an existing ``secrets`` column is overwritten.
    """
    return documents.withColumn(
        "secrets", find_secret_spans(text_or_empty(), allow_list)
    )


def redact_secrets(
    documents: DataFrame, mask: str = "[SECRET]", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each ``scan_secrets`` span in ``text`` with ``mask``, merging overlapping spans and preserving nulls."""
    text = F.col("text").cast("string")
    return documents.withColumn(
        "text",
        bind(
            find_secret_spans(text_or_empty(), allow_list),
            lambda spans: F.when(
                F.size(spans) > 0, _mask_spans(text, spans, mask)
            ).otherwise(text),
        ),
    )


def find_secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return the secret spans in a non-null text column, as described in ``scan_secrets``."""

    def is_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def is_high_entropy_secret(candidate: Column) -> Column:
        allowed = candidate.rlike(
            "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        )
        threshold = F.coalesce(
            *[
                F.when(candidate.rlike(pattern), bits)
                for pattern, bits in ENTROPY_THRESHOLDS
            ]
        )
        return ~allowed & bind(
            threshold,
            lambda min_entropy: _meets_entropy_threshold(candidate, min_entropy),
        )

    spans = F.concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, is_long_value),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_KEY_PATTERN),
        _find_match_spans(text, "entropy", CANDIDATE_PATTERN, is_high_entropy_secret),
    )
    return F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            F.lit(list(KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def max_window_entropy(candidate: Column) -> Column:
    """Return the maximum sliding-window entropy of a ``KEY_ALPHABET`` string, in bits per character.

    A window's entropy is ``log2(ENTROPY_WINDOW_SIZE) - load / ENTROPY_WINDOW_SIZE``, where ``load`` is the sum of
    ``n * log2(n)`` over its character counts. Each step updates the counts and the sum incrementally, removing
    one character and adding the next.
    """
    nlogn_terms = [
        count * math.log2(count or 1) for count in range(ENTROPY_WINDOW_SIZE + 1)
    ]
    nlogn_deltas = F.lit(
        [0.0, *(after - before for before, after in zip(nlogn_terms, nlogn_terms[1:]))]
    )

    def slide(state: Column, step: Column) -> Column:
        entering = step["entering"]
        leaving = step["leaving"]
        counts = state["counts"]
        delta = nlogn_deltas[counts[entering] + (entering != leaving).cast("int")]
        nlogn_sum = (
            state["load"]
            + delta
            - F.when(leaving >= 0, nlogn_deltas[counts[leaving]]).otherwise(0.0)
        )
        counts = F.transform(
            counts,
            lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"),
        )
        min_sum = F.least(state["least"], F.when(step["is_full"], nlogn_sum))
        return F.struct(
            counts.alias("counts"), nlogn_sum.alias("load"), min_sum.alias("least")
        )

    def to_steps(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, pos: F.struct(
                code.alias("entering"),
                F.coalesce(F.get(codes, pos - ENTROPY_WINDOW_SIZE), F.lit(-1)).alias(
                    "leaving"
                ),
                (pos >= ENTROPY_WINDOW_SIZE - 1).alias("is_full"),
            ),
        )

    codes = F.transform(
        F.split(candidate, ""),
        lambda character: F.instr(F.lit(KEY_ALPHABET), character) - 1,
    )
    empty_state = F.struct(
        F.array_repeat(F.lit(0), len(KEY_ALPHABET)), F.lit(0.0), F.lit(math.inf)
    )
    init = empty_state.cast("struct<counts: array<int>, load: double, least: double>")
    return (
        math.log2(ENTROPY_WINDOW_SIZE)
        - F.aggregate(bind(codes, to_steps), init, slide)["least"] / ENTROPY_WINDOW_SIZE
    )


def _meets_entropy_threshold(candidate: Column, min_entropy: Column) -> Column:
    """Check whether any window reaches ``min_entropy``, scanning in overlapping blocks to bound memory use."""
    starts = F.sequence(
        F.lit(1),
        F.length(candidate) - ENTROPY_WINDOW_SIZE + 1,
        F.lit(_WINDOWS_PER_BLOCK),
    )

    def check_blocks(candidate_bytes: Column) -> Column:
        def get_block(start: Column) -> Column:
            return F.substring(
                candidate_bytes, start, _WINDOWS_PER_BLOCK + ENTROPY_WINDOW_SIZE - 1
            ).cast("string")

        return F.exists(
            starts, lambda start: max_window_entropy(get_block(start)) >= min_entropy
        )

    return bind(candidate.cast("binary"), check_blocks)


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    accept: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of regex matches that satisfy ``accept``. Offsets are prefix sums of gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        return F.when(
            F.size(matches) > 0, F.array_compact(F.zip_with(matches, ends, build_span))
        ).otherwise(F.array())

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"),
        )
        return F.when(accept(match), span) if accept else span

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Extract the text segments outside ``spans`` and join them with ``mask``."""
    starts = F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))
    ends = F.concat(spans["start"], F.array(F.length(text)))

    def extract_segments(utf32: Column) -> Column:
        def decode_segment(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte-order mark (BOM), so prepend one to preserve any BOM in the text.
            with_bom = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return F.when(end >= start, F.decode(with_bom, "UTF-32"))

        return F.zip_with(starts, ends, decode_segment)

    # UTF-32 uses a fixed four bytes per character, so a segment can be sliced without scanning the preceding text.
    return F.array_join(bind(F.encode(text, "UTF-32"), extract_segments), mask)
