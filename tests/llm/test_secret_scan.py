"""Test detected secret spans against a Python regex reference. All credentials are fake."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from bankstrata.llm.secret_scan import (
    KEY_ALPHABET,
    KINDS,
    ENTROPY_WINDOW_SIZE,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.compare import assert_rows_equal, table_rows
from tests.llm.corpus import edge_case_rows

RANDOM_KEY = "q7Zp2LxV9mKd4RtB8wYc1NhG"
FRAGMENTS = [
    *(
        "Password",
        "passwd",
        "SECRET",
        "token",
        "api_key",
        "ApiKey",
        "to\u212aen",
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
    ),
    *(
        "short",
        "long-enough.value",
        "AKIA",
        "Z9Y8X7W6V5U4",
        "Q1W2E3R4T5Y",
        "9f86d081884c7d65",
        "9f86d081884c7d6",
        "🙂é",
    ),
]


def pattern_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", match)
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches),
        key=lambda span: (span[1], KINDS.index(span[0])),
    )


def spans_by_text(documents, **scan_options) -> list[tuple[str, list[tuple]]]:
    scanned = table_rows(
        scan_secrets(documents, **scan_options).select("text", "secrets").toArrow()
    )
    return [
        (text or "", [tuple(span.values()) for span in spans])
        for text, spans in scanned
    ]


def test_pattern_spans_match_reference_on_random_and_edge_case_texts(cluttered):
    rng = random.Random(1)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=60))) for doc_id in range(300)]
    rows += [
        *edge_case_rows(),
        (1, "token=secret: abcdefgh"),
        (2, "é token=abcdefgh " * 3000),
    ]
    result = spans_by_text(cluttered(rows))
    assert len(result) == len(rows)
    assert {span[0] for _, spans in result for span in spans} == set(KINDS)
    for text, spans in result:
        assert [span for span in spans if span[0] != "entropy"] == pattern_spans(text)


def test_max_window_entropy_matches_brute_force(frame):
    def shannon_entropy(window: str) -> float:
        return -sum(
            count / ENTROPY_WINDOW_SIZE * math.log2(count / ENTROPY_WINDOW_SIZE)
            for count in Counter(window).values()
        )

    rng = random.Random(2)
    candidates = [
        "".join(
            rng.choices(
                KEY_ALPHABET[-alphabet_size:], k=rng.randint(ENTROPY_WINDOW_SIZE, 90)
            )
        )
        for alphabet_size in range(1, 67)
    ]
    expected = [
        (
            text,
            max(
                shannon_entropy(text[start : start + ENTROPY_WINDOW_SIZE])
                for start in range(len(text) - ENTROPY_WINDOW_SIZE + 1)
            ),
        )
        for text in candidates
    ]
    assert_rows_equal(
        frame("text string", zip(candidates)).select(
            "text", max_window_entropy(F.col("text"))
        ),
        expected,
    )


def test_entropy_scan_applies_character_class_thresholds_and_allow_list(cluttered):
    secrets = [
        RANDOM_KEY,
        "9F86D081884C7D659A2FEAA0",
        "k3x9q7w2m5z8r4t6v1b0n",
        "y" * 2036 + RANDOM_KEY + "z" * 999,
    ]
    non_secrets = [
        "9Z86z081884y7z659x2ZwxxO",
        "1a1a1a1a1a1a1a1a1a1a1a1a",
        "3f2504e0-4f89-41d3-9a0c-b305e82c7361",
        "AbstractSingletonProxyFactoryBean",
        "docs/guide/2024/quick-start_v2",
        f"EXAMPLE{RANDOM_KEY}",
        f"sha512-{RANDOM_KEY}",
    ]
    documents = cluttered(
        enumerate(f"🙂 {candidate}." for candidate in secrets + non_secrets)
    )
    detected = {text[2:-1]: spans for text, spans in spans_by_text(documents) if spans}
    assert detected == {secret: [("entropy", 2, 2 + len(secret))] for secret in secrets}
    assert dict(spans_by_text(documents, allow_list=()))[f"🙂 EXAMPLE{RANDOM_KEY}."]


def test_redaction_merges_overlapping_spans(cluttered):
    rows = [
        (1, f"\ufeff🙂 token={'9f' * 20}, \ufeff{RANDOM_KEY}"),
        (2, f"{RANDOM_KEY}\ufeff!"),
        (3, "plain"),
        (4, None),
    ]
    expected = [
        (1, "\ufeff🙂 #, \ufeff#", "clash"),
        (2, "#\ufeff!", "clash"),
        (3, "plain", "clash"),
        (4, None, "clash"),
    ]
    assert_rows_equal(
        redact_secrets(cluttered(rows), "#").select("doc_id", "text", "secrets"),
        expected,
    )
