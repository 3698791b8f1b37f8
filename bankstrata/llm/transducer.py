"""A word-level BPE tokenizer compiled into a deterministic transducer that emits token counts.

A token sequence is the BPE encoding of its text if and only if no merge would have applied across the boundary of
two adjacent tokens (Berglund, Martens and van der Merwe, 2024), so the transducer never has to apply merges. Its
state lists the *candidates* for the current token, each with the completions that may follow the previous token.
A transition emits the number of tokens that all candidates have completed. Any corpus visits only a small part of
the state space, so transitions are compiled lazily.
"""

from __future__ import annotations

import json
import re
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers

from bankstrata.llm.token_ids import is_word_tokenizer

START = 0
SYMBOL_BITS = 21
# Special tokens are replaced with this sentinel, which never occurs in valid text.
SPECIAL = "\ud800"
# Contractions that the pre-tokenizer pattern treats as separate words.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_WORD_END = "\0"
_NO_TOKEN = -1
_SPACE = ""
_LETTER = "letter"
_NUMBER = "number"
_OTHER = "other"
_TABLE_BITS, _MAX_MOVES = 21, 600_000

# Each candidate is (prefix, bitmask of allowed tokens with that prefix, count of completed tokens not yet emitted).
# If the prefix is empty, the previous token's index replaces the bitmask.
Candidates = tuple[tuple[str, int, int], ...]
_NEW_WORD: Candidates = (("", _NO_TOKEN, 0),)


class WordMachine:
    """State machine that consumes the byte-level characters of one word, followed by the end-of-word marker."""

    def __init__(self, model: dict):
        def normalize_suffix(token: str) -> str:
            return token.replace(model["end_of_word_suffix"], _WORD_END)

        alphabet = [
            token
            for token in map(normalize_suffix, model["vocab"])
            if len(token.removesuffix(_WORD_END)) == 1
        ]
        self._made: dict[str, tuple[str, int]] = {}
        self._merges_after = defaultdict(list)
        # A token's lineage is its first character plus the merges that extended it. Later merges sort first.
        self._lineage = {char: (char,) for char in alphabet}
        for rank, pair in enumerate(model["merges"]):
            left, right = map(
                normalize_suffix, pair.split() if isinstance(pair, str) else pair
            )
            if (
                left not in self._lineage
                or right not in self._lineage
                or left + right in self._lineage
            ):
                raise ValueError("each merge must make a new token of two earlier ones")
            self._made[left + right] = right, rank
            self._merges_after[left].append((right, rank))
            self._lineage[left + right] = (*self._lineage[left], -rank)
        self._tokens = sorted(self._lineage)
        self._lineages = sorted(self._lineage.values())
        self._by_lineage = np.array(
            [
                bisect_left(self._lineages, self._lineage[token])
                for token in self._tokens
            ]
        )
        self._followers = lru_cache(maxsize=8192)(self._find_followers)
        self._span = lru_cache(maxsize=2**16)(self._find_span)

    def read(self, candidates: Candidates, chars: str) -> tuple[Candidates, int]:
        """Consume ``chars`` and return the updated candidates and the number of tokens emitted."""
        emitted = 0
        for char in chars:
            viable = []
            for prefix, allowed, pending in candidates:
                start, size = self._span(prefix + char)
                mask = (
                    allowed >> (start - self._span(prefix)[0])
                    if prefix
                    else self._followers(allowed) >> start
                )
                mask &= (1 << size) - 1
                if mask & 1 and self._tokens[start] == prefix + char:
                    viable.append(("", start, pending + 1))
                    mask -= 1
                if mask:
                    viable.append((prefix + char, mask, pending))
            confirmed = min(pending for _, _, pending in viable)
            candidates = tuple(
                (prefix, allowed, pending - confirmed)
                for prefix, allowed, pending in sorted(viable)
            )
            emitted += confirmed
        return candidates, emitted

    def finish(self, candidates: Candidates, chars: str = "") -> int:
        """Return the number of tokens emitted by a word's remaining characters and the end-of-word marker."""
        return (
            self.read(candidates, chars + _WORD_END)[1]
            if chars or candidates != _NEW_WORD
            else 0
        )

    def _find_span(self, prefix: str) -> tuple[int, int]:
        """Return the index of the first token starting with ``prefix`` and the number of such tokens."""
        start = bisect_left(self._tokens, prefix)
        return start, bisect_left(self._tokens, prefix + "\U0010ffff", start) - start

    def _find_followers(self, token_index: int) -> int:
        """Return a bitmask of the tokens that may follow the given token."""
        allowed = np.ones(len(self._tokens), bool)
        suffix = self._tokens[token_index] if token_index != _NO_TOKEN else None
        rank_limit = len(self._made)
        while suffix:
            for right, rank in self._merges_after.get(suffix, ()):
                if rank < rank_limit:
                    # This merge rules out every token whose first subword is still ``right`` at this rank.
                    start = bisect_left(self._lineages, self._lineage[right])
                    allowed[
                        start : bisect_left(
                            self._lineages, (*self._lineage[right], 1 - rank), start
                        )
                    ] = False
            suffix, rank_limit = self._made.get(suffix, (None, 0))
        return int.from_bytes(
            np.packbits(allowed[self._by_lineage], bitorder="little"), "little"
        )


class Transducer:
    """Transducer over code points that combines lowercasing, word splitting and a ``WordMachine``."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        model = config["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            not is_word_tokenizer(config)
            or not model.get("end_of_word_suffix")
            or any(map(model.get, unsupported))
        ):
            raise ValueError(
                "only a lower-case word tokenizer with plain BPE and a word-end mark can be compiled"
            )
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._words = WordMachine(model)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._spell = lru_cache(maxsize=2**16)(self._find_spelling)
        self._reset()

    def symbols(self, text: str) -> str:
        """Convert text to transducer input: NFC-normalized, with each special token replaced by ``SPECIAL``."""
        normalize = normalizers.NFC().normalize_str
        parts = self._specials.split(text)
        return SPECIAL.join(
            part if unicodedata.is_normalized("NFC", part) else normalize(part)
            for part in parts
        )

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process a batch of code point rows, each from its own state. Return the final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states << SYMBOL_BITS | symbols
            slots = (keys * 0x2545F4914F6CDD1D >> 64 - _TABLE_BITS) % 2**_TABLE_BITS
            cached_keys, transitions = self._table.take(slots, axis=0).T
            if len(misses := np.flatnonzero(cached_keys != keys)):
                transitions[misses] = [
                    self._moves.get(key) or self._compile(key)
                    for key in keys[misses].tolist()
                ]
                self._table[slots[misses]] = np.column_stack(
                    [keys[misses], transitions[misses]]
                )
            states = transitions >> 16
            counts += transitions & 0xFFFF
        return states, counts

    def make_room(self, state_id: int) -> int:
        """Clear the transition cache if it is too large. Return the ID to use in place of ``state_id``."""
        state = self._states[state_id]
        if len(self._moves) + 4 * len(self._states) > _MAX_MOVES:
            self._reset()
        return self._number(state)

    def _reset(self) -> None:
        self._states, self._numbers, self._moves = [], {}, {}
        # Cache of recent transitions, indexed by a hash of state and symbol to allow vectorized lookups.
        self._table = np.full((2**_TABLE_BITS, 2), -1)
        self._number((_SPACE, _NEW_WORD))

    def _number(self, state: tuple[str, Candidates]) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _compile(self, key: int) -> int:
        """Compile one transition and return its next state ID and emitted token count, packed into an integer."""
        (mode, candidates), symbol = self._states[key >> SYMBOL_BITS], chr(
            key % 2**SYMBOL_BITS
        )
        emitted = int(symbol == SPECIAL)
        for kind, chars in self._spell(" " if symbol == SPECIAL else symbol):
            mode, candidates, count = self._step(mode, candidates, kind, chars)
            emitted += count
        self._moves[key] = self._number((mode, candidates)) << 16 | emitted
        return self._moves[key]

    def _step(
        self, mode: str, candidates: Candidates, kind: str, chars: str
    ) -> tuple[str, Candidates, int]:
        """Consume one character. ``mode`` is the current word's character class or a contraction prefix."""
        emitted = 0
        if mode.startswith("'"):
            if mode + chars in CONTRACTIONS:
                return _SPACE, _NEW_WORD, self._words.finish(_NEW_WORD, mode + chars)
            if chars and any(
                contraction.startswith(mode + chars) for contraction in CONTRACTIONS
            ):
                return mode + chars, _NEW_WORD, 0
            candidates, emitted = self._words.read(_NEW_WORD, mode[1:] or "'")
            emitted += self._words.finish(_NEW_WORD, "'") if mode[1:] else 0
            mode = _LETTER if mode[1:] else _OTHER
        if kind != mode or kind == _NUMBER:
            candidates, emitted = _NEW_WORD, emitted + self._words.finish(candidates)
            if chars == "'":
                return chars, candidates, emitted
        candidates, count = self._words.read(candidates, chars)
        return kind, candidates, emitted + count

    def _find_spelling(self, symbol: str) -> list[tuple[str, str]]:
        """Lowercase ``symbol`` and return the class and byte-level encoding of each resulting character.

        Uses the tokenizer's own normalizer and pre-tokenizer because their Unicode tables differ from Python's.
        """
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        encoded = []
        for char in normalizers.Lowercase().normalize_str(symbol):
            if not (pre_tokens := pre_tokenize(char)):
                encoded.append((_SPACE, ""))
            elif len(pre_tokenize("a" + char)) == 1:
                encoded.append((_LETTER, pre_tokens[0][0]))
            else:
                encoded.append(
                    (
                        _NUMBER if len(pre_tokenize(2 * char)) == 2 else _OTHER,
                        pre_tokens[0][0],
                    )
                )
        return encoded
