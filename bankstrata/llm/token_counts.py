"""Token counting with a finite-state transducer, without materializing the tokens.

Texts are split into fixed-length chunks regardless of token boundaries, and all chunks are processed in parallel. Each
chunk yields a *state map* from its possible entry states to the exit state and the number of tokens emitted. These maps
compose associatively, so a parallel prefix scan gives the cumulative count before each chunk.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.arrays import lengths_to_offsets
from bankstrata.llm.tasks import text_or_empty, text_udf
from bankstrata.llm.token_ids import broadcast_file
from bankstrata.llm.transducer import START, Transducer

CHUNK_SYMBOLS = 128
CHUNKS_PER_SCAN = 8192
# The state depends mostly on recent input, so this many preceding symbols almost always predict a chunk's entry state.
_LOOK_BACK = 16


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the UTF-8 length ``n_bytes`` and token count ``n_tokens`` of each full ``text``.

    ``tokenizer_path`` points to a ``tokenizers`` file for lowercase BPE with end-of-word markers. Counts match that
    library's output without added special tokens. A special token in the text counts as one token. Null and empty
    texts have zero bytes and tokens. Rows are processed independently, so duplicates and null ids pass through. Other
    columns are preserved unless they share a name with an output column.
    """
    definition = broadcast_file(documents.sparkSession, tokenizer_path)
    count_udf = text_udf(
        documents.sparkSession,
        lambda texts: count_tokens_per_text(_load_transducer(definition.value), texts),
        "long",
    )
    text = text_or_empty()
    return documents.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": count_udf(text)}
    )


def count_tokens_per_text(transducer: Transducer, texts: pa.Array) -> pa.Array:
    """Count the tokens in each text. Each text's last chunk is padded with spaces, which resets the transducer."""
    symbols = [
        transducer.symbols(text.decode(errors="replace"))
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    chunk_counts = [len(text) // CHUNK_SYMBOLS + 1 for text in symbols]
    stream = "".join(
        text.ljust(count * CHUNK_SYMBOLS) for text, count in zip(symbols, chunk_counts)
    )

    state, counts = START, []
    for offset in range(0, len(stream), CHUNKS_PER_SCAN * CHUNK_SYMBOLS):
        encoded = stream[offset : offset + CHUNKS_PER_SCAN * CHUNK_SYMBOLS].encode(
            "utf-32-le", "surrogatepass"
        )
        chunks = np.frombuffer(encoded, "<u4").reshape(-1, CHUNK_SYMBOLS)
        state = transducer.make_room(state)
        entries, targets, emitted = _build_state_maps(transducer, chunks, state)
        path, prefix_counts = prefix_scan(targets, emitted, len(chunks))
        state = int(entries[path[-1]] % 2**32)
        counts.append(np.diff(prefix_counts))
    return pa.array(
        np.diff(
            lengths_to_offsets(np.concatenate(counts))[lengths_to_offsets(chunk_counts)]
        )
    )


def prefix_scan(
    targets: np.ndarray, emitted: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry reached from entry 0 and the cumulative token count after each of 0 to ``steps`` chunks.

    The up-sweep composes state maps over 2, 4, 8, ... chunks. The down-sweep applies each level to all entries
    resolved so far, doubling their number.
    """
    levels = [(targets, emitted)]
    while 2 ** len(levels) <= steps:
        targets, emitted = targets[targets], emitted + emitted[targets]
        levels.append((targets, emitted))
    path = prefix_counts = np.zeros(1, np.int64)
    for targets, emitted in reversed(levels):
        prefix_counts = np.column_stack(
            [prefix_counts, prefix_counts + emitted[path]]
        ).ravel()
        path = np.column_stack([path, targets[path]]).ravel()
    return path[: steps + 1], prefix_counts[: steps + 1]


@lru_cache(maxsize=1)
def _load_transducer(definition: bytes) -> Transducer:
    return Transducer(definition)


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the state maps as sorted ``chunk << 32 | state`` entries, their target indices and their token counts.

    Each map starts with one predicted entry state and grows until it covers every exit state of the previous chunk.
    """
    predicted_states, _ = transducer.run(
        np.full(len(chunks) - 1, START), chunks[:-1, -_LOOK_BACK:]
    )
    pending = np.arange(len(chunks)) << 32 | np.append(initial_state, predicted_states)
    entries = exits = emitted = np.zeros(0, np.int64)
    while len(pending):
        states, counts = transducer.run(pending % 2**32, chunks[pending >> 32])
        reached = (pending >> 32) + 1 << 32 | states
        entries = np.append(entries, pending)
        exits = np.append(exits, reached)
        emitted = np.append(emitted, counts)
        pending = np.setdiff1d(reached[reached >> 32 < len(chunks)], entries)

    terminal = np.unique(exits[exits >> 32 == len(chunks)])
    entries = np.append(entries, terminal)
    exits = np.append(exits, terminal)
    emitted = np.append(emitted, 0 * terminal)
    order = np.argsort(entries)
    return entries[order], np.searchsorted(entries[order], exits[order]), emitted[order]
