"""Cross-document substring deduplication using seed-and-extend matching.

*Seed.* Each window of ``min_words`` words selects its minimum-hash n-gram as its anchor (winnowing). Identical windows
select the same anchor at the same offset, so only documents that share an anchor can share a window.

*Extend.* Each occurrence of a shared anchor is joined only to the first occurrence in the corpus, not all pairs, and
the match is extended word by word in both directions. Matches of at least ``min_words`` words are duplicates.

A window not covered by the match differs from the first occurrence but may still appear in a third document. These
windows are compared by hash so that no duplicates are missed. Near-duplicates all differ from the first occurrence at
the same positions, so a seed's consecutive windows are first compared as one *segment*. Only the first document that
contains a segment explodes it into individual windows.

A text that repeats a short phrase produces a seed per repetition. Overlapping duplicate spans and identical segments
are merged within the task, so such a text emits only a few rows regardless of its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.arrays import (
    WordBatch,
    to_list_array,
    lengths_to_offsets,
    compute_coverage,
    from_list_array,
    mix,
    rolling_reduce,
    owners,
    concat_ranges,
)
from bankstrata.llm.tasks import map_texts, text_or_empty, text_udf
from bankstrata.operators.frames import union_all
from bankstrata.operators.skew import find_hot_keys, preaggregate_hot_keys, skew_join
from bankstrata.runtime import default_setting, materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The version is a text hash that distinguishes rows with the same id but different texts.
_TEXT_KEY = ["doc_id", "version"]
_SEED_SCHEMA = "anchor long, doc_id long, version long, is_single boolean"
_PASSAGE_SCHEMA = (
    "anchor long, first_id long, first_version long, lead int, words binary"
)
_MATCH_SCHEMA = (
    "doc_id long, version long, start int, end int, anchor long, windows array<long>"
)
_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: int, end: int>>"


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, anchor_words: int = 12
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also appears in a document with a smaller ``doc_id``.

    Returns every row with the deduplicated ``text``, the original word count ``n_words``, ``n_removed``, and the
    maximal ``repeats`` as half-open ranges of word indices. Existing columns with these names are overwritten.
    Duplicates are detected on the original input, and whitespace outside them is preserved. ``anchor_words`` affects
    only performance, not the result.

    Null and short texts are unchanged, as are passages repeated only within one document. Rows with the same id are
    not deduplicated against each other, and duplicate rows are searched only once. Rows with a null id are excluded
    from matching and keep their text.
    """
    keys = [F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()).alias("version")]
    texts = documents.filter("doc_id IS NOT NULL").select(
        *keys, text_or_empty().alias("text")
    )
    hot_ids = find_hot_keys(texts, "doc_id")
    hot_keys = (
        find_hot_keys(texts.filter(F.col("doc_id").isin(hot_ids)), *_TEXT_KEY)
        if hot_ids
        else []
    )
    texts = preaggregate_hot_keys(
        texts, "doc_id", hot_ids, lambda hot_df: hot_df.distinct()
    )
    # Each step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
    with default_setting(documents.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        duplicates = _find_duplicate_spans(
            texts, _Winnowing(min_words, min(anchor_words, min_words))
        )
    spans = duplicates.groupBy(*_TEXT_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )

    df = skew_join(
        documents.select(*keys, F.struct("*").alias("document")),
        spans,
        _TEXT_KEY,
        "left",
        hot_keys,
    )
    remove_spans_udf = text_udf(documents.sparkSession, _remove_spans, _RESULT_SCHEMA)
    df = df.select(
        "document",
        remove_spans_udf(F.col("document.text").cast("string"), "spans").alias(
            "outcome"
        ),
    )
    document = F.col("document")
    for name in df.schema["outcome"].dataType.names:
        document = document.withField(name, F.col("outcome")[name])
    return df.select(document.alias("document")).select("document.*")


def _find_duplicate_spans(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return word spans (``doc_id``, ``version``, ``start``, ``end``) that together cover all duplicate passages."""
    seeds = materialize(map_texts(texts, winnowing.anchors, _SEED_SCHEMA), "seeds")
    # Deduplicate after repartitioning to reuse the shuffle that the joins already need.
    texts = texts.repartition(*_TEXT_KEY).dropDuplicates(_TEXT_KEY)

    anchors = seeds.groupBy("anchor").agg(
        F.min(F.struct(*_TEXT_KEY)).alias("leader"), F.max("doc_id").alias("last_id")
    )
    by_first_doc = (
        anchors.filter("leader.doc_id < last_id")
        .select("leader.*", "anchor")
        .groupBy(*_TEXT_KEY)
    )
    first_docs = texts.join(
        by_first_doc.agg(F.collect_list("anchor").alias("anchors")), _TEXT_KEY
    )
    passages = map_texts(first_docs, winnowing.passages, _PASSAGE_SCHEMA)

    pairs = skew_join(seeds, passages, ["anchor"], hot=find_hot_keys(seeds, "anchor"))
    pairs = pairs.filter(
        "NOT (doc_id = first_id AND version = first_version AND is_single)"
    ).groupBy(*_TEXT_KEY)
    pairs = pairs.agg(
        F.collect_set(F.struct("anchor", "first_id", "lead", "words")).alias("passages")
    )
    matches = materialize(
        map_texts(texts.join(pairs, _TEXT_KEY), winnowing.extend, _MATCH_SCHEMA),
        "matches",
    )

    segments = materialize(
        _resolve_exact_duplicates(matches.filter("windows IS NOT NULL")), "stretches"
    )
    span_dfs = [
        matches.filter("windows IS NULL"),
        segments.filter("windows IS NULL"),
        _find_duplicate_windows(segments),
    ]
    return union_all(df.select(*_TEXT_KEY, "start", "end") for df in span_dfs)


def _resolve_exact_duplicates(segments: DataFrame) -> DataFrame:
    """Return all segments, setting ``windows`` to null for exact duplicates of a segment in an earlier document."""
    segments = segments.withColumn("digest", F.xxhash64("windows"))
    keys = ["anchor", "digest"]
    joined = skew_join(
        segments,
        _find_shared_keys(segments, *keys),
        keys,
        "left",
        find_hot_keys(segments, *keys),
    )
    unresolved_windows = F.when(F.col("doc_id") > F.col("first_id"), None).otherwise(
        F.col("windows")
    )
    return joined.withColumn("windows", unresolved_windows).drop("digest", "first_id")


def _find_duplicate_windows(segments: DataFrame) -> DataFrame:
    """Explode ``windows`` and return those also found in an earlier document, with their ``start`` and ``end``."""
    candidates = segments.select("*", F.size("windows").alias("size"))
    candidates = candidates.select(
        "*", F.posexplode("windows").alias("step", "window")
    ).selectExpr(
        *_TEXT_KEY,
        "start + step AS start",
        "end - size + step + 1 AS end",
        "anchor",
        "window",
    )
    keys = ["anchor", "window"]
    joined = skew_join(
        candidates,
        _find_shared_keys(candidates, *keys),
        keys,
        hot=find_hot_keys(candidates, *keys),
    )
    return joined.filter("doc_id > first_id")


def _find_shared_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in multiple documents, with their smallest ``doc_id`` as ``first_id``."""
    id_ranges = df.groupBy(*keys).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return id_ranges.filter("first_id < last_id").drop("last_id")


@dataclass(frozen=True)
class _Winnowing:
    """Executor-side seed-and-extend steps. Word indices are contiguous across all texts in a batch slice."""

    min_words: int
    anchor_words: int

    def seeds(self, words: WordBatch, hashes: np.ndarray) -> np.recarray:
        """Return each seed's ``anchor``, ``text`` index, position (``place``), ``first`` window and window count."""
        ngram_hashes = rolling_reduce(mix, hashes, self.anchor_words)
        # Pack the position into the low 32 bits so the minimum identifies the leftmost n-gram with the lowest hash.
        packed = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        starts, text_idx = words.windows(self.min_words)
        window_minima = rolling_reduce(
            np.minimum, packed, self.min_words - self.anchor_words + 1
        )[starts]
        selected = window_minima.astype(np.uint32).astype(np.int64)
        run_idx = np.flatnonzero(np.diff(selected, prepend=-1))
        positions = selected[run_idx]
        window_counts = np.diff(run_idx, append=len(starts))
        fields = (
            ngram_hashes[positions].view(np.int64),
            text_idx[run_idx],
            positions,
            starts[run_idx],
            window_counts,
        )
        return np.rec.fromarrays(fields, names="anchor,text,place,first,windows")

    def anchors(self, batch: pa.RecordBatch) -> dict:
        """Return the distinct anchors of each text. ``is_single`` marks those with exactly one seed in that text."""
        words = WordBatch.split(batch["text"])
        seeds, counts = _first_seeds_per_text(self.seeds(words, words.hashes()))
        key_columns = {name: batch[name].take(seeds.text) for name in _TEXT_KEY}
        return {"anchor": seeds.anchor, **key_columns, "is_single": counts == 1}

    def passages(self, batch: pa.RecordBatch) -> dict:
        """Extract the ``words`` covered by each listed anchor's windows. ``lead`` is the anchor's word offset."""
        words = WordBatch.split(batch["text"])
        seeds, _ = _first_seeds_per_text(self.seeds(words, words.hashes()))
        anchors, offsets = from_list_array(batch["anchors"])
        seeds = seeds[
            np.isin(seeds.anchor + seeds.text, anchors.to_numpy() + owners(offsets))
        ]
        starts = words.starts[seeds.first]
        lengths = words.ends[seeds.first + seeds.windows + self.min_words - 2] - starts
        return {
            "anchor": seeds.anchor,
            "first_id": batch["doc_id"].take(seeds.text),
            "first_version": batch["version"].take(seeds.text),
            "lead": seeds.place - seeds.first,
            "words": [
                words.data[start : start + length].tobytes()
                for start, length in zip(starts, lengths)
            ],
        }

    def extend(self, batch: pa.RecordBatch) -> dict:
        """Extend seeds against their reference ``passages``. Return duplicate spans, then unresolved segments."""
        words = WordBatch.split(batch["text"])
        hashes = words.hashes()
        seeds = self.seeds(words, hashes)

        ref_passages = batch["passages"].flatten()
        anchors, unique_idx = np.unique(
            ref_passages.field("anchor").to_numpy(), return_index=True
        )
        ref_passages = ref_passages.take(unique_idx)
        seeds = seeds[np.isin(seeds.anchor, anchors)]
        ref_idx = np.searchsorted(anchors, seeds.anchor)
        ref_words = WordBatch.split(ref_passages.field("words"))
        ref_hashes = ref_words.hashes()
        anchor_offset = ref_passages.field("lead").to_numpy()[ref_idx]
        ref_pos = ref_words.bounds[ref_idx] + anchor_offset

        max_left = np.minimum(seeds.place - words.bounds[seeds.text], anchor_offset)
        max_right = np.minimum(
            words.bounds[seeds.text + 1] - seeds.place,
            ref_words.bounds[ref_idx + 1] - ref_pos,
        )
        start = seeds.place - _compute_match_lengths(
            hashes, seeds.place - 1, ref_hashes, ref_pos - 1, max_left, -1
        )
        end = seeds.place + _compute_match_lengths(
            hashes, seeds.place, ref_hashes, ref_pos, max_right, 1
        )
        is_later = (
            batch["doc_id"].to_numpy()[seeds.text]
            > ref_passages.field("first_id").to_numpy()[ref_idx]
        )
        is_duplicate = is_later & (end - start >= self.min_words)
        dup_starts, dup_ends = _merge_word_ranges(
            words, start[is_duplicate], end[is_duplicate]
        )

        windows = concat_ranges(seeds.first, seeds.windows)
        seed_idx = owners(lengths_to_offsets(seeds.windows))
        is_unresolved = (windows < start[seed_idx]) | (
            windows + self.min_words > end[seed_idx]
        )
        windows = windows[is_unresolved]
        seed_idx = seed_idx[is_unresolved]
        window_hashes = rolling_reduce(mix, hashes, self.min_words)[windows].view(
            np.int64
        )
        run_idx = np.flatnonzero(
            (np.diff(seed_idx, prepend=-1) != 0) | (np.diff(windows, prepend=-1) != 1)
        )
        sizes = np.diff(run_idx, append=len(windows))
        # A segment's first and last windows both contain its anchor, so together they cover all of its words.
        keys = np.stack(
            [
                seeds.text[seed_idx[run_idx]],
                sizes,
                window_hashes[run_idx],
                window_hashes[run_idx + sizes - 1],
            ]
        )
        first, last = _find_chain_bounds(keys, windows[run_idx], self.min_words)
        heads = run_idx[first]
        tails = run_idx[last]
        sizes = sizes[first]
        segments = to_list_array(
            pa.array(window_hashes[concat_ranges(heads, sizes)]),
            lengths_to_offsets(sizes),
        )

        starts = np.concatenate([dup_starts, windows[heads]])
        ends = np.concatenate([dup_ends, windows[tails + sizes - 1] + self.min_words])
        text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
        return {
            "doc_id": batch["doc_id"].take(text_idx),
            "version": batch["version"].take(text_idx),
            "start": starts - words.bounds[text_idx],
            "end": ends - words.bounds[text_idx],
            "anchor": pa.concat_arrays(
                [
                    pa.nulls(len(dup_starts), pa.int64()),
                    pa.array(seeds.anchor[seed_idx[heads]]),
                ]
            ),
            "windows": pa.concat_arrays(
                [pa.nulls(len(dup_starts), segments.type), segments]
            ),
        }


def _merge_word_ranges(
    words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open word ranges within each text and return their starts and ends."""
    covered = compute_coverage(starts, ends, len(words.starts)) > 0
    continues_range = np.zeros(len(covered) + 1, bool)
    continues_range[1:-1] = covered[:-1] & covered[1:]
    continues_range[words.bounds] = False
    return (
        np.flatnonzero(covered & ~continues_range[:-1]),
        np.flatnonzero(covered & ~continues_range[1:]) + 1,
    )


def _find_chain_bounds(
    keys: np.ndarray, positions: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each chain of equal ``keys`` columns spaced at most ``max_gap`` apart."""
    order = np.lexsort([positions, *keys])
    linked = np.zeros(len(order) + 1, bool)
    linked[1:-1] = ~np.diff(keys[:, order]).any(axis=0) & (
        np.diff(positions[order]) <= max_gap
    )
    return order[~linked[:-1]], order[~linked[1:]]


def _first_seeds_per_text(seeds: np.recarray) -> tuple[np.recarray, np.ndarray]:
    """Return the first seed and the seed count for each (anchor, text) pair."""
    _, first_idx, counts = np.unique(
        seeds.anchor + seeds.text, return_index=True, return_counts=True
    )
    return seeds[np.sort(first_idx)], counts[np.argsort(first_idx)]


def _compute_match_lengths(
    hashes: np.ndarray,
    pos: np.ndarray,
    ref_hashes: np.ndarray,
    ref_pos: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions in direction ``step``, up to ``max_lengths``."""
    lengths = np.zeros(len(max_lengths), np.int64)
    active = np.flatnonzero(max_lengths)
    while len(active):
        shift = step * lengths[active]
        active = active[
            hashes[pos[active] + shift] == ref_hashes[ref_pos[active] + shift]
        ]
        lengths[active] += 1
        active = active[lengths[active] < max_lengths[active]]
    return lengths


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Merge overlapping word spans into maximal ranges and remove them from the texts."""
    words = WordBatch.split(texts)
    flat_spans, offsets = from_list_array(spans)
    starts, ends = (
        flat_spans.field(name).to_numpy() + words.bounds[owners(offsets)]
        for name in ("start", "end")
    )
    starts, ends = _merge_word_ranges(words, starts, ends)
    offsets = np.searchsorted(starts, words.bounds)
    text_idx = owners(offsets)

    # Remove each span together with its trailing whitespace.
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.text_bounds[text_idx + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    data = words.data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    new_offsets = (
        words.text_bounds - lengths_to_offsets(byte_ends - byte_starts)[offsets]
    ).astype(np.int32)
    buffers = [
        texts.is_valid().take(np.arange(len(texts))).buffers()[1],
        pa.py_buffer(new_offsets),
        pa.py_buffer(data),
    ]

    removed_spans = [
        pa.array(positions - words.bounds[text_idx], pa.int32())
        for positions in (starts, ends)
    ]
    columns = {
        "text": pa.Array.from_buffers(pa.string(), len(texts), buffers),
        "n_words": pa.array(np.diff(words.bounds)),
        "n_removed": pa.array(np.diff(lengths_to_offsets(ends - starts)[offsets])),
        "repeats": to_list_array(
            pa.StructArray.from_arrays(removed_spans, ["start", "end"]), offsets
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
