"""Exact substring deduplication across a corpus, using a count-min sketch as a prefilter.

Documents are hash-partitioned into blocks of a few megabytes, and window fingerprints are range-partitioned into
shards. Both counts scale with the corpus, so the sketch stays accurate at any size and no executor holds all of it.

1. Each block sends a sparse partial sketch to every shard. The shard merges them and returns a bitmap flagging entries
   with an estimated count of two or more. The sketch never underestimates, so there are no false negatives.
2. Each block sends the 128-bit fingerprints of only those candidates. The shard compares them exactly and clears the
   bits of the false positives.
3. Each block removes the words covered by the windows that are still flagged.

Texts are shuffled once. A block emits each fingerprint at most twice, so even a passage that appears in billions of
documents does not create a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from tierworks.llm.frames import prepare_text_batches
from tierworks.llm.words import (
    to_binary_array,
    counts_to_offsets,
    hash_windows,
    hash_words,
    mix64,
    get_string_buffers,
    split_words,
    window_starts,
)

# A depth of three with four counters per window gives a false positive rate of about 1%.
SKETCH_DEPTH, COUNTERS_PER_WINDOW = 3, 4.0
BLOCK_BYTES = 4 << 20

_BLOCKS_PER_SHARD = 2
_MESSAGE_SCHEMA = "block long, shard long, marks binary, keys binary"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    block_bytes: int = BLOCK_BYTES,
    counters_per_window: float = COUNTERS_PER_WINDOW,
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id``, ``n_words``, ``n_removed`` and ``text`` for each input row.

    A word is removed if it falls within ``window`` consecutive words that also occur elsewhere, even in the same
    document. Every occurrence is removed, and the remaining words are joined with single spaces. Texts shorter than
    the window keep all their words, and null texts become empty strings.

    IDs are only passed through, so null IDs are allowed and duplicate rows count as repeats of each other. Texts are
    never truncated, other columns are ignored, and empty input gives empty output. ``block_bytes`` and
    ``counters_per_window`` affect only performance.
    """
    texts = prepare_text_batches(documents)
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    layout = _SketchLayout(
        window, math.ceil(num_blocks / _BLOCKS_PER_SHARD), counters_per_window
    )
    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), num_blocks)
    ).repartition("block")

    def cogroup_by_block(
        responses: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(partial(func, layout), schema)
        )

    sketches = blocks.groupBy("block").applyInArrow(
        lambda rows: _build_sketch(layout, rows), _MESSAGE_SCHEMA
    )
    estimates = sketches.groupBy("shard").applyInArrow(
        lambda partials: _flag_candidate_duplicates(layout, partials), _MESSAGE_SCHEMA
    )
    duplicates = (
        cogroup_by_block(estimates, _get_candidate_fingerprints, _MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_confirm_duplicates, _MESSAGE_SCHEMA)
    )
    return cogroup_by_block(
        duplicates,
        _remove_duplicate_windows,
        "doc_id long, n_words long, n_removed long, text string",
    )


@dataclass(frozen=True)
class _SketchLayout:
    window: int
    shards: int
    counters_per_window: float


class _Block:
    """A block's word windows and its entries: the sorted window fingerprints, capped at two copies each.

    Entries are independent of row order, so they are deterministic across task retries.
    """

    def __init__(self, rows: pa.Table, layout: _SketchLayout) -> None:
        window, num_shards = layout.window, layout.shards
        self.words, self.word_bounds = split_words(rows["text"].combine_chunks())
        starts = window_starts(self.word_bounds, window)
        high, low = (
            hash_windows(hash_words(self.words, seed), starts, starts + window)
            for seed in (1, 2)
        )
        order, equals_previous = _argsort_fingerprints(high, low)
        is_entry = ~(equals_previous & np.roll(equals_previous, 1))
        self.starts = starts[order]
        self.entry_of_start = np.cumsum(is_entry) - 1
        self.high = high[order[is_entry]]
        self.low = low[order[is_entry]]
        shard_ids = (
            (self.high >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
        ).astype(np.int64)
        shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        self.shards = shard_ids[shard_starts]
        self.shard_bounds = np.append(shard_starts, len(shard_ids))

    def marked_by(self, responses: pa.Table) -> np.ndarray:
        """Return a boolean mask of the entries flagged in the shards' responses."""
        is_flagged = np.zeros(len(self.high), bool)
        for shard_index, bitmap in zip(
            np.searchsorted(self.shards, responses["shard"].to_numpy()),
            responses["marks"],
        ):
            start, stop = self.shard_bounds[shard_index : shard_index + 2]
            is_flagged[start:stop] = _unpack_bitmap(bitmap)[: stop - start]
        return is_flagged


def _build_sketch(layout: _SketchLayout, rows: pa.Table) -> pa.Table:
    """Build a block's sparse sketch: one 32-bit key per entry, from which its counter indices are derived."""
    block = _Block(rows, layout)
    sketch_keys = to_binary_array(block.high.astype(np.uint32), block.shard_bounds)
    return _build_message_table(
        pa.repeat(rows["block"][0], len(block.shards)), block.shards, keys=sketch_keys
    )


def _flag_candidate_duplicates(layout: _SketchLayout, sketches: pa.Table) -> pa.Table:
    """Merge the sketches one counter row at a time and flag entries whose minimum count exceeds 1."""
    data, offsets = get_string_buffers(sketches["keys"].combine_chunks())
    sketch_keys = np.frombuffer(data, np.uint32).astype(np.uint64)
    width = math.ceil(len(sketch_keys) * layout.counters_per_window)
    is_candidate = np.ones(len(sketch_keys), bool)
    for row in range(SKETCH_DEPTH):
        buckets = (mix64(sketch_keys + np.uint64(row << 32)) % np.uint64(width)).view(
            np.int64
        )
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        is_candidate &= counters[buckets] > 1
    return _build_message_table(
        sketches["block"],
        sketches["shard"],
        marks=_pack_bitmaps(is_candidate, offsets // 4),
    )


def _get_candidate_fingerprints(
    layout: _SketchLayout, rows: pa.Table, estimates: pa.Table
) -> pa.Table:
    """Return the full 128-bit fingerprints of a block's candidate duplicates."""
    block = _Block(rows, layout)
    is_candidate = block.marked_by(estimates)
    fingerprints = np.column_stack(
        [block.high[is_candidate], block.low[is_candidate]]
    ).ravel()
    offsets = 2 * counts_to_offsets(is_candidate)[block.shard_bounds]
    block_ids = pa.repeat(rows["block"][0], len(block.shards))
    bitmaps = _pack_bitmaps(is_candidate, block.shard_bounds)
    return _build_message_table(
        block_ids, block.shards, bitmaps, to_binary_array(fingerprints, offsets)
    ).filter(np.diff(offsets) > 0)


def _confirm_duplicates(suspects: pa.Table) -> pa.Table:
    """Clear false positives, leaving only fingerprints that occur at least twice flagged."""
    data, offsets = get_string_buffers(suspects["keys"].combine_chunks())
    order, equals_previous = _argsort_fingerprints(
        *np.frombuffer(data, np.uint64).reshape(-1, 2).T
    )
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = equals_previous | np.roll(equals_previous, -1)
    confirmed = []
    for bitmap, flags in zip(
        map(_unpack_bitmap, suspects["marks"]),
        np.split(is_duplicate, offsets[1:-1] // 16),
    ):
        bitmap[np.flatnonzero(bitmap)] = flags
        confirmed.append(np.packbits(bitmap).tobytes())
    return _build_message_table(
        suspects["block"], suspects["shard"], marks=pa.array(confirmed, pa.binary())
    )


def _remove_duplicate_windows(
    layout: _SketchLayout, rows: pa.Table, repeats: pa.Table
) -> pa.Table:
    """Remove the words covered by duplicate windows from a block's documents."""
    block = _Block(rows, layout)
    starts = block.starts[block.marked_by(repeats)[block.entry_of_start]]
    coverage_deltas = np.zeros(len(block.words) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + layout.window] -= 1
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    output_offsets = counts_to_offsets(keep_mask)[block.word_bounds]
    n_words = np.diff(block.word_bounds)
    output_words = pa.LargeListArray.from_arrays(
        output_offsets, block.words.filter(keep_mask)
    )
    columns = [
        rows["doc_id"],
        n_words,
        n_words - np.diff(output_offsets),
        pc.binary_join(output_words, " "),
    ]
    return pa.table(columns, ["doc_id", "n_words", "n_removed", "text"])


def _argsort_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and a mask of the sorted fingerprints that equal their predecessor."""
    order = np.argsort(high)
    same_high = _equals_previous(high[order])
    same_low = _equals_previous(low[order])
    if (same_high & ~same_low).any():
        order = np.lexsort((low, high))
        same_low = _equals_previous(low[order])
    return order, same_high & same_low


def _equals_previous(values: np.ndarray) -> np.ndarray:
    is_equal = np.zeros(len(values), bool)
    is_equal[1:] = values[1:] == values[:-1]
    return is_equal


def _pack_bitmaps(marks: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            np.packbits(marks[start:stop]).tobytes()
            for start, stop in zip(offsets, offsets[1:])
        ],
        pa.binary(),
    )


def _unpack_bitmap(marks: pa.BinaryScalar) -> np.ndarray:
    return np.unpackbits(np.frombuffer(marks.as_buffer(), np.uint8))


def _build_message_table(
    block_ids: pa.Array,
    shard_ids: pa.Array,
    marks: pa.Array | None = None,
    keys: pa.Array | None = None,
) -> pa.Table:
    payloads = [
        pa.nulls(len(shard_ids), pa.binary()) if payload is None else payload
        for payload in (marks, keys)
    ]
    return pa.table(
        [block_ids, shard_ids, *payloads], ["block", "shard", "marks", "keys"]
    )
