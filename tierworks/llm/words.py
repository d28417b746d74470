"""Vectorized word splitting and hashing for text batches within a task, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit integers. It is bijective, so distinct inputs never collide."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def slice_by_size(
    sizes: np.ndarray, max_size: int, max_rows: int = 2**31
) -> Iterator[slice]:
    """Yield consecutive row slices within ``max_size`` and ``max_rows``. An oversized row gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 2**31
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size and row count to bound downstream memory usage."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes, max_rows
        ):
            yield batch[row_slice]


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the per-string offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` in a binary array split at ``offsets``, without copying the data."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    array = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (byte_offsets, values))],
    )
    return array.cast(pa.binary())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), counts_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def hash_words(words: pa.Array, seed: int = 1) -> np.ndarray:
    """Compute a 64-bit hash of each word. Different seeds give independent hashes."""
    data, offsets = get_string_buffers(words)
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    length_hashes = mix64(
        np.arange(_LONG_WORD_BYTES + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        + np.uint64(seed)
    )
    first_bytes = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(length_hashes.take(lengths, mode="clip") ^ first_bytes)
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - byte_offset
        next_bytes = uint64_view[starts[pending] + byte_offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ next_bytes)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[offsets[index] : offsets[index + 1]], seed
        )
    return hashes


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every sliding window of ``width`` words that fits within a single text."""
    text_indices, positions = expand_run_lengths(
        np.maximum(np.diff(offsets) - width + 1, 0)
    )
    return offsets[text_indices] + positions


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit rolling hash of each window that depends on its words and their order, but not its position."""
    base = int(_MIX_MULTIPLIERS[0])
    num_prefixes = len(word_hashes) + 1
    prefix_sums = np.zeros(num_prefixes, np.uint64)
    np.cumsum(
        word_hashes * np.cumprod(np.full(num_prefixes - 1, base, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(np.full(num_prefixes, pow(base, -1, 2**64), np.uint64))
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts])
