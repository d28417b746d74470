"""Text tokenization using a tokenizer file from the ``tokenizers`` library.

Encoding dominates the cost of packing and storing, and most of that time goes to repeated words. Each task therefore
splits its texts where the tokenizer would split them anyway, encodes each distinct fragment once, and reassembles the
cached token IDs. The result is identical to encoding the whole text with the library.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tierworks.llm.words import (
    to_binary_array,
    counts_to_offsets,
    get_string_buffers,
    split_batches,
)

_BATCH_BYTES = 4 << 20
_MAX_REMEMBERED_BYTES = 32 << 20
_STRINGS_PER_CALL, _WORDS_PER_STRING = 256, 32

# Lookup table of UTF-8 leading bytes that cannot start a Unicode whitespace character.
_STARTS_VISIBLE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_STOP = np.isin(np.arange(256), list(b".,;:!?"))

# If splitting this text into fragments changes its token IDs, the encoder falls back to encoding whole texts.
_PROBE = "It's  a test, isn't it?!\n\nYes.\nNo:\t3.14 (of 1,000) naïve Été\u00a0 x \u2003y ... end.\n \n"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file (a few megabytes) so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


def encode_batches(
    tokenizer: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield document batches, each with its flattened token IDs and per-text offsets.

    ``end_id`` is appended to every text. Special token strings inside a text are encoded as ordinary text.
    """
    encoder = None
    for batch in split_batches(batches, _BATCH_BYTES):
        encoder = encoder or FragmentEncoder(tokenizer.value)
        ids, offsets = encoder.encode(batch["text"])
        yield batch, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )
    # The worker process is reused, so release the memory for tasks in later stages.
    del encoder
    pa.default_memory_pool().release_unused()


class FragmentEncoder:
    """Tokenizer wrapper with a size-bounded cache of encoded fragments."""

    def __init__(self, definition: str) -> None:
        # Each task has one core. The library's thread pool and cache would only retain memory after the task ends.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        # Word boundaries are marked by either a suffix on the last token or a byte-level space prefix on the first.
        self._marks_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._marks_word[token_id] = (
                token.endswith(self._word_end)
                if self._word_end
                else token.startswith("Ġ")
            )
        self._forget()
        probe = pa.array([_PROBE])
        self._may_cut = np.array_equal(
            self._encode_fragments(probe)[0], self._encode_strings(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened 32-bit token IDs and per-text offsets."""
        return (
            self._encode_fragments(texts)
            if self._may_cut
            else self._encode_strings(texts)
        )

    def _forget(self) -> None:
        self._fragments, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _encode_fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._fragments.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = get_string_buffers(texts)
        split_offsets = _find_split_offsets(data, text_offsets)
        num_cached = len(self._fragments)
        # Dictionary encoding assigns indices in order of first occurrence, so cached fragments keep their indices.
        dict_array = pa.concat_arrays(
            [self._fragments, to_binary_array(data, split_offsets)]
        ).dictionary_encode()
        self._fragments = dict_array.dictionary
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_new(self._fragments[num_cached:].cast(pa.string())),
            ]
        )
        ids = self._ids.take(dict_array.indices[num_cached:])
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)],
        )

    def _encode_new(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's token IDs. Plain words are encoded in bulk, then split at word-boundary tokens."""
        is_word = pc.match_substring_regex(
            fragments, r"^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"
        ).to_numpy(zero_copy_only=False)
        data, offsets = get_string_buffers(words := fragments.filter(is_word))
        joined_words = to_binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_STRING], offsets[-1])
        )
        word_ids, _ = self._encode_strings(joined_words.cast(pa.string()))
        boundary_indices = np.flatnonzero(self._marks_word[word_ids])
        if len(boundary_indices) != len(words):
            return pa.LargeListArray.from_arrays(*self._encode_strings(fragments)[::-1])
        word_starts = (
            np.concatenate([[0], boundary_indices + 1])[:-1]
            if self._word_end
            else boundary_indices
        )
        other_ids, other_offsets = self._encode_strings(fragments.filter(~is_word))
        combined_ids = pa.LargeListArray.from_arrays(
            np.concatenate([word_starts, other_offsets + len(word_ids)]),
            np.concatenate([word_ids, other_ids]),
        )
        return combined_ids.take(
            np.where(is_word, np.cumsum(is_word), np.cumsum(~is_word) + len(words)) - 1
        )

    def _encode_strings(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, np.uint32)], []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = (
                strings[start : start + _STRINGS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts.extend(map(len, id_lists))
        return np.concatenate(ids), counts_to_offsets(counts)


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without breaking a token.

    Splits fall before a space that precedes a word, on both sides of a newline that precedes a word, between a letter
    and a punctuation mark, and between texts.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    positions = np.flatnonzero(data[:-1] < ord("A"))
    chars = data[positions]
    precedes_word = _STARTS_VISIBLE[data[positions + 1]] & ~is_split[positions + 1]
    line_breaks = positions[(chars == ord("\n")) & precedes_word]
    is_split[
        positions[
            ((chars == ord(" ")) & precedes_word)
            | (_IS_STOP[chars] & _IS_LETTER[data[positions - 1]])
        ]
    ] = True
    is_split[line_breaks] = is_split[line_breaks + 1] = True
    return np.flatnonzero(is_split)
