"""Best-fit bin packing of documents into training sequences, in bulk-synchronous iterations.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling"). Each
iteration range-sorts the pending chunks and the gaps (free space) in open sequences by descending size. Assignment then
reduces to bracket matching: gaps are opening brackets and chunks are closing brackets, which pairs each chunk with the
smallest free gap it fits. When chunks compete for a gap, the top-ranked one is assigned to it and the others go to the
next larger gaps. Nesting depth is a running sum, so the sweep is fully distributed. Gap sizes are then updated for the
next iteration.

Only the size histograms of chunks and gaps are collected to the driver. The iteration count depends on the length
distribution rather than the corpus size, and is typically about eight.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    when,
)

from tierworks.llm.frames import unused_column_name, prepare_text_batches
from tierworks.llm.tokenizing import encode_batches, broadcast_tokenizer
from tierworks.llm.words import to_binary_array, counts_to_offsets, expand_run_lengths
from tierworks.operators.ordered import running_sum, with_running_columns
from tierworks.runtime import materialize, union_all

# Once all pending chunks would fit in this fraction of the sequences, open new ones instead of iterating further.
_NEGLIGIBLE_FRACTION = 0.0005
_SWEEP_ORDER = ("falling_size", "is_piece", "id", "slot")


def split_into_chunks(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize rows into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (32-bit little-endian).

    ``end_id`` is appended to every document, so null or empty text yields one token. Documents longer than ``capacity``
    are split into full-length chunks, except that the first may be shorter. Document IDs are passed through unchanged:
    null IDs stay null, and duplicate rows produce duplicate chunks. Other columns are ignored.
    """
    chunk_batches = partial(
        _tokenize_and_chunk,
        broadcast_tokenizer(documents.sparkSession, tokenizer_path),
        end_id,
        capacity,
    )
    return prepare_text_batches(documents).mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_best_fit(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, replacing existing columns with those names.

    Chunks in a sequence are contiguous from offset 0, and their total ``length`` is at most ``capacity``. Duplicate
    rows are placed independently. A length that is null or outside 1 to ``capacity`` raises ``ValueError``. Ties in
    length are broken by input order. Other columns are preserved, and empty input produces empty output.
    """
    id_col = unused_column_name(chunks, "piece_id")
    indexed = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            id_col, monotonically_increasing_id()
        )
    )
    state = indexed.selectExpr(
        f"{id_col} AS id", "CAST(length AS BIGINT) AS size", "true AS is_piece"
    )
    placements = [
        state.limit(0).selectExpr("id AS piece", "id AS sequence_id", "size AS offset")
    ]
    num_opened = 0
    while (histograms := _size_histograms(state, capacity))[0].any():
        chunk_counts, gap_counts = histograms
        sizes = np.flatnonzero(chunk_counts)
        num_new = _sequences_to_open(chunk_counts, gap_counts, num_opened)
        new_gaps = chunks.sparkSession.range(
            num_opened, num_opened + num_new
        ).selectExpr("id", f"{capacity}L", "false")
        num_opened += num_new
        entries = state.filter(col("size") >= int(sizes[0])).union(new_gaps)
        updated = materialize(
            _update_gaps(_match_chunks_to_slots(entries, int(sizes[-1])), capacity)
        )
        placements.append(
            updated.filter("piece IS NOT NULL").selectExpr(
                "piece", "id AS sequence_id", "offset"
            )
        )
        state = updated.filter("slot = 0 AND size > 0").select("id", "size", "is_piece")
    return indexed.join(
        union_all(placements).withColumnRenamed("piece", id_col), id_col
    ).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    grouped = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    ids_sql = "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids"
    return grouped.selectExpr(
        "sequence_id", ids_sql, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _tokenize_and_chunk(
    tokenizer: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, ids, doc_offsets in encode_batches(tokenizer, end_id, batches):
        num_full_chunks, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
        doc_idx, chunk_idx = expand_run_lengths(num_full_chunks + 1)
        lengths = np.where(chunk_idx == 0, remainders[doc_idx] + 1, capacity)
        offsets = counts_to_offsets(lengths)
        columns = [
            batch["doc_id"].take(doc_idx),
            chunk_idx.astype(np.int32),
            offsets[:-1] - doc_offsets[doc_idx],
            lengths,
        ]
        yield pa.record_batch(
            [*columns, to_binary_array(ids, offsets)],
            ["doc_id", "piece", "start", "length", "ids"],
        )


def _size_histograms(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Count pending chunks and gaps by size."""
    size = when(col("size").between(1, capacity), col("size")).otherwise(0)
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_chunk, length, count in state.groupBy("is_piece", size).count().collect():
        counts[int(is_chunk), length] = count
    if counts[1, 0]:
        raise ValueError(f"{counts[1, 0]} pieces have no length from 1 to {capacity}")
    return counts[1], counts[0]


def _sequences_to_open(
    chunk_counts: np.ndarray, gap_counts: np.ndarray, num_opened: int
) -> int:
    """Return a lower bound on the new sequences needed for chunks above half the largest pending size.

    Chunks of at least a given size only fit gaps of at least that size, which gives bounds by both token count and
    chunk count. Smaller chunks do not open sequences yet, because they may fit in the space left by larger ones.
    """
    capacity = len(chunk_counts) - 1
    max_chunk_size = np.flatnonzero(chunk_counts)[-1]
    upper_bound = -(-chunk_counts.sum() // (capacity // max_chunk_size))
    if upper_bound <= _NEGLIGIBLE_FRACTION * num_opened:
        return int(upper_bound)
    sizes, lower_bounds = np.arange(capacity + 1), [0]
    for size in sizes[(chunk_counts > 0) & (2 * sizes > max_chunk_size)]:
        excess_tokens = (chunk_counts[size:] - gap_counts[size:]) @ sizes[size:]
        excess_chunks = chunk_counts[size:].sum() - gap_counts @ (sizes // size)
        lower_bounds += [
            -(-excess_tokens // capacity),
            -(-excess_chunks // (capacity // size)),
        ]
    return int(max(lower_bounds))


def _match_chunks_to_slots(entries: DataFrame, max_chunk_size: int) -> DataFrame:
    """Return every gap slot with its assigned chunk (``piece``), if any, along with the unmatched chunks.

    A gap that fits the largest chunk several times is split into that many slots, so short chunks need few iterations.
    """
    slots = entries.selectExpr(
        "*", f"IF(is_piece, 1, greatest(size DIV {max_chunk_size}, 1)) AS slots"
    )
    slots = slots.selectExpr("*", "explode(sequence(0, slots - 1)) AS slot")
    slots = slots.withColumn("falling_size", expr("-((size + slot) DIV slots)")).drop(
        "slots"
    )
    depth_delta = when(col("is_piece"), -1).otherwise(1)
    with_depth = with_running_columns(
        slots, [], _SWEEP_ORDER, {"depth": running_sum(depth_delta)}
    )
    # At each nesting level, slots alternate with their assigned chunks, with at most one of each per size.
    window = Window.partitionBy(col("depth") + col("is_piece").cast("long")).orderBy(
        *_SWEEP_ORDER
    )
    matched = with_depth.withColumns(
        {
            "piece": lead("id").over(window),
            "taken": -lead("falling_size").over(window),
            "by": lag("id").over(window),
        }
    )
    slot_columns = {
        name: when(~col("is_piece"), col(name)) for name in ("piece", "taken")
    }
    return matched.filter("NOT is_piece OR by IS NULL").withColumns(slot_columns)


def _update_gaps(matches: DataFrame, capacity: int) -> DataFrame:
    """Compute the ``offset`` of each assigned chunk and the remaining gap ``size`` of each sequence."""
    chunk_size = coalesce("taken", lit(0))
    window = Window.partitionBy("is_piece", "id").orderBy("slot")
    running_total = F.sum(chunk_size).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(chunk_size).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    offset = capacity - col("size") + running_total - chunk_size
    size = col("size") - total
    return matches.select(
        "is_piece", "id", "slot", "piece", offset.alias("offset"), size.alias("size")
    )
