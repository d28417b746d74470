"""Sharded binary storage for token IDs, with a minimal perfect hash index for constant-time lookup by document ID.

A store is a directory containing the following files. All numbers are little-endian.

``shard-N.ids``
    Raw token IDs for one range of documents, sorted by ``doc_id``: 16 bits each if the vocabulary fits, otherwise 32.
    Concatenated, the shards form the whole corpus, and they can be memory-mapped for training.
``shard-N.keys``
    The 64-bit ``doc_id`` of each document in the shard.
``index-N.mph``
    The index partition for document IDs whose XXH64 hash modulo the partition count is N. Contains the number of level
    bounds, the bounds and blocks of a ``PerfectHash``, then one ``SLOT`` per key. The slot's fingerprint is used to
    reject unknown keys.
``manifest.json``
    The token ID width, the number of index partitions and the token count of each shard. Written last.

Shards and index partitions are written by Spark tasks. Their contents depend only on the input, so task retries are
idempotent.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from tokenizers import Tokenizer

from tierworks.llm.frames import prepare_text_batches
from tierworks.llm.perfect_hash import BLOCK_DTYPE, PerfectHash
from tierworks.llm.tokenizing import encode_batches, broadcast_tokenizer
from tierworks.llm.words import (
    GOLDEN_RATIO_64,
    to_binary_array,
    counts_to_offsets,
    mix64,
    get_string_buffers,
    slice_by_size,
)
from tierworks.operators.hot_keys import get_shuffle_partitions
from tierworks.runtime import materialize
from tierworks.storage.files import FileSystemClient
from tierworks.storage.task_files import open_file, publishing

# Index entry holding a document's location. Offset and length are measured in tokens.
SLOT = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("length", "<u4"), ("shard", "<u4")]
)

DOCUMENTS_PER_SHARD = 1_000_000
KEYS_PER_INDEX_PART = 100_000

_PLACES = "doc_id long, shard long, offset long, length long"
_SPARK_HASH_SEED = 42
_IDS_PER_READ = 2 << 20
_FEW_RECORDS = 16


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store, holding its directory and manifest fields."""

    folder: str
    id_bytes: int
    index_parts: int
    shard_tokens: list[int]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open the store at a URI. Neither this nor ``get`` needs a Spark session, so training jobs can use both."""
        with open_file(f"{folder}/manifest.json") as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token IDs, or None if not found. Takes a few small reads regardless of store size."""
        key = np.array([doc_id], "<i8")
        key_hash = int.from_bytes(
            xxhash.xxh64_digest(key.tobytes(), _SPARK_HASH_SEED), signed=True
        )
        location = self._find(key_hash % self.index_parts, key)
        return self._read_ids(location) if location.num_rows else None

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return spark.range(len(self.shard_tokens)).mapInArrow(
            self._read_keys, "doc_id long"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``start``, ``n_tokens`` and 32-bit token ``ids`` for each distinct stored ``doc_id`` in ``keys``.

        ``start`` is the document's token offset in the corpus. Only keys and locations are shuffled, never token IDs.
        """
        lookup_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        partitioned_keys = lookup_keys.withColumn(
            "part", _index_part_id(self.index_parts)
        ).repartition("part")
        locations = partitioned_keys.sortWithinPartitions("part").mapInArrow(
            self._find_all, _PLACES
        )
        sorted_locations = _repartition_by_shard(
            locations, len(self.shard_tokens)
        ).sortWithinPartitions("offset")
        return sorted_locations.mapInArrow(
            self._read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _read_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in filter(self.shard_tokens.__getitem__, batch["id"].to_pylist()):
                with open_file(_shard_path(self.folder, shard, "keys")) as file:
                    yield pa.record_batch({"doc_id": np.frombuffer(file.read(), "<i8")})

    def _find_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, batch in _group_sorted_batches(batches, "part"):
            yield self._find(part, batch["doc_id"].to_numpy())

    def _find(self, part: int, doc_ids: np.ndarray) -> pa.RecordBatch:
        """Look up document locations in one index partition, omitting IDs that are not found."""
        with open_file(_index_path(self.folder, part)) as file:
            level_bounds = np.frombuffer(
                file.read(8 * int.from_bytes(file.read(8), "little")), "<i8"
            )
            blocks = _FixedSizeRecordReader(file, file.tell(), BLOCK_DTYPE)
            slot_indices = PerfectHash(level_bounds, blocks).numbers(
                doc_ids.view(np.uint64)
            )
            slots = _FixedSizeRecordReader(
                file, blocks.start + level_bounds[-1] * BLOCK_DTYPE.itemsize, SLOT
            )[slot_indices[slot_indices >= 0]]
        doc_ids = doc_ids[slot_indices >= 0]
        locations = {
            name: slots[name].astype(np.int64) for name in ("shard", "offset", "length")
        }
        return pa.record_batch({"doc_id": doc_ids, **locations}).filter(
            slots["fingerprint"] == _hash_doc_ids(doc_ids)
        )

    def _read_documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_starts = counts_to_offsets(self.shard_tokens)
        for shard, batch in _group_sorted_batches(batches, "shard"):
            for row_slice in slice_by_size(batch["length"].to_numpy(), _IDS_PER_READ):
                locations = batch[row_slice]
                ids = to_binary_array(
                    self._read_ids(locations),
                    counts_to_offsets(locations["length"].to_numpy()),
                )
                columns = [
                    locations["doc_id"],
                    locations["offset"].to_numpy() + shard_starts[shard],
                    locations["length"],
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def _read_ids(self, places: pa.RecordBatch) -> np.ndarray:
        """Read token IDs from one shard at locations sorted by offset, coalescing adjacent reads."""
        starts = places["offset"].to_numpy() * self.id_bytes
        stops = starts + places["length"].to_numpy() * self.id_bytes
        has_gap = starts[1:] != stops[:-1]
        byte_ranges = zip(
            starts[np.append(True, has_gap)], stops[np.append(has_gap, True)]
        )
        with open_file(
            _shard_path(self.folder, places["shard"][0].as_py(), "ids")
        ) as file:
            data = b"".join(
                file.read_at(stop - start, start) for start, stop in byte_ranges
            )
        return np.frombuffer(data, f"<u{self.id_bytes}").astype("<u4")


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
    keys_per_index_part: int = KEYS_PER_INDEX_PART,
) -> TokenStore:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new token store.

    ``folder`` must be on shared storage and must not already contain a store. A null or empty text is stored as just
    ``end_id``. The store is keyed by ``doc_id``, so rows with a null ID are dropped and duplicates are resolved by
    keeping the row whose token IDs sort first bytewise. Empty input produces an empty store. Texts are never
    truncated, and other columns are ignored.
    """
    spark = documents.sparkSession
    fs = FileSystemClient(spark, folder)
    folder = fs.qualified(folder)
    if fs.exists(f"{folder}/manifest.json"):
        raise FileExistsError(f"{folder} already holds a token store")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer.value).get_vocab().values())
        < 2**16
        else 4
    )

    texts = prepare_text_batches(documents).dropna(subset="doc_id")
    row_count = texts.count()
    boundaries = _compute_shard_boundaries(
        texts,
        max(math.ceil(row_count / documents_per_shard), get_shuffle_partitions(spark)),
    )
    encode = partial(_encode_documents, tokenizer, end_id, id_bytes, boundaries)
    encoded = texts.mapInArrow(encode, "doc_id long, shard long, ids binary")
    sorted_docs = _repartition_by_shard(
        encoded, len(boundaries) + 1
    ).sortWithinPartitions("doc_id", "ids")
    locations = materialize(
        sorted_docs.mapInArrow(partial(_write_shards, folder, id_bytes), _PLACES)
    )

    num_parts = row_count // keys_per_index_part + 1
    all_parts = spark.range(num_parts).toDF("part").groupBy("part")
    cogrouped = all_parts.cogroup(
        locations.withColumn("part", _index_part_id(num_parts)).groupBy("part")
    )
    cogrouped.applyInArrow(
        partial(_write_index_part, folder), "part long"
    ).write.format("noop").mode("overwrite").save()

    token_counts = dict(locations.groupBy("shard").sum("length").collect())
    store = TokenStore(
        folder,
        id_bytes,
        num_parts,
        [token_counts.get(shard, 0) for shard in range(len(boundaries) + 1)],
    )
    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    fs.publish_text(f"{folder}/manifest.json", json.dumps(manifest))
    return store


@dataclass(frozen=True)
class _FixedSizeRecordReader:
    """Lazy random-access reader for the fixed-size records in a file."""

    file: pa.NativeFile
    start: int
    layout: np.dtype

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        if len(indices) > _FEW_RECORDS:
            return np.frombuffer(
                self._read(indices.min(), np.ptp(indices) + 1), self.layout
            )[indices - indices.min()]
        return np.frombuffer(
            b"".join(self._read(index, 1) for index in indices), self.layout
        )

    def _read(self, start_index: int, count: int) -> bytes:
        return self.file.read_at(
            count * self.layout.itemsize,
            self.start + start_index * self.layout.itemsize,
        )


def _write_index_part(folder: str, part: pa.Table, places: pa.Table) -> pa.Table:
    """Write one index partition from its document locations, even if it is empty."""
    doc_ids = places["doc_id"].to_numpy()
    perfect_hash = PerfectHash.build(doc_ids.view(np.uint64))
    slot_indices = perfect_hash.numbers(doc_ids.view(np.uint64))
    slots = np.empty(len(doc_ids), SLOT)
    slots["fingerprint"][slot_indices] = _hash_doc_ids(doc_ids)
    for name in ("shard", "offset", "length"):
        slots[name][slot_indices] = places[name].to_numpy()
    header = np.array(
        [len(perfect_hash.level_bounds), *perfect_hash.level_bounds], "<i8"
    )
    with publishing(_index_path(folder, part["part"][0].as_py())) as stream:
        stream.write(header.tobytes() + perfect_hash.blocks.tobytes() + slots.tobytes())
    return part


def _compute_shard_boundaries(texts: DataFrame, num_shards: int) -> np.ndarray:
    """Return sorted ``doc_id`` boundaries that split the documents into ranges with roughly equal row counts."""
    quantiles = ", ".join(f"{i / num_shards}D" for i in range(1, num_shards + 1))
    [boundaries] = texts.selectExpr(
        f"percentile_approx(doc_id, array({quantiles}), {20 * num_shards})"
    ).first()
    return np.unique(np.array(boundaries or [], np.int64)[:-1])


def _encode_documents(
    tokenizer: Broadcast,
    end_id: int,
    id_bytes: int,
    limits: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, ids, offsets in encode_batches(tokenizer, end_id, batches):
        shard_ids = np.searchsorted(limits, batch["doc_id"].to_numpy())
        payloads = to_binary_array(ids.astype(f"<u{id_bytes}"), offsets)
        yield pa.record_batch(
            [batch["doc_id"], shard_ids, payloads], ["doc_id", "shard", "ids"]
        )


def _write_shards(
    folder: str, id_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted documents to their shard files, deduplicating by ``doc_id``, and yield their locations."""
    for shard, shard_batches in groupby(
        _group_sorted_batches(batches, "shard"), key=lambda item: item[0]
    ):
        tokens_written, last_doc_id = 0, None
        get_path = partial(_shard_path, folder, shard)
        with publishing(get_path("ids")) as ids_stream, publishing(
            get_path("keys")
        ) as keys_stream:
            for _, batch in shard_batches:
                doc_ids = batch["doc_id"].to_numpy()
                deduplicated = batch.filter(
                    np.append(doc_ids[0] != last_doc_id, doc_ids[1:] != doc_ids[:-1])
                )
                data, offsets = get_string_buffers(deduplicated["ids"])
                ids_stream.write(data)
                keys_stream.write(
                    deduplicated["doc_id"].to_numpy().astype("<i8").tobytes()
                )
                offsets = tokens_written + offsets // id_bytes
                tokens_written, last_doc_id = offsets[-1], doc_ids[-1]
                columns = [
                    deduplicated["doc_id"],
                    deduplicated["shard"],
                    offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "shard", "offset", "length"])


def _group_sorted_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(value, rows)`` for each distinct value of ``column`` in each batch. Batches must be sorted by it."""
    for batch in batches:
        values, starts = np.unique(batch[column].to_numpy(), return_index=True)
        for value, start, stop in zip(
            values.tolist(), starts, [*starts[1:], batch.num_rows]
        ):
            yield value, batch[start:stop]


def _repartition_by_shard(rows: DataFrame, num_shards: int) -> DataFrame:
    return rows.repartitionById(num_shards, col("shard").cast("int"))


def _index_part_id(num_parts: int) -> Column:
    return pmod(xxhash64("doc_id"), num_parts)


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    """Fingerprint document IDs with a bijective hash, so an unknown ID never collides with a stored one."""
    return mix64(doc_ids.view(np.uint64) + GOLDEN_RATIO_64)


def _shard_path(folder: str, shard: int, kind: str) -> str:
    return f"{folder}/shard-{shard:06d}.{kind}"


def _index_path(folder: str, part: int) -> str:
    return f"{folder}/index-{part:06d}.mph"
