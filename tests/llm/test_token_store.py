import random

import numpy as np
import pytest
from pyspark import TaskContext

from tests.llm.models import generate_text, token_ids
from tierworks.llm import token_store
from tierworks.llm.perfect_hash import PerfectHash
from tierworks.llm.token_store import TokenStore, write_token_store
from tierworks.llm.tokenizing import get_tokenizer_path

TOKENIZER = "word_bpe_49k.json"


def assert_round_trip(documents, rows, store_dir, end_id=1, **settings):
    write_token_store(
        documents, str(store_dir), get_tokenizer_path(TOKENIZER), end_id, **settings
    )
    store = TokenStore.open(store_dir.as_uri())
    doc_ids, contents = zip(*sorted({row for row in rows if row[0] is not None}))
    expected = token_ids(TOKENIZER, end_id, contents)
    shard_bytes = b"".join(
        file.read_bytes() for file in sorted(store_dir.glob("*.ids"))
    )
    assert np.frombuffer(shard_bytes, f"<u{store.id_bytes}").tolist() == [
        token for ids in expected for token in ids
    ]

    fetched = sorted(store.fetch(store.keys(documents.sparkSession)).collect())
    offsets = np.cumsum([0, *map(len, expected)]).tolist()
    assert [row[:3] for row in fetched] == list(
        zip(doc_ids, offsets, map(len, expected))
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in fetched] == expected
    assert [store.get(doc_id).tolist() for doc_id in doc_ids] == expected
    return store


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 100_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = np.arange(count, dtype=np.uint64) * np.uint64(2**40 + 1)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(count))
    assert perfect_hash.blocks.nbytes <= count + 200


def test_key_lookup_across_multiple_shards_and_index_parts(spark, texts, tmp_path):
    rows = [(3 * i - 200, generate_text(i, i % 17)) for i in range(300)]
    random.Random(1).shuffle(rows)
    store = assert_round_trip(
        texts(rows), rows, tmp_path, documents_per_shard=25, keys_per_index_part=70
    )
    assert (
        len(store.shard_tokens) == 12 and store.index_parts == 5 and store.id_bytes == 2
    )
    assert all(store.get(doc_id + 1) is None for doc_id, _ in rows)
    keys_df = spark.range(100).selectExpr("nullif(id DIV 2, 0) AS doc_id")
    actual = {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in store.fetch(keys_df).collect()
    }
    assert actual == {doc_id: store.get(doc_id).tolist() for doc_id in range(1, 50, 3)}
    with pytest.raises(FileExistsError):
        write_token_store(texts(rows), str(tmp_path), get_tokenizer_path(TOKENIZER), 1)


def test_task_failure_during_shard_write_leaves_no_partial_output(
    texts, tmp_path, monkeypatch
):
    write_shards = token_store._write_shards

    def flaky_write_shards(*args):
        for locations in write_shards(*args):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is lost")
            yield locations

    monkeypatch.setattr(token_store, "_write_shards", flaky_write_shards)
    rows = [(i, generate_text(i, 10)) for i in range(40)]
    assert_round_trip(texts(rows), rows, tmp_path)


def test_edge_case_rows_with_32_bit_ids_and_empty_index_parts(
    odd_documents, odd_rows, tmp_path
):
    store = assert_round_trip(
        odd_documents, odd_rows, tmp_path, end_id=70_000, keys_per_index_part=1
    )
    assert store.id_bytes == 4 and all(
        store.get(doc_id) is None for doc_id in range(100, 200)
    )


def test_empty_input(spark, no_documents, tmp_path):
    store = write_token_store(
        no_documents, str(tmp_path), get_tokenizer_path(TOKENIZER), 1
    )
    assert store.get(1) is None and store.fetch(store.keys(spark)).collect() == []
