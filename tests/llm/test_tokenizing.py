import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.models import token_ids
from tierworks.llm import tokenizing
from tierworks.llm.tokenizing import FragmentEncoder, get_tokenizer_path

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0 　́.,!?'-7éßİΣ😀«",
    "  ",
    "\n\n",
    " word",
    " Été",
    "it",
    "'s",
    "<|endoftext|>",
]


def odd_texts(seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(TEXT_FRAGMENTS, k=i % 14)) for i in range(1500)]


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 150_000)
    encoder = FragmentEncoder(Path(get_tokenizer_path(name)).read_text())
    assert encoder._may_cut
    for texts in (*map(odd_texts, range(5)), [""], [" only words"], ["?"]):
        assert encode_to_lists(encoder, texts) == [
            ids[:-1] for ids in token_ids(name, 0, texts)
        ]


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    texts = ["One, two.\nThree", ""]
    tokenizer = Tokenizer.from_str(json.dumps(config))
    assert encode_to_lists(FragmentEncoder(json.dumps(config)), texts) == [
        tokenizer.encode(text).ids for text in texts
    ]
