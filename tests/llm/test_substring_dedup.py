import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.models import generate_text, without_repeats
from tests.support.faults import fail_first_attempt
from tierworks.llm import substring_dedup
from tierworks.llm.substring_dedup import remove_repeated_passages


def assert_matches_brute_force(documents, rows, window=35, **settings):
    actual = remove_repeated_passages(documents, window, **settings).collect()
    assert Counter(map(tuple, actual)) == Counter(without_repeats(rows, window))


@pytest.mark.parametrize(
    "settings",
    [{}, {"block_bytes": 500}, {"block_bytes": 2000, "counters_per_window": 0.01}],
)
def test_result_is_exact_regardless_of_block_and_sketch_size(texts, settings):
    rng = random.Random(2)
    words = ["a", "b", "A", "é", "ab", "x" * 8, "x" * 9, "y" * 70 + "1", "y" * 70 + "2"]
    rows = [
        (i, rng.choice(" \n\t").join(rng.choices(words, k=i % 30))) for i in range(150)
    ]
    assert_matches_brute_force(texts(rows), rows, window=4, **settings)


def test_removes_only_duplicates_of_at_least_window_length(texts):
    long = generate_text(1, 35)
    short = generate_text(2, 34)
    intra_doc = generate_text(3, 40)
    rows = [
        (1, f"a {long} b"),
        (2, f"c\n{long}"),
        (3, f"d {short} e"),
        (4, f"f {short}"),
        (5, f"{intra_doc} g {intra_doc}"),
    ]
    deduplicated = {
        row.doc_id: row.text for row in remove_repeated_passages(texts(rows)).collect()
    }
    assert deduplicated == {1: "a b", 2: "c", 3: rows[2][1], 4: rows[3][1], 5: "g"}


def test_sketch_has_few_false_positives_and_lists_hot_window_twice():
    layout = substring_dedup._SketchLayout(35, 1, substring_dedup.COUNTERS_PER_WINDOW)
    table = pa.table(
        {
            "text": [generate_text(1, 20_034), *[generate_text(2, 35)] * 1000],
            "block": [0] * 1001,
        }
    )
    candidates = substring_dedup._flag_candidate_duplicates(
        layout, substring_dedup._build_sketch(layout, table)
    )
    flags = np.unpackbits(np.frombuffer(candidates["marks"][0].as_py(), np.uint8))
    assert len(flags) == 20_008 and 2 <= flags.sum() < 400


def test_task_retries_do_not_change_result(texts):
    rows = [
        (i, f"{generate_text(i % 5, 40)} {generate_text(i, 40)}") for i in range(20)
    ]
    assert_matches_brute_force(fail_first_attempt(texts(rows)), rows, block_bytes=2_000)


def test_edge_case_rows(odd_documents, odd_rows):
    assert_matches_brute_force(odd_documents, odd_rows, block_bytes=5_000)


def test_empty_input(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []
