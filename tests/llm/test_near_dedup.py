import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.models import replace_words, brute_force_clusters, generate_text
from tierworks.llm import near_dedup
from tierworks.llm.dart_minhash import dart_signatures
from tierworks.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tierworks.llm.words import mix64


def compute_signatures(sets, num_hashes):
    entries = [
        (set_id, element, weight)
        for set_id, weights in enumerate(sets)
        for element, weight in weights.items()
    ]
    set_ids, elements, weights = map(np.array, zip(*entries))
    return dart_signatures(
        set_ids, mix64(elements.astype(np.uint64)), weights, num_hashes
    )


def get_cluster_ids(documents, config=SimilarityConfig()):
    return {
        row.doc_id: row.class_id
        for row in find_near_duplicates(documents, config).collect()
    }


@pytest.mark.parametrize(
    "one, other",
    [
        ({1: 1}, {1: 4}),
        ({1: 0.3, 2: 2.5}, {1: 1.1, 2: 2.0, 3: 0.4}),
        ({1: 1000, 2: 1}, {1: 800, 3: 1}),
        (dict.fromkeys(range(90_000), 1), dict.fromkeys(range(10_000, 100_000), 1)),
        ({1: 2}, {2: 2}),
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(one, other):
    signature_a, signature_b = compute_signatures([one, other], 4000)
    jaccard = (Counter(one) & Counter(other)).total() / (
        Counter(one) | Counter(other)
    ).total()
    assert np.mean(signature_a == signature_b) == pytest.approx(jaccard, abs=0.025)


def test_signatures_are_independent_of_batching():
    sets = [
        {element: 1 + element % 3 for element in range(i, 3 * i + 1)} for i in range(60)
    ]
    assert np.array_equal(
        compute_signatures(sets, 64),
        np.vstack([compute_signatures([s], 64) for s in sets]),
    )


def test_clusters_match_brute_force(texts, as_if_large):
    rng = random.Random(3)
    base_text = generate_text(1, 200)
    variants = [
        replace_words(base_text, rng.sample(range(200), rng.randint(1, 7)), i)
        for i in range(120)
    ]
    chain = [
        replace_words(generate_text(2, 200), range(0, 21 * step, 7), "c")
        for step in range(9)
    ]
    boundary_cases = [
        generate_text(5, 44),
        generate_text(5, 54),
        generate_text(6, 43),
        generate_text(6, 53),
    ]
    corpus = [
        *variants,
        *chain,
        *boundary_cases,
        *[generate_text(3, 80)] * 90,
        *(generate_text(i, 50) for i in range(10, 60)),
    ]
    rng.shuffle(corpus)
    rows = list(enumerate(corpus))
    assert get_cluster_ids(texts(rows)) == brute_force_clusters(rows)


def test_finds_all_matches_in_lsh_buckets_with_many_clusters(texts):
    prefix = generate_text(1, 100)
    corpus = [
        f"{prefix} {generate_text(10 + i, 20)} {suffix}"
        for i in range(40)
        for suffix in ("yes", "no")
    ]
    rows = list(enumerate(corpus))
    assert get_cluster_ids(texts(rows), SimilarityConfig(bands=6, band_width=1)) == {
        i: i // 2 * 2 for i in range(80)
    }


def test_shared_passage_does_not_cause_all_pairs_comparison(texts, monkeypatch):
    candidate_counts = []
    original_checked = near_dedup._checked

    def checked_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_checked(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_checked", checked_spy)
    rows = [
        (i, f"{generate_text(1, 100)} {generate_text(10 + i, 20)}") for i in range(400)
    ]
    assert get_cluster_ids(texts(rows)) == {i: i for i in range(400)}
    assert sum(candidate_counts) < 800


def test_repeated_shingles_count_only_when_weighted(texts):
    rows = [(1, generate_text(1, 60)), (2, " ".join([generate_text(1, 60)] * 3))]
    assert get_cluster_ids(texts(rows)) == brute_force_clusters(rows) == {1: 1, 2: 2}
    assert (
        get_cluster_ids(texts(rows), SimilarityConfig(weighted=False))
        == brute_force_clusters(rows, weighted=False)
        == {1: 1, 2: 1}
    )


def test_edge_case_rows(odd_documents):
    actual = Counter(map(tuple, find_near_duplicates(odd_documents).collect()))
    assert actual.total() == odd_documents.count()
    assert actual >= Counter(
        {
            (3, 1, 3, False): 1,
            (4, 4, 3, True): 2,
            (5, 4, 3, False): 1,
            (None, None, 1, True): 1,
        }
    )
    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert Counter(deduped_df.collect()) == Counter(
        {r for r in odd_documents.collect() if r.doc_id not in (2, 3, 5)}
    )


def test_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []
