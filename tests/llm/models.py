"""Naive reference implementations of the corpus operators, and synthetic text generators for testing them."""

import bisect
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from tokenizers import Tokenizer

from tierworks.llm.tokenizing import get_tokenizer_path

_SYLLABLES = "ka lo mi ren sut pa ve dor ni qua zel bri om tha".split()


def generate_text(seed, num_words):
    """Generate text from random pseudo-words, with an English stop word at every fifth position."""
    rng = random.Random(seed)
    pseudo_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )
    return " ".join(
        rng.choice(["the", "and", "of"]) if i % 5 == 0 else word
        for i, word in enumerate(pseudo_words)
    )


def replace_words(text, positions, prefix):
    """Replace the words at the given positions with placeholders that start with ``prefix``."""
    return " ".join(
        f"{prefix}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(text, n):
    words = split_words(text)
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def repeated_word_positions(text, n, ngram_counts):
    starts = [
        start
        for start, ngram in enumerate(word_ngrams(text, n))
        if ngram_counts[ngram] > 1
    ]
    return {position for start in starts for position in range(start, start + n)}


def quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            repeated_word_positions(text, 3, Counter(word_ngrams(text, 3)))
        ),
    }


def without_repeats(rows, n):
    ngram_counts = Counter(ngram for _, text in rows for ngram in word_ngrams(text, n))
    for doc_id, text in rows:
        words, repeated = split_words(text), repeated_word_positions(
            text, n, ngram_counts
        )
        yield doc_id, len(words), len(repeated), " ".join(
            word for i, word in enumerate(words) if i not in repeated
        )


def brute_force_clusters(rows, weighted=True):
    """Map each document id to the smallest id in its near-duplicate cluster.

    Computes the exact Jaccard similarity, weighted by default, of all pairs that share a shingle.
    """
    bags, postings = {}, defaultdict(list)
    for doc_id, text in rows:
        shingles = word_ngrams((text or "").lower(), 5) or [
            tuple(split_words((text or "").lower()))
        ]
        bags[doc_id] = Counter(shingles if weighted else set(shingles))
        for shingle in bags[doc_id]:
            postings[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for a, b in {
        pair
        for ids in set(map(tuple, postings.values()))
        for pair in combinations(ids, 2)
    }:
        if (
            b not in clusters[a]
            and 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def _digits(match):
    return [int(char) for char in match[0] if char.isdigit()]


def _is_card(match):
    digits = _digits(match)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PERSONAL_DATA_RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", _is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_digits(match)) <= 15,
    ),
)
SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 16),
)


def find_rule_spans(text, rules):
    matches = {
        kind: filter(is_valid, re.finditer(pattern, text or ""))
        for kind, pattern, is_valid in rules
    }
    spans = [(kind, *match.span()) for kind in matches for match in matches[kind]]
    return sorted(spans, key=lambda span: span[1])


def token_ids(tokenizer_name, eos_id, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(rows, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def mix_targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda name: (name is None, name))
    source_weights, capped = {
        name: weights[rank % len(weights)] for rank, name in enumerate(names)
    }, {}
    while True:
        remaining, uncapped = sum(sizes.values()) - sum(capped.values()), [
            name for name in names if name not in capped
        ]
        targets = {
            name: remaining
            * source_weights[name]
            / sum(map(source_weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped
