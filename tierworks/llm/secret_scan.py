"""Secret detection using strict regex rules, plus character-level Markov models for unknown key formats.

The rules match password and token assignments, access key IDs and long hex strings, and their matches are always kept.
Other long tokens are scored with two first-order Markov chains, one for random strings and one for ordinary
identifiers, and are flagged if they are much more likely to be random. The log-likelihood ratios of all character
bigrams are inlined in SQL as a small lookup table, so the scan needs no shuffle and no Python on executors.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tierworks.llm.frames import TEXT_SQL, bounded_sample, let
from tierworks.llm.spans import SpanMatcher, find_matches, filter_by_score, with_spans

KINDS = ("assign", "access", "hex", "random")
ALPHABET = string.ascii_letters + string.digits + "+/_-"
MAX_SAMPLED_DOCUMENTS = 200

_ASSIGNMENT_PATTERN = r"(?i)(?:password|passwd|secret|token|api_?key)[\x22\x27]?\x20*+[:=]\x20*+[\x22\x27]?([A-Za-z0-9+/_.=-]+)"
RULES = (
    SpanMatcher(
        "assign",
        _ASSIGNMENT_PATTERN,
        f"length(regexp_extract(value, r'{_ASSIGNMENT_PATTERN}', 1)) >= 12",
        "contains(text, '=') OR contains(text, ':')",
    ),
    SpanMatcher("access", "AKIA[A-Z0-9]{14,}", trigger="contains(text, 'AKIA')"),
    SpanMatcher("hex", "[0-9a-f]{16,}"),
)
LONG_TOKEN_MATCHER = SpanMatcher(
    "random", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"
)

# Common words in source code identifiers.
CODE_WORDS = """
    get set add remove create update delete find load save read write open close start stop init build parse format
    convert check validate handle process send request response client server user account session config settings
    option value name type index count size length list map item node file path folder stream buffer string number
    object class method function event error exception message result status data table column query connection
    service manager factory provider controller context default max min total current next first last new test base
    abstract http json xml url api id key cache queue thread pool timeout retry window button image text view model
    utils source target
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (secret vs. identifier) for each character bigram transition, in nats."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.5) -> SecretModel:
        """Fit the model from character bigram counts over rows containing a ``token`` and an ``is_secret`` label.

        Rows with nulls and characters outside ``ALPHABET`` are ignored. With no samples, the model flags nothing.
        """
        bigrams = samples.selectExpr(
            "CAST(is_secret AS INT) AS model",
            f"explode({_bigram_indices('token')}) AS pair",
        )
        counts = np.full((2, len(ALPHABET) ** 2), smoothing)
        for label, bigram_index, count in (
            bigrams.dropna().groupBy("model", "pair").count().collect()
        ):
            counts[label, bigram_index] += count
        counts = counts.reshape(2, len(ALPHABET), len(ALPHABET))
        identifier_log_probs, secret_log_probs = np.log(
            counts / counts.sum(axis=2, keepdims=True)
        )
        return cls(
            tuple((secret_log_probs - identifier_log_probs).ravel().round(4).tolist())
        )

    def log_ratio(self, token_sql: str) -> str:
        """Return SQL for a token's log-likelihood ratio. Positive values suggest a secret."""
        lookup_sql = f"CAST(split('{' '.join(map(str, self.log_ratios))}', ' ') AS ARRAY<DOUBLE>)"
        sum_sql = f"aggregate({_bigram_indices(token_sql)}, 0D, (total, pair) -> total + coalesce(ratios[pair], 0))"
        return let("ratios", lookup_sql, sum_sql)


def find_secrets(
    documents: DataFrame, model: SecretModel, min_odds: float = 1e4
) -> DataFrame:
    """Add a ``spans`` column of detected secrets, replacing any existing column of that name.

    A token of 16 or more characters is flagged as ``random`` if it is at least ``min_odds`` times as likely under the
    secret model as under the identifier model and is not contained in a rule match. Spans are sorted by start offset,
    then in ``KINDS`` order, and rule matches (``by_rule``) may overlap. Null or empty text yields no spans. IDs are not
    used, so null and duplicate IDs have no effect. Text is never truncated, and empty input returns an empty DataFrame.
    Use ``spans.redact_spans`` to redact the detected spans.
    """
    log_odds_sql = f"{model.log_ratio('one.value')} - {math.log(min_odds)!r}D"
    return with_spans(
        documents,
        find_matches(RULES),
        filter_by_score(LONG_TOKEN_MATCHER.sql(), log_odds_sql, "0.5"),
        KINDS,
    )


def build_training_tokens(
    documents: DataFrame,
    max_documents: int = MAX_SAMPLED_DOCUMENTS,
    made_up: int = 8000,
) -> DataFrame:
    """Generate training samples for ``SecretModel.fit`` when no labelled secrets are available.

    Negative samples are words joined in common identifier styles. They come from ``made_up`` synthetic triples of
    ``CODE_WORDS`` and from consecutive words in up to ``max_documents`` documents, so that the corpus's own languages
    are not mistaken for random strings. Positive samples are ``made_up`` hashes in encodings commonly used for keys.
    """
    ids = documents.sparkSession.range(made_up)
    texts = bounded_sample(
        documents.selectExpr("doc_id", f"{TEXT_SQL} AS text"), max_documents, "doc_id"
    )
    phrases = texts.selectExpr(
        r"explode(regexp_extract_all(lower(text), r'(?:\p{L}++\P{L}*+){1,3}', 0)) AS phrase"
    )
    vocabulary_sql = f"split('{' '.join(CODE_WORDS)}', ' ')"
    word_lists = phrases.selectExpr(
        r"regexp_extract_all(phrase, r'\p{L}+', 0) AS words"
    ).union(
        ids.selectExpr(
            f"transform(sequence(1, 3), n -> {vocabulary_sql}[pmod(hash(id, n), {len(CODE_WORDS)})])"
        )
    )
    number_sql = "string(IF(hash(words, 1) > 0, pmod(hash(words, 2), 20), 1990 + pmod(hash(words, 2), 40)))"
    identifier_styles = (
        "array_join(words, '')",
        "array_join(words, '_')",
        "array_join(words, '/')",
        "upper(array_join(words, '_'))",
        "array_join(transform(words, word -> initcap(word)), '')",
        f"array_join(array_insert(words, 2, {number_sql}), '-')",
    )
    digest_sql = "sha2(CAST(id AS STRING), 256)"
    base64_sql = f"rtrim('=', base64(unhex({digest_sql})))"
    alnum_sql = f"translate({base64_sql}, '+/', '')"
    url_safe_sql = f"translate({base64_sql}, '+/', '-_')"
    encodings = (
        digest_sql,
        f"upper({digest_sql})",
        base64_sql,
        url_safe_sql,
        alnum_sql,
        f"upper({alnum_sql})",
        f"lower({alnum_sql})",
    )
    negative_samples = word_lists.select(
        _random_choice(identifier_styles, "hash(words)").alias("token"),
        lit(False).alias("is_secret"),
    )
    return negative_samples.union(
        ids.select(_random_choice(encodings, "hash(id)"), lit(True))
    )


def _random_choice(choices: tuple[str, ...], hash_sql: str) -> Column:
    return expr(f"elt(1 + pmod({hash_sql}, {len(choices)}), {', '.join(choices)})")


def _bigram_indices(token_sql: str) -> str:
    """Return SQL for each character bigram's lookup table index, which is null for characters outside ``ALPHABET``."""
    char_indices_sql = (
        f"transform(split({token_sql}, ''), sign -> instr('{ALPHABET}', sign) - 1)"
    )
    bigram_index_sql = f"(first, second) -> IF(first >= 0 AND second >= 0, first * {len(ALPHABET)} + second, NULL)"
    return let(
        "places",
        char_indices_sql,
        f"zip_with(places, slice(places, 2, size(places)), {bigram_index_sql})",
    )
