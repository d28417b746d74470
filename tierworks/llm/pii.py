"""PII detection using strict regex rules and a gradient-boosted tree classifier over candidate spans.

The rules match well-formed email addresses, IP addresses, card numbers and international phone numbers, and their
matches are always kept. The candidate matchers favour recall and produce overlapping spans, often matching the same
digits as several PII kinds. The classifier scores each candidate on its format and context, and a calibrated threshold
per kind selects the spans to redact. Matchers, features and trees compile to row-level SQL expressions, so detection
needs no shuffle and no Python on executors.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tierworks.llm.boosting import BoostedTrees, calibrate, sigmoid
from tierworks.llm.frames import bounded_sample, let
from tierworks.llm.spans import (
    SpanMatcher,
    find_matches,
    filter_by_score,
    prepare_matcher_input,
    with_spans,
)
from tierworks.runtime import materialize

KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "iban",
    "national_id",
    "passport",
    "birth_date",
)
MAX_TRAINING_CANDIDATES = 50_000

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
PASSES_LUHN = f"luhn_check({_DIGITS})"
# IBAN checksum (ISO 13616): move the first four characters to the end, map A-Z to 10-35, and check that mod 97 is 1.
PASSES_MOD_97 = """aggregate(regexp_extract_all(substring(value, 5) || left(value, 4), '[0-9A-Z]', 0), 0,
    (rest, sign) -> (rest * IF(sign > '9', 100, 10) + CAST(conv(sign, 36, 10) AS INT)) % 97) = 1"""

_LOCAL_PART = "[A-Za-z0-9._%+-]"
RULES = (
    SpanMatcher(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="contains(text, '@')",
    ),
    SpanMatcher(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        r"forall(split(value, r'\.'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
        "has_digit",
    ),
    SpanMatcher(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        f"length({_DIGITS}) BETWEEN 14 AND 19 AND {PASSES_LUHN}",
        "has_digit",
    ),
    SpanMatcher(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 10 AND 15",
        "has_digit",
    ),
)

_FIRST_DIGIT = r"\d(?<!\w\d)"
_FIRST_CAPITAL = r"[A-Z](?<!\w[A-Z])"
_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
CANDIDATE_MATCHERS = (
    SpanMatcher(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        trigger=r"text RLIKE r'[ \[(](?:at[\])]|dot[ \])]|@ )'",
    ),
    *(
        SpanMatcher(kind, pattern, trigger="has_digit")
        for kind, pattern in (
            ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
            (
                "card",
                rf"{_FIRST_DIGIT}\d{{3}}([ ./-]?)\d{{4}}\1\d{{4}}\1\d{{1,7}}(?!\w)",
            ),
            ("phone", r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ ./-]?\d{2,4}){2,4}(?!\w)"),
            (
                "phone",
                rf"(?:\(\d{{2,5}}\)|{_FIRST_DIGIT}\d{{1,4}})(?:[ ./-]?\d{{2,4}}){{2,4}}(?!\w)",
            ),
            (
                "iban",
                rf"{_FIRST_CAPITAL}[A-Z]\d\d(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?\d{{1,3}})?(?!\w)",
            ),
            ("national_id", rf"{_FIRST_DIGIT}\d\d([ -]?)\d\d\1\d{{4}}(?!\w)"),
            ("passport", rf"{_FIRST_CAPITAL}[A-Z]?\d{{6,9}}(?!\w)"),
            (
                "birth_date",
                rf"{_FIRST_DIGIT}\d{{0,3}}([./-])\d{{1,2}}\1\d{{1,4}}(?!\w)",
            ),
        )
    ),
)

# English, German, French and Spanish keyword prefixes that indicate each PII kind, followed by those for non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": "mail|e-mail|email|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|address|host|client|login|server|adresse",
    "card": "card|visa|master|amex|credit|debit|pay|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|dial|ring|handy|appel|llam",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "national_id": "ssn|social security|taxpayer|tax id|national id",
    "passport": "passport|passeport|pasaporte|reisepass|travel document",
    "birth_date": "born|birth|dob|geboren|geburt|naissance|nacimiento|nacid",
}
_NON_PII_KEYWORDS = "order|invoice|ticket|tracking|serial|isbn|sku|part|model|version|build|ref|item|code|total|releas|updat"

_KEYWORD_CASES_SQL = " ".join(
    rf"WHEN '{kind}' THEN one.before RLIKE r'(?i)\b(?:{keywords})'"
    for kind, keywords in _CONTEXT_KEYWORDS.items()
)
# SQL feature expressions. ``one`` is the candidate span and ``value`` is its matched text.
_FEATURES = (
    *(f"one.kind = '{kind}'" for kind in KINDS),
    "length(value)",
    *(
        f"regexp_count(value, r'{pattern}')"
        for pattern in (r"\d", "[A-Za-z]", " ", "-", r"\.", "/", ":", r"[\[(]", "dot")
    ),
    "startswith(value, '+')",
    "startswith(value, '0')",
    r"value RLIKE r'\b(?:com|org|net|edu|gov|de|fr|es|uk|io)$'",
    f"one.kind = 'card' AND {PASSES_LUHN} OR one.kind = 'iban' AND {PASSES_MOD_97}",
    f"CASE one.kind {_KEYWORD_CASES_SQL} END",
    rf"one.before RLIKE r'(?i)\b(?:{_NON_PII_KEYWORDS})'",
    r"one.before RLIKE r'[$€£#]\s?$' OR one.after RLIKE r'^\s?(?:[%€]|(?:EUR|USD|kg|km|ms|bytes|units)\b)'",
    r"one.before RLIKE r'\d[.,/-]$' OR one.after RLIKE r'^[.,/-]\d'",
)
_FEATURE_VECTOR_SQL = let(
    "value",
    "one.value",
    f"array({', '.join(f'CAST(({sql}) AS DOUBLE)' for sql in _FEATURES)})",
)


@dataclass(frozen=True)
class PiiModel:
    """Boosted-tree PII classifier with calibration coefficients and a minimum redaction probability per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        target_precision: float = 0.98,
        max_candidates: int = MAX_TRAINING_CANDIDATES,
    ) -> PiiModel:
        """Train on rows containing ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

        At most ``max_candidates`` candidates are sampled. Two thirds train the trees. The rest are held out to
        calibrate the scores and to find the lowest threshold for each kind that meets ``target_precision``.
        """
        label_sql = "exists(spans, span -> span.kind = one.kind AND span.start <= one.start AND one.end <= span.end)"
        candidates = prepare_matcher_input(examples, "spans").selectExpr(
            "*", f"explode({find_matches(CANDIDATE_MATCHERS)}) AS one"
        )
        labelled = candidates.selectExpr(
            "xxhash64(text) AS example",
            "one.start",
            "one.kind",
            f"{_FEATURE_VECTOR_SQL} AS features",
            f"{label_sql} <=> true AS label",
        )
        rows = sorted(
            bounded_sample(
                materialize(labelled), max_candidates, "example", "start", "kind"
            ).collect()
        )
        features = np.array([row.features for row in rows]).reshape(
            len(rows), len(_FEATURES)
        )
        labels, kinds = np.array([row.label for row in rows], bool), np.array(
            [row.kind for row in rows], str
        )
        holdout_mask = np.array([row.example % 3 == 0 for row in rows], bool)

        trees = BoostedTrees.fit(
            features[~holdout_mask], labels[~holdout_mask], trees=30, rate=0.4
        )
        scores, labels, kinds = (
            trees.log_odds(features[holdout_mask]),
            labels[holdout_mask],
            kinds[holdout_mask],
        )
        slope, intercept = calibrate(scores, labels)
        probs = sigmoid(slope * scores + intercept)
        thresholds = {
            kind: _threshold_for_precision(
                probs[kinds == kind], labels[kinds == kind], target_precision
            )
            for kind in KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def accepted(self, candidates_sql: str) -> str:
        """Return SQL that keeps candidates meeting their kind's threshold, with the probability as ``score``."""
        log_odds_sql = f"{self.slope!r}D * {let('features', _FEATURE_VECTOR_SQL, self.trees.sql('features'))} + {self.intercept!r}D"
        threshold_cases_sql = " ".join(
            f"WHEN '{kind}' THEN {threshold!r}D"
            for kind, threshold in self.thresholds.items()
        )
        return filter_by_score(
            candidates_sql, log_odds_sql, f"CASE one.kind {threshold_cases_sql} END"
        )


def find_personal_data(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column of detected PII, replacing any existing column of that name.

    Spans are sorted by start offset, then in ``KINDS`` order. ``by_rule`` distinguishes rule matches from model
    predictions, and rule matches may overlap. Null or empty text yields no spans. IDs are not used, so null and
    duplicate IDs have no effect. Text is never truncated, and empty input returns an empty DataFrame.
    Use ``spans.redact_spans`` to redact the detected spans.
    """
    return with_spans(
        documents,
        find_matches(RULES),
        model.accepted(find_matches(CANDIDATE_MATCHERS)),
        KINDS,
    )


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return a threshold just below the lowest-scoring positive at which ``target_precision`` is still met.

    If there is no such positive, return a value above 1 so that every candidate is rejected.
    """
    order = np.argsort(-probs, kind="stable")
    sorted_probs = np.append(probs[order], 0.0)
    true_positives = np.cumsum(labels[order])
    cutoffs = np.flatnonzero(sorted_probs[:-1] > sorted_probs[1:])
    valid_cutoffs = cutoffs[
        (true_positives[cutoffs] >= target_precision * (cutoffs + 1))
        & (np.diff(true_positives[cutoffs], prepend=0) > 0)
    ]
    return (
        float(
            (sorted_probs[valid_cutoffs[-1]] + sorted_probs[valid_cutoffs[-1] + 1]) / 2
        )
        if len(valid_cutoffs)
        else 2.0
    )
