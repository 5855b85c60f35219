"""Detect and redact credentials in text.

Three regular expressions cover the simple cases. In addition, assignments in any embedded code or configuration are
lexed and their constants propagated, so a literal is scored against every name it flows into, even if it is first
assigned to a harmless name or is concatenated from parts.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from lodgelake.llm.assignments import Assignment, parse_assignments
from lodgelake.llm.tasks import text_or_empty, with_computed

# Pattern kind -> (regex, capture group holding the secret, minimum length of that group).
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
            re.A | re.I,
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f][0-9a-f]{15,}"), 0, 16),
}
PATTERN_KINDS = tuple(_PATTERNS)
KINDS = (*PATTERN_KINDS, "literal")

# Keywords in identifiers, weighted by how strongly they indicate a credential.
_SENSITIVE_NAME_WEIGHTS = (
    (
        re.compile(
            r"pass_?(word|wd|phrase|code)|(?<![a-z])pwd?(?![a-z])|(secret|token|credential)s?(?![a-z])"
        ),
        1.0,
    ),
    (
        re.compile(
            r"(access|account|api|app|auth|client|encryption|license|master|private|signing|ssh)_?key"
        ),
        1.0,
    ),
    (
        re.compile(
            r"(?<![a-z])(auth|authorization|bearer|pass|connection_string)(?![a-z])"
        ),
        0.8,
    ),
    (re.compile(r"(?<![a-z])(key|salt|signature|session)(?![a-z])"), 0.55),
)
# An identifier ending in one of these words holds metadata about a credential, not the credential itself.
_METADATA_WORDS = frozenset(
    """algorithm count dir endpoint env error expiry field file format header hint id label length limit message mode
    name path pattern policy prompt regex size timeout ttl type uri url var""".split()
)
_PLACEHOLDER = re.compile(
    r"""change_?me|none|null|nil|true|false|undefined|required|string|todo|password|secret|token|x+|\W+
    | (?:your|insert|enter|replace)[\W_].* | .*(?:placeholder|redacted).*
    | <.*> | [$#%]?[{(].*[})]s? | \$[A-Z_]+ | (?:process\.env|os\.environ|self|this|settings|config)\..*""",
    re.IGNORECASE | re.VERBOSE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Entropy thresholds: at the first a value gets full weight; at the second it also compensates for a weak name match.
_PLAUSIBLE_BITS, _RANDOM_BITS = 26, 80
_SECRETS_SCHEMA = """secrets array<struct<
    kind: string, start: bigint, end: bigint, value_start: bigint, target: string, score: double>>"""


class Secret(NamedTuple):
    """A finding as a half-open span of code points. A `literal` also has a score and `target`, the name it flows into.

    A pattern finding spans the whole match, which for `assign` starts with the name. The credential itself runs from
    `value_start` to `end`.
    """

    kind: str
    start: int
    end: int
    value_start: int
    target: str | None = None
    score: float | None = None


def scan_secrets(
    docs: DataFrame, text_col: str = "text", min_score: float = 0.6
) -> DataFrame:
    """Add a `secrets` column with the result of `find_secrets` on each full text.

    Null or empty texts have no findings. All rows are preserved, including duplicates, and no shuffle is needed. An
    existing `secrets` column is replaced.
    """

    def scan_batch(texts: pa.Array):
        return [[find_secrets(text, min_score) for text in texts.to_pylist()]]

    return with_computed(docs, text_or_empty(text_col), scan_batch, _SECRETS_SCHEMA)


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    min_score: float = 0.6,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add or replace `redacted`: the text (empty if null) with each contiguous credential span replaced by `mask`."""

    def redact(text: str) -> str:
        parts, cursor = [], 0
        for start, end in sorted(
            (secret.value_start, secret.end) for secret in find_secrets(text, min_score)
        ):
            if start > cursor or not parts:
                parts += text[cursor:start], mask
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    return with_computed(
        docs,
        text_or_empty(text_col),
        lambda texts: [[*map(redact, texts.to_pylist())]],
        "redacted string",
    )


def find_secrets(text: str, min_score: float = 0.6) -> list[Secret]:
    """Return all findings, sorted by start offset and then by `KINDS` order. Different kinds may overlap."""
    pattern_findings = [
        Secret(kind, *match.span(), match.start(group))
        for kind, (pattern, group, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= min_length
    ]
    # Deduplicate literals that are found under several names, keeping the highest score.
    literal_findings = sorted(
        _find_sensitive_literals(text, min_score), key=lambda secret: secret.score
    )
    findings = [
        *pattern_findings,
        *{(secret.start, secret.end): secret for secret in literal_findings}.values(),
    ]
    return sorted(
        findings,
        key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end),
    )


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly an identifier, in any naming convention, indicates a credential."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _METADATA_WORDS:
        return 0.0
    return next(
        (
            weight
            for pattern, weight in _SENSITIVE_NAME_WEIGHTS
            if pattern.search("_".join(words))
        ),
        0.0,
    )


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Secret]:
    """Yield literals scoring at least `min_score`, propagating each assignment's score back to its sources."""
    assignments = parse_assignments(text)
    best_scores = [
        (_score_assignment(assignment), assignment.name) for assignment in assignments
    ]
    for index in reversed(range(len(assignments))):
        score, target = best_scores[index]
        for source in assignments[index].sources:
            best_scores[source] = max(best_scores[source], best_scores[index])
        for start, end in assignments[index].literals if score >= min_score else ():
            if not _PLACEHOLDER.fullmatch(text, start, end):
                yield Secret("literal", start, end, start, target, score)


def _score_assignment(assignment: Assignment) -> float:
    """Return the name's sensitivity, weighted by how much the value looks like a credential."""
    weight = score_name_sensitivity(assignment.name)
    characters = assignment.characters
    if not weight or not characters:
        return 0.0
    entropy_bits = assignment.length * math.log2(len(characters))
    has_digits = any(map(str.isdigit, characters))
    has_letters = any(map(str.isalpha, characters))
    if (
        entropy_bits >= _RANDOM_BITS
        and has_digits
        and has_letters
        and " " not in characters
    ):
        return math.sqrt(weight)
    is_sentence = (
        " " in characters and not has_digits and "phrase" not in assignment.name.lower()
    )
    is_bare_word = not assignment.quoted and all(
        char.isalpha() or char in "_." for char in characters
    )
    return (
        weight
        * min(entropy_bits / _PLAUSIBLE_BITS, 1)
        * (0.5 if is_sentence or is_bare_word else 1)
    )
