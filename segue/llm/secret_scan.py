"""Secret detection in text, using fixed patterns and per-alphabet entropy thresholds."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from segue.llm.batches import append_text_columns, iter_matching_texts

SECRETS_SCHEMA = (
    "secrets array<struct<"
    "kind: string, start: long, end: long, entropy: double, match_start: long>>"
)

_KEYWORDS = "password|passwd|secret|token|api_?key"
# Ordered mapping of kind -> (pattern, minimum secret length). The last group captures the secret.
_FIXED_PATTERNS = {
    "assign": (
        re.compile(rf"""(?ai)({_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""),
        12,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]{16,})"), 16),
}
FIXED_KINDS = tuple(_FIXED_PATTERNS)


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and its entropy threshold.

    A run of these characters is flagged if any sliding window of length ``window`` has at least
    ``least_bits`` of entropy. Shorter runs, down to ``shortest`` characters, are scored as a
    single window.
    """

    kind: str
    characters: str
    window: int
    least_bits: float
    shortest: int = 16

    @property
    def run_pattern(self) -> str:
        return f"{self.characters}{{{min(self.shortest, self.window)},}}"

    def bar(self, length: int) -> float:
        """Return the entropy threshold. For short runs it scales with log2(length), the maximum."""
        return self.least_bits * (
            math.log(length, self.window) if length < self.window else 1
        )


# Largest alphabet first. Each threshold misses about 1% of random strings that are one window long.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", "[A-Za-z0-9+/_-]", window=24, least_bits=3.88),
    CharacterClass("entropy_base32", "[A-Z2-7]", window=24, least_bits=3.55),
    CharacterClass("entropy_hex", "[0-9A-Fa-f]", window=24, least_bits=3.0),
)

# Allowlist of high-entropy strings that aren't secrets. Patterns may match anywhere in the string.
ALLOWED_VALUES = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted",
    r"(?i)abcdefg|1234567|qwerty",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"^[0-9_/+-]+$",
)
# Allowlist of text that immediately precedes checksums and embedded files.
ALLOWED_CONTEXTS = (
    r"(?i)\b(commit|checksum|digest|etag|md5|sha-?[0-9]+)(sum)?\W{1,4}$",
    r";base64,$",
)
_CONTEXT_LENGTH = 24

_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_VOWEL = re.compile("(?i)[aeiouy]")


def scan_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed_values: Sequence[str] = ALLOWED_VALUES,
    allowed_contexts: Sequence[str] = ALLOWED_CONTEXTS,
) -> DataFrame:
    """Add ``secrets`` with each secret's ``kind``, ``start`` and ``end``, sorted by start and kind.

    Spans are zero-based, end-exclusive code point offsets. ``FIXED_KINDS`` covers the values of
    credential assignments, cloud access keys and long hex strings; these may overlap and are never
    suppressed. In addition, a high-entropy run of one of the ``classes`` is reported in full with
    its peak ``entropy``, unless it looks like an identifier or an allowlist matches it or the text
    before it. ``match_start`` is the start of the full match: the keyword for an assignment,
    otherwise ``start``.

    Texts are never truncated, and null or empty texts have no secrets. Rows are scanned
    independently, regardless of id. Other columns pass through, except that an existing
    ``secrets`` column is overwritten. Empty input returns an empty result.
    """
    value_patterns = [re.compile(pattern) for pattern in allowed_values]
    context_patterns = [re.compile(pattern) for pattern in allowed_contexts]
    run_patterns = [char_class.run_pattern for char_class in classes]
    prefilter = "|".join([f"(?i:{_KEYWORDS})", "AKIA", "[0-9a-f]{16}", *run_patterns])

    def scan_batch(texts: pa.Array):
        secrets = [[]] * len(texts)
        for row, text in iter_matching_texts(texts, prefilter):
            secrets[row] = _find_secrets(
                text, classes, value_patterns, context_patterns
            )
        return [secrets]

    return append_text_columns(documents, scan_batch, SECRETS_SCHEMA)


def peak_entropy(value: str, window: int) -> float:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows.

    ``value`` must be at least ``window`` characters long. Entropy is log2(w) - sum(c log2 c) / w
    over the character counts c. Each step changes only two counts, so the sum is updated
    incrementally.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = [next_term - term for term, next_term in zip(terms, terms[1:])]
    counts: dict[str, int] = defaultdict(int)
    total = 0.0
    for incoming in value[:window]:
        total += deltas[counts[incoming]]
        counts[incoming] += 1
    min_total = total
    for outgoing, incoming in zip(value, value[window:]):
        counts[outgoing] -= 1
        total += deltas[counts[incoming]] - deltas[counts[outgoing]]
        counts[incoming] += 1
        min_total = min(min_total, total)
    return math.log2(window) - min_total / window


def _find_secrets(
    text: str,
    classes: Sequence[CharacterClass],
    value_patterns: Sequence[re.Pattern],
    context_patterns: Sequence[re.Pattern],
) -> list[tuple]:
    secrets = list(_find_fixed_secrets(text))
    # Mask of characters already reported or allowlisted. Fully covered runs are skipped.
    covered = bytearray(len(text))
    for _, start, end, *_ in secrets:
        covered[start:end] = b"\1" * (end - start)
    runs = [
        (char_class, run)
        for char_class in classes
        for run in re.finditer(char_class.run_pattern, text)
    ]
    # Process longest first, so a substring of a key isn't reported as a key of another class.
    for char_class, run in sorted(runs, key=lambda pair: -len(pair[1][0])):
        start, end = run.span()
        if covered.find(0, start, end) < 0:
            continue
        context = text[max(start - _CONTEXT_LENGTH, 0) : start]
        is_allowed_value = any(pattern.search(run[0]) for pattern in value_patterns)
        if not (
            is_allowed_value
            or any(pattern.search(context) for pattern in context_patterns)
        ):
            window = min(char_class.window, end - start)
            entropy = (
                0 if _looks_like_identifier(run[0]) else peak_entropy(run[0], window)
            )
            if entropy < char_class.bar(window):
                continue
            secrets.append((char_class.kind, start, end, entropy, start))
        covered[start:end] = b"\1" * (end - start)
    return sorted(secrets, key=lambda secret: secret[1])


def _find_fixed_secrets(text: str) -> Iterator[tuple]:
    for kind, (pattern, min_length) in _FIXED_PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                yield kind, start, end, None, match.start()


def _looks_like_identifier(value: str) -> bool:
    """Return whether nearly all letters form pronounceable words, as in paths and identifiers.

    One number between letters is allowed, except in all-uppercase values, where case doesn't mark
    word boundaries.
    """
    parts = _NAME_PART.findall(value)
    n_pronounceable = sum(
        len(part) for part in parts if len(part) >= 3 and _VOWEL.search(part)
    )
    n_letters = sum(len(part) for part in parts if part.isalpha())
    n_embedded_numbers = len(re.findall("[A-Za-z][0-9]+[A-Za-z]", value))
    return n_pronounceable >= 0.85 * n_letters and n_embedded_numbers <= (
        0 if value.isupper() else 1
    )
