"""License detection by sentence matching and rules (German, Manabe and Inoue, 2010).

Legal sentences are normalized and mapped to identifiers. Each text's identifier sequence is then
matched against ordered rules, so line wrapping, comment markers and copyright holder names don't
affect the result, while a missing or added clause does.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from segue.llm.batches import append_text_columns, iter_matching_texts
from segue.llm.license_catalog import (
    CATEGORY_PATTERNS,
    NORMALIZATION_RULES,
    HEADER_SENTENCES,
    LEGAL_KEYWORDS_PATTERN,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
)

_ADDED_COLUMNS_SCHEMA = (
    "licenses array<struct<name: string, start: long, end: long>>, "
    "license_sentences array<string>, license_category string"
)
_LEGAL_KEYWORD = re.compile(LEGAL_KEYWORDS_PATTERN, re.ASCII)
_ANY_WORD = re.compile(r"\S+")
# A sentence ends at terminal punctuation (except "v." for "version") or at a line with no words.
_SENTENCE_END = re.compile(r"(?<!\b[vV])[.!?](?=\s|$)|\n[^\w\n]*\n")
_PUNCTUATION = re.compile(r"(?:[^\w.]|_|(?<!\d)\.|\.(?!\d))+")
_SPDX_TAG = re.compile(
    r"SPDX-License-Identifier: *"
    r"(?P<spdx>[\w(][\w.+()-]*[\w+)](?: (?:OR|AND|WITH) [\w.+()-]*[\w+)])*)"
)
_NEGATION = re.compile(r"\b(?:not|never|no longer|[a-z]+n t)(?: be| been)? $")
_COMPILED_NORMALIZATION_RULES = [
    (re.compile(rf"\b(?:{pattern})\b"), replacement)
    for pattern, replacement in NORMALIZATION_RULES
]
# Limits on the copyright lines preceding a license: their count, and each gap in characters.
_MAX_HEADERS = 16
_MAX_HEADER_GAP = 80


@dataclass(frozen=True)
class _SentenceMatch:
    identifier: str
    start: int
    end: int
    details: Mapping[str, str | None]


def scan_licenses(
    documents_df: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = LICENSE_RULES,
) -> DataFrame:
    """Add ``licenses``, ``license_sentences`` and ``license_category`` columns for each text.

    Each license has an SPDX-style ``name`` and the ``start`` and exclusive ``end`` offsets of its
    sentences, in code points. The category is that of the most restrictive license. It is
    ``unknown`` if license sentences are found but no rule matches, and null if there are none.
    Negated grants ("is not licensed under") are ignored. See ``license_catalog`` for the format of
    ``sentence_patterns`` and ``rules``.

    Texts are scanned in full regardless of length, and null or empty texts have no license. Each
    row is scanned independently of its id. Other columns pass through, unless an added column of
    the same name replaces them. Empty input gives an empty result.
    """
    compiled_patterns = {
        name: re.compile(rf"\b(?:{pattern})\b")
        for name, pattern in sentence_patterns.items()
    }
    parsed_rules = [(name, identifiers.split()) for name, identifiers in rules]
    # Only the built-in patterns are guaranteed to contain a legal keyword.
    prefilter = (
        _LEGAL_KEYWORD
        if set(sentence_patterns.values()) <= set(SENTENCE_PATTERNS.values())
        else _ANY_WORD
    )

    def scan_batch(texts: pa.Array):
        results = [([], [], None)] * len(texts)
        for row_index, text in iter_matching_texts(texts, prefilter.pattern):
            sentences = list(_match_sentences(text, compiled_patterns, prefilter))
            licenses, has_unmatched = _apply_rules(sentences, parsed_rules)
            license_names = [name for name, _, _ in licenses]
            results[row_index] = (
                licenses,
                [s.identifier for s in sentences],
                _most_restrictive_category(license_names, has_unmatched),
            )
        return list(zip(*results))

    return append_text_columns(documents_df, scan_batch, _ADDED_COLUMNS_SCHEMA)


def normalize_sentence(sentence: str) -> str:
    normalized = _PUNCTUATION.sub(" ", sentence.lower()).strip()
    for pattern, replacement in _COMPILED_NORMALIZATION_RULES:
        normalized = pattern.sub(replacement, normalized)
    return normalized


def _match_sentences(
    text: str, patterns: Mapping[str, re.Pattern], prefilter: re.Pattern
) -> Iterator[_SentenceMatch]:
    spdx_tags = {tag.start(): tag for tag in _SPDX_TAG.finditer(text)}
    end_offsets = (
        match.end() for match in (*_SENTENCE_END.finditer(text), *spdx_tags.values())
    )
    boundaries = sorted({0, len(text), *spdx_tags, *end_offsets})
    for index in sorted(
        {
            bisect_right(boundaries, keyword.start())
            for keyword in prefilter.finditer(text)
        }
    ):
        sentence = text[boundaries[index - 1] : boundaries[index]]
        start = boundaries[index] - len(sentence.lstrip())
        end = start + len(sentence.strip())
        if start in spdx_tags:
            yield _SentenceMatch("SpdxTag", start, end, spdx_tags[start].groupdict())
            continue
        normalized = normalize_sentence(sentence)
        # One sentence can match several patterns if it has multiple clauses or unpunctuated lines.
        matches = [
            (m, name)
            for name, pattern in patterns.items()
            for m in pattern.finditer(normalized)
        ]
        has_grant = False
        for match, name in sorted(matches, key=lambda pair: pair[0].start()):
            negation = _NEGATION.search(
                normalized, max(match.start() - 24, 0), match.start()
            )
            is_continuation = match[0].startswith(("or ", "and "))
            if not negation and (has_grant or not is_continuation):
                has_grant = has_grant or name not in HEADER_SENTENCES
                yield _SentenceMatch(name, start, end, match.groupdict())


def _apply_rules(
    sentences: Sequence[_SentenceMatch], rules: Sequence[tuple[str, Sequence[str]]]
) -> tuple[list[tuple[str, int, int]], bool]:
    """Return the licenses in text order, and whether any license sentence matched no rule."""
    licenses, has_unmatched, index = [], False, 0
    while index < len(sentences):
        starts = [*_candidate_rule_starts(sentences, index)][::-1]
        candidates = (
            (n, _match_rule(sentences, s, identifiers))
            for n, identifiers in rules
            for s in starts
        )
        name, end = next(
            ((name, end) for name, end in candidates if end), (None, index + 1)
        )
        if name:
            licenses.append(
                (
                    _format_license_name(name, sentences[index:end]),
                    sentences[index].start,
                    sentences[end - 1].end,
                )
            )
        else:
            has_unmatched |= sentences[index].identifier not in HEADER_SENTENCES
        index = end
    return licenses, has_unmatched


def _candidate_rule_starts(
    sentences: Sequence[_SentenceMatch], index: int
) -> Iterator[int]:
    """Yield where a rule may start: at ``index``, or after each adjacent leading copyright line."""
    yield index
    for header_index in range(index, min(index + _MAX_HEADERS, len(sentences) - 1)):
        gap = sentences[header_index + 1].start - sentences[header_index].end
        if (
            sentences[header_index].identifier not in HEADER_SENTENCES
            or gap > _MAX_HEADER_GAP
        ):
            return
        yield header_index + 1


def _match_rule(
    sentences: Sequence[_SentenceMatch], index: int, identifiers: Sequence[str]
) -> int | None:
    """Return the exclusive end index if the rule matches at ``index``, otherwise None."""
    for identifier in identifiers:
        if index < len(sentences) and sentences[index].identifier == identifier.rstrip(
            "?"
        ):
            index += 1
        elif not identifier.endswith("?"):
            return None
    return index


def _format_license_name(template: str, sentences: Sequence[_SentenceMatch]) -> str:
    """Fill a rule's name template with the sentences' captured groups, omitting missing fields."""
    captured = {
        key: value for s in sentences for key, value in s.details.items() if value
    }
    fields = defaultdict(
        str, {k: v.upper().replace(" ", "-") for k, v in captured.items()}
    )
    fields["spdx"], fields["later"] = captured.get("spdx", ""), ""
    if fields["version"]:
        fields["version"] = f"{float(fields['version']):.1f}"
        fields["later"] = "or-later" if "later" in captured else "only"
    return template.format_map(fields).rstrip("-")


def _most_restrictive_category(
    license_names: Sequence[str], has_unmatched: bool
) -> str | None:
    license_ids = [
        part.strip("()")
        for name in license_names
        for part in re.split(" (?:OR|AND) ", name)
    ]
    categories = {
        next(
            (
                category
                for category, pattern in CATEGORY_PATTERNS.items()
                if re.match(pattern, license_id)
            ),
            "unknown",
        )
        for license_id in license_ids
    }
    if has_unmatched and not categories:
        return "unknown"
    return max(categories, key=list(CATEGORY_PATTERNS).index, default=None)
