"""Keyed, format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated, normalized and permuted within the valid values of its kind. Equal values
therefore get the same pseudonym regardless of document or formatting, and distinct values get
distinct pseudonyms, without a lookup table or shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from datetime import date
from ipaddress import IPv6Address
from itertools import product
from string import ascii_lowercase, ascii_uppercase, digits
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame

from segue.llm.batches import (
    append_text_columns,
    apply_preserving_columns,
    iter_matching_texts,
)
from segue.llm.feistel import FeistelCipher

_ADDED_COLUMNS_SCHEMA = (
    "text string, pii array<struct<kind: string, start: long, end: long>>"
)

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Value ranges of one-, two- and three-digit IPv4 octets.
_OCTET_RANGES = (range(10), range(10, 100), range(100, 256))
# Value ranges of IPv6 groups with zero to four hex digits, ignoring leading zeros.
_HEXTET_RANGES = (
    range(1),
    *(range(16 ** (length - 1), 16**length) for length in range(1, 5)),
)
# Valid SSN area, group and serial numbers.
_SSN_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# Don't match numbers that are part of a word, a decimal or a longer code.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
_RIGHT_BOUNDARY = r"(?![A-Za-z]{0,8}[0-9]|[.-][0-9])"
_HEX = "[0-9A-Fa-f]"
_YEAR = "(?P<year>(?:19|20)[0-9]{2})"
_DAY = "(?P<day>[0-9]{1,2})"
_MONTH = "(?P<month>[0-9]{1,2})"
_MONTH_NAME = "(?P<month>" + "|".join(f"{m[:3]}(?:{m[3:]})?" for m in _MONTHS) + ")"
# Every PII value contains one of these markers. It starts at most _SEARCH_MARGIN characters before
# a marker, and ends no later than the word that lies _SEARCH_MARGIN characters after one.
_CANDIDATE_MARKER = re.compile(f"[0-9@]+|[:-]{_HEX}+[:-]")
_SEARCH_MARGIN = 64
_REST_OF_WORD = re.compile(r"\S*")


def pseudonymize(
    documents: DataFrame, key: str | bytes, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Pseudonymize the PII in ``text`` and add ``pii`` with each pseudonym's kind and span.

    ``PII_KINDS`` covers email addresses, IBANs, payment cards, phone numbers, IPv4, IPv6 and MAC
    addresses, US social security numbers, and dates from 1900 to 2099. Values that fail checksum,
    range or calendar validation are left unchanged. A pseudonym passes the same validation and
    never equals the original. Separators, country codes, top-level domains, a card's first digit
    and the first group of an IPv6 or MAC address are preserved. Spans are end-exclusive code point
    offsets into the new text. Anyone with the key can reverse the mapping.

    Texts are never truncated. Null texts stay null, and texts without PII are unchanged. Rows are
    processed independently, regardless of id. Other columns pass through, except that an existing
    ``pii`` column is overwritten. Empty input returns an empty result.
    """
    if unknown := set(kinds or ()) - set(PII_KINDS):
        raise ValueError(f"unknown kinds of personal data: {sorted(unknown)}")
    cipher = FeistelCipher(key)
    formats = [entry for entry in _PII_FORMATS if kinds is None or entry[0] in kinds]

    def pseudonymize_batch(texts: pa.Array):
        rewritten = texts.to_pylist()
        spans = [[]] * len(texts)
        for row, text in iter_matching_texts(texts, _CANDIDATE_MARKER.pattern):
            rewritten[row], spans[row] = _pseudonymize_text(text, formats, cipher)
        return rewritten, spans

    return append_text_columns(documents, pseudonymize_batch, _ADDED_COLUMNS_SCHEMA)


def replace_personal_data(documents: DataFrame, key: str | bytes) -> DataFrame:
    """Apply ``pseudonymize`` and return exactly the input columns, regardless of their names."""
    return apply_preserving_columns(documents, lambda df: pseudonymize(df, key))


def _pseudonymize_text(
    text: str, formats: Sequence[tuple], cipher: FeistelCipher
) -> tuple[str, list[tuple]]:
    """Return the new text and its spans. Overlaps resolve to the leftmost, then longest, match."""
    matches = sorted(
        _find_pii_matches(text, formats, cipher),
        key=lambda match: (match[0], -match[1]),
    )
    pieces, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, pseudonym in matches:
        if start >= cursor:
            pieces += [text[cursor:start], pseudonym]
            spans.append((kind, start + shift, start + shift + len(pseudonym)))
            cursor = end
            shift = shift + len(pseudonym) - (end - start)
    return "".join([*pieces, text[cursor:]]), spans


def _find_pii_matches(
    text: str, formats: Sequence[tuple], cipher: FeistelCipher
) -> Iterator[tuple]:
    for (kind, pattern, pseudonymize_match), (pos, end) in product(
        formats, _marked_stretches(text)
    ):
        while match := pattern.search(text, pos, end):
            pseudonym = pseudonymize_match(match, cipher)
            if pseudonym:
                yield *match.span(), kind, pseudonym
            # A valid value may start inside a candidate that failed validation.
            pos = match.end() if pseudonym else match.start() + 1


def _marked_stretches(text: str) -> Iterator[tuple[int, int]]:
    """Yield the disjoint spans that may contain PII, using a single pass for all formats."""
    start = end = 0
    for marker in _CANDIDATE_MARKER.finditer(text):
        if marker.start() - _SEARCH_MARGIN > end:
            if end:
                yield start, end
            start = marker.start() - _SEARCH_MARGIN
        if marker.end() + _SEARCH_MARGIN > end:
            end = _REST_OF_WORD.match(text, marker.end() + _SEARCH_MARGIN).end()
    yield start, end


def _pseudonymize_email(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize an email, mapping the domain separately so that shared domains stay shared."""
    name = match["name"]
    domain = match["domain"]
    alphabets = (ascii_lowercase, digits)
    lower_name = "".join(char.lower() if char.isascii() else char for char in name)
    unicode_alphabets = [
        _same_category_chars(char) for char in set(name) if not char.isascii()
    ]
    new_name = cipher.derange_text(
        lower_name, [*alphabets, *unicode_alphabets], f"name at {domain.lower()}"
    )
    address = f"{new_name}@{cipher.derange_text(domain.lower(), alphabets, 'domain')}"
    cased = (
        char.upper() if old in ascii_uppercase else char
        for char, old in zip(address, match[0])
    )
    return "".join(cased) + match["top"]


def _same_category_chars(char: str) -> str:
    """Return the characters in ``char``'s 128-code-point block that share its Unicode category."""
    block_start = ord(char) // 128 * 128
    return "".join(
        c
        for c in map(chr, range(block_start, block_start + 128))
        if category(c) == category(char)
    )


def _pseudonymize_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    iban = match[0].replace(" ", "")
    country, account = iban[:2], iban[4:]
    if not 15 <= len(iban) <= 34 or iban[2:4] != _iban_check_digits(country, account):
        return None
    account = cipher.derange_text(account, (digits, ascii_uppercase), f"iban {country}")
    return _fill_template(
        match[0], "[0-9A-Z]", country + _iban_check_digits(country, account) + account
    )


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(char, 36)) for char in f"{account}{country}00")
    return f"{98 - int(number) % 97:02}"


def _pseudonymize_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    number = re.sub("[^0-9]", "", match[0])
    # Other lengths are often timestamps or barcodes, so require a card network prefix for them.
    is_plausible = len(number) in (15, 16) or number[0] in "23456"
    if not is_plausible or number[-1] != _luhn_check_digit(number[:-1]):
        return None
    payload = number[0] + cipher.derange_text(
        number[1:-1], (digits,), f"card {number[0]}"
    )
    return _fill_template(match[0], "[0-9]", payload + _luhn_check_digit(payload))


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _pseudonymize_nanp_phone(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize a North American phone number.

    Valid area codes and exchanges start with 2-9. Those starting with 0 or 1 are permuted
    separately, so they never collide with valid ones.
    """
    number = re.sub("[^0-9]", "", match[0])
    national = number[-10:]
    choices = [digits] * 10
    for i in (0, 3):
        choices[i] = digits[:2] if national[i] in digits[:2] else digits[2:]
    mapped = cipher.derange_choices(national, choices, "phone 1")
    return _fill_template(match[0], "[0-9]", number[:-10] + "".join(mapped))


def _pseudonymize_international_phone(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize a phone number, preserving its first two digits (country code or region)."""
    number = re.sub("[^0-9]", "", match[0])
    mapped = cipher.derange_text(number[2:], (digits,), f"phone {number[:2]}")
    return _fill_template(match[0], "[0-9]", number[:2] + mapped)


def _pseudonymize_ipv4(match: re.Match, cipher: FeistelCipher) -> str | None:
    parts = match[0].split(".")
    octets = [int(part) for part in parts]
    choices = [_OCTET_RANGES[len(part) - 1] for part in parts]
    if any(octet not in valid_range for octet, valid_range in zip(octets, choices)):
        return None
    return ".".join(map(str, cipher.derange_choices(octets, choices, "ip")))


def _pseudonymize_ipv6(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv6 address, preserving zero groups so every notation keeps its format.

    Matches with too few non-zero groups are skipped, as they may be slices such as ``2000::2``.
    """
    try:
        groups = [int(group, 16) for group in IPv6Address(match[0]).exploded.split(":")]
    except ValueError:
        return None
    if groups.count(0) > 5:
        return None
    choices = [
        groups[:1],
        *(_HEXTET_RANGES[(group.bit_length() + 3) // 4] for group in groups[1:]),
    ]
    mapped = cipher.derange_choices(groups, choices, f"ipv6 {groups[0]}")
    replacements = (
        _match_hex_case(match[0], f"{group:x}") for group in mapped if group
    )
    return re.sub(f"(?!0){_HEX}+", lambda _: next(replacements), match[0])


def _pseudonymize_mac(match: re.Match, cipher: FeistelCipher) -> str:
    address = re.sub("[:-]", "", match[0]).lower()
    mapped = cipher.derange_text(
        address[2:], (digits + "abcdef",), f"mac {address[:2]}"
    )
    return _fill_template(
        match[0], _HEX, _match_hex_case(match[0], address[:2] + mapped)
    )


def _match_hex_case(original: str, hex_digits: str) -> str:
    return hex_digits.upper() if original.isupper() else hex_digits


def _pseudonymize_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if any(part not in valid_range for part, valid_range in zip(parts, _SSN_RANGES)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.derange_choices(parts, _SSN_RANGES, "ssn")
    )


def _pseudonymize_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a date. Numeric dates are zero-padded; month names stay full or abbreviated."""
    day_field, month_field = "day", "month"
    raw_month = match["month"]
    if "/" in match[0] and match.start("year") > match.start() and int(raw_month) > 12:
        day_field, month_field = month_field, day_field
    month_from_name = (
        [name[:3] for name in _MONTHS].index(raw_month[:3]) + 1
        if raw_month.isalpha()
        else 0
    )
    try:
        old_date = date(
            int(match["year"]),
            month_from_name or int(match[month_field]),
            int(match[day_field]),
        )
    except ValueError:
        return None
    new_date = date.fromordinal(
        *cipher.derange_choices([old_date.toordinal()], [_DATE_ORDINALS], "date")
    )
    fields = {
        "year": str(new_date.year),
        month_field: f"{new_date.month:02}",
        day_field: f"{new_date.day:02}",
    }
    if month_from_name:
        name = _MONTHS[new_date.month - 1]
        fields |= {
            "month": name if raw_month in _MONTHS else name[:3],
            "day": str(new_date.day),
        }
    replacements = (fields[field] for field in sorted(fields, key=match.start))
    return re.sub("[0-9A-Za-z]+", lambda _: next(replacements), match[0])


def _fill_template(template: str, char_class: str, characters: str) -> str:
    """Replace each ``char_class`` match in the template with the next of ``characters``."""
    replacements = iter(characters)
    return re.sub(char_class, lambda _: next(replacements), template)


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    return re.compile(f"{_LEFT_BOUNDARY}(?:{pattern}){_RIGHT_BOUNDARY}")


_EMAIL = re.compile(
    r"(?<![\w.%+-])(?P<name>[\w.%+-]{1,64})@"
    r"(?P<domain>[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8})(?P<top>\.[A-Za-z]{2,})"
)
# Match only global, unique local and link-local addresses, since those identify a device.
_IPV6 = re.compile(
    rf"(?<![\w:])(?:[23]{_HEX}{{3}}|[fF][c-eC-E]{_HEX}{{2}})(?:::?{_HEX}{{1,4}}){{2,7}}"
    r"(?!\w|[:.]\w)"
)
# Exclude six hyphen-separated decimal pairs, which are more likely a timestamp.
_MAC = re.compile(
    rf"(?<![\w:-])(?![0-9-]{{17}}){_HEX}{{2}}([:-])(?:{_HEX}{{2}}\1){{4}}{_HEX}{{2}}(?!\w|[:-]\w)"
)
# One entry per format: (kind, pattern, function that validates and pseudonymizes a match).
_PII_FORMATS = (
    ("email", _EMAIL, _pseudonymize_email),
    (
        "iban",
        _compile_with_boundaries(
            "[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?"
        ),
        _pseudonymize_iban,
    ),
    (
        "iban",
        _compile_with_boundaries("[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}"),
        _pseudonymize_iban,
    ),
    ("card", _compile_with_boundaries("[0-9]{13,19}"), _pseudonymize_card),
    (
        "card",
        _compile_with_boundaries(
            r"[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}|[0-9]{6})\1[0-9]{4,5}"
        ),
        _pseudonymize_card,
    ),
    (
        "phone",
        _compile_with_boundaries(
            r"\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
            r"|(?:1-)?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}"
        ),
        _pseudonymize_nanp_phone,
    ),
    (
        "phone",
        _compile_with_boundaries(r"\+[2-9](?:[ .-]?\(?[0-9]\)?){6,13}[ .-]?[0-9]"),
        _pseudonymize_international_phone,
    ),
    (
        "ip_address",
        _compile_with_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
        _pseudonymize_ipv4,
    ),
    ("ip_address", _IPV6, _pseudonymize_ipv6),
    ("mac_address", _MAC, _pseudonymize_mac),
    ("ssn", _compile_with_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"), _pseudonymize_ssn),
    (
        "date",
        re.compile(
            rf"{_LEFT_BOUNDARY}{_YEAR}([-/]){_MONTH}\2{_DAY}(?:(?=T[0-9])|{_RIGHT_BOUNDARY})"
        ),
        _pseudonymize_date,
    ),
    ("date", _compile_with_boundaries(f"{_MONTH}/{_DAY}/{_YEAR}"), _pseudonymize_date),
    (
        "date",
        _compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}"),
        _pseudonymize_date,
    ),
    (
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME}\.? {_DAY},? {_YEAR}"),
        _pseudonymize_date,
    ),
    (
        "date",
        _compile_with_boundaries(rf"{_DAY} {_MONTH_NAME}\.?,? {_YEAR}"),
        _pseudonymize_date,
    ),
)
PII_KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _PII_FORMATS))
