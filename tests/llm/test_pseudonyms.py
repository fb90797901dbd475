import random
import re
from datetime import datetime
from ipaddress import IPv6Address

import pytest

from segue.llm.feistel import FeistelCipher
from segue.llm.pseudonyms import (
    _PII_FORMATS,
    PII_KINDS,
    _pseudonymize_text,
    pseudonymize,
)
from segue.llm.settings import PSEUDONYM_KEY_CONF, get_pseudonym_key
from tests.llm.corpus import collect_by_id, documents

# All keys and PII values in this module are fake test data.
PII_VALUES = {
    "Ann.Lee+7@mail.example.com": "email",
    "ann.lee+7@mail.example.com": "email",
    "bo@mail.example.com": "email",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "+1 (212) 555-0147": "phone",
    "212.555.0147": "phone",
    "+44 20 7946 0958": "phone",
    "203.0.113.42": "ip_address",
    "219-09-9999": "ssn",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "29.2.1984": "date",
    "February 29, 1984": "date",
    "29 Feb 1984": "date",
}
NON_PII_TEXT = (
    "4111111111111112, GB83 WEST 1234 5698 7654 32, 203.0.113.256, 1.2.3.4.5, 666-12-3456, "
    "1983-02-29, 13/13/2001, version 2.0, pi 3.4111111111111111, ab4111111111111111, @home, 2024"
)


def pseudonyms(spark, values, key):
    texts = [f"😀 See {value}, or ({value})." for value in values]
    rows_by_id = collect_by_id(
        pseudonymize(documents(spark, texts), key), "text", "pii"
    )
    results = {}
    for i, value in enumerate(values):
        text, (first_span, second_span) = rows_by_id[i]
        pseudonym = text[first_span.start : first_span.end]
        assert (
            text == f"😀 See {pseudonym}, or ({pseudonym})."
            and text[second_span.start : second_span.end] == pseudonym
        )
        results[value] = pseudonym, first_span.kind
    return results


@pytest.fixture(scope="module")
def new(spark):
    results = pseudonyms(spark, PII_VALUES, "key")
    assert {value: kind for value, (_, kind) in results.items()} == PII_VALUES
    return {value: pseudonym for value, (pseudonym, _) in results.items()}


def test_pseudonyms_differ_from_input_but_preserve_format_and_validity(spark, new):
    def format_mask(value):
        return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))

    assert all(new[value] != value for value in PII_VALUES)
    assert all(
        format_mask(new[value]) == format_mask(value)
        for value in PII_VALUES
        if PII_VALUES[value] != "date"
    )
    second_pass = pseudonyms(spark, list(new.values()), "key")
    assert {value: second_pass[new[value]][1] for value in PII_VALUES} == PII_VALUES


def test_equivalent_values_get_consistent_pseudonyms_across_formats(new):
    def pseudonym_digits(value):
        return re.sub("[^0-9]", "", new[value])

    assert pseudonym_digits("4111111111111111") == pseudonym_digits(
        "4111-1111-1111-1111"
    )
    assert pseudonym_digits("+1 (212) 555-0147") == "1" + pseudonym_digits(
        "212.555.0147"
    )
    assert (
        new["Ann.Lee+7@mail.example.com"].lower() == new["ann.lee+7@mail.example.com"]
    )
    assert new["ann.lee+7@mail.example.com"].endswith(new["bo@mail.example.com"][2:])
    dates = [new[value] for value, kind in PII_VALUES.items() if kind == "date"]
    date_formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%d.%m.%Y",
        "%B %d, %Y",
        "%d %b %Y",
    ]
    assert len(set(map(datetime.strptime, dates, date_formats))) == 1


def test_non_latin_email_pseudonym_preserves_unicode_script(spark):
    [(pseudonym, _)] = pseudonyms(spark, ["анна@example.org"], "key").values()
    assert (
        re.fullmatch(r"[\u0400-\u047f]{4}@[a-z]{7}\.org", pseudonym)
        and "анна" not in pseudonym
    )


def test_ipv6_and_mac_pseudonyms_preserve_format_and_match_across_notations(spark):
    ipv6 = ["2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334"]
    mac = ["00:00:5e:00:53:af", "00-00-5E-00-53-AF"]
    results = pseudonyms(spark, ipv6 + mac, "key")
    assert [kind for _, kind in results.values()] == ["ip_address"] * 2 + [
        "mac_address"
    ] * 2
    for value, (pseudonym, _) in results.items():
        assert pseudonym != value and re.sub(r"\w", "x", pseudonym) == re.sub(
            r"\w", "x", value
        )
    assert len({IPv6Address(results[value][0]) for value in ipv6}) == 1
    assert results[mac[0]][0].upper().replace(":", "-") == results[mac[1]][0]


def test_code_timestamps_and_fingerprints_are_not_detected_as_ipv6_or_mac(spark):
    text = "x[2000::2] face::add 2024:10:30 24-01-02-10-30-59 00:11:22:33:44:55:66:77 2001::a::b"
    assert pseudonymize(documents(spark, [text]), "key").first().text == text


def test_different_key_produces_different_pseudonyms(spark, new):
    other_key_results = pseudonyms(spark, PII_VALUES, "another key")
    assert all(other_key_results[value][0] != new[value] for value in PII_VALUES)


def test_invalid_values_are_unchanged_and_adjacent_values_are_replaced_separately(
    spark, new
):
    values = [
        "+1 (212) 555-0147",
        "4111111111111111",
        "203.0.113.42",
        "bo@mail.example.com",
    ]
    texts = [
        NON_PII_TEXT,
        None,
        "",
        " ".join(values),
        "1984-02-29T10:00",
        "word " * 300_000 + values[1],
    ]
    expected = [
        *texts[:3],
        " ".join(map(new.get, values)),
        new["1984-02-29"] + "T10:00",
    ]
    expected.append("word " * 300_000 + new[values[1]])
    assert collect_by_id(pseudonymize(documents(spark, texts), "key"), "text") == dict(
        enumerate(expected)
    )


def test_prefiltered_scan_matches_full_text_scan(monkeypatch):
    long_values = [f"{'n' * 64}@{'d' * 63}.{'e' * 63}.{'t' * 90}", "GB11" + " ABCD" * 7]
    values_without_digits = ["fdab::abcd:ef", "aa-bb-cc-dd-ee-ff"]
    fragments = [
        *PII_VALUES,
        *NON_PII_TEXT.split(),
        *long_values,
        *values_without_digits,
        "September 1, 2001",
    ]
    rng = random.Random(0)
    cipher = FeistelCipher("key")

    def make_filler():
        return (rng.choice(["x", "word ", "é\n"]) * 200)[
            : rng.randrange(200)
        ] + rng.choice(" ,x")

    def make_text():
        return "".join(
            make_filler() + fragment + rng.choice(" ,.x")
            for fragment in rng.choices(fragments, k=4)
        )

    texts = [make_text() for _ in range(1000)]
    prefiltered_results = [
        _pseudonymize_text(text, _PII_FORMATS, cipher) for text in texts
    ]
    assert {kind for _, spans in prefiltered_results for kind, _, _ in spans} == set(
        PII_KINDS
    )
    monkeypatch.setattr(
        "segue.llm.pseudonyms._marked_stretches", lambda text: [(0, len(text))]
    )
    assert prefiltered_results == [
        _pseudonymize_text(text, _PII_FORMATS, cipher) for text in texts
    ]


def test_filters_by_pii_kind_and_rejects_unknown_kinds(spark):
    docs_df = documents(spark, ["1984-02-29 203.0.113.42"])
    assert [
        span.kind for span in pseudonymize(docs_df, "key", ["date"]).first().pii
    ] == ["date"]
    with pytest.raises(ValueError, match="shoe_size"):
        pseudonymize(docs_df, "key", ["shoe_size"])


def test_reads_key_from_session_config_and_warns_when_unset(spark):
    with pytest.warns(UserWarning, match=PSEUDONYM_KEY_CONF):
        get_pseudonym_key(spark)
    session = spark.newSession()
    session.conf.set(PSEUDONYM_KEY_CONF, "key")
    assert get_pseudonym_key(session) == "key"


@pytest.mark.parametrize("size", [2, 3, 10, 257, 1000])
def test_feistel_cipher_permutes_any_domain_size(size):
    cipher = FeistelCipher("key")
    values = list(range(size))
    permuted = [cipher.permute(value, size, "test") for value in values]
    assert [
        cipher.permute(value, size, "test", inverse=True) for value in permuted
    ] == values
    deranged = [cipher.derange(value, size, "test") for value in values]
    assert sorted(permuted) == sorted(deranged) == values
    assert all(mapped != original for mapped, original in zip(deranged, values))
