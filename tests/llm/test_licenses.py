import random
import textwrap

from segue.llm.licenses import scan_licenses
from tests.llm.corpus import collect_by_id, documents, prose

# The copyright holder is fictional. The sentences come from the public license texts.
HEADER = "Copyright (c) 2020 Some Holder. All rights reserved.\n"
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice. 2. Redistributions in binary form must reproduce the "
    "above copyright notice. "
)
NON_ENDORSEMENT_CLAUSE = (
    "3. Neither the name of the holder nor the names of its contributors may be used to endorse "
    "or promote products derived from this software. "
)
WARRANTY_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".'
)
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ", subject to the following conditions:\n\nThe above copyright notice and this permission "
    'notice shall be included in all copies. THE SOFTWARE IS PROVIDED "AS IS".'
)
LGPL = (
    "This library is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU Lesser General Public License as published by the Free Software Foundation; either "
    "version 2.1 of the License, or (at your option) any later version."
)
COMMENTED_BSD = textwrap.indent(
    textwrap.fill(BSD + NON_ENDORSEMENT_CLAUSE + WARRANTY_DISCLAIMER), " * "
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "no stop here\nLicensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Licensed under the GNU General Public Licence, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Distributed under the GPL.": (["GPL"], "copyleft"),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "Available under Creative Commons Attribution-ShareAlike 3.0": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under the MIT license or the AGPLv3.": (
        ["MIT", "AGPL-3.0-only"],
        "copyleft",
    ),
    "x = 1 // SPDX-License-Identifier: MIT OR Apache-2.0\ny": (
        ["MIT OR Apache-2.0"],
        "permissive",
    ),
    "Released under CC0.": (["CC0-1.0"], "public_domain"),
    HEADER: ([ALL_RIGHTS_RESERVED], "proprietary"),
    HEADER + MIT: (["MIT"], "permissive"),
    HEADER + "filler " * 50 + ". " + MIT: ([ALL_RIGHTS_RESERVED, "MIT"], "proprietary"),
    HEADER + BSD + WARRANTY_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    COMMENTED_BSD: (["BSD-3-Clause"], "permissive"),
    textwrap.indent(textwrap.fill(LGPL, 40), "# "): (["LGPL-2.1-or-later"], "copyleft"),
    NON_ENDORSEMENT_CLAUSE + WARRANTY_DISCLAIMER: ([], "unknown"),
    "This is not licensed under the MIT License or the GPL.": ([], None),
    "We compare a driving licence and the MIT License.": ([], None),
    "": ([], None),
    None: ([], None),
}


def test_identifies_licenses_from_sentence_sequences(spark):
    scanned_df = scan_licenses(documents(spark, list(CASES)))
    actual = collect_by_id(scanned_df, "licenses.name", "license_category")
    assert {text: actual[i] for i, text in enumerate(CASES)} == CASES


def test_detects_short_notices_across_case_and_spelling_variants(spark):
    grant_phrases = [
        "Available under",
        "Released under the",
        "Governed by a",
        "Subject to the terms of",
    ]
    license_by_alias = {
        "cc-by-nc 4.0": "CC-BY-NC-4.0",
        "cc0": "CC0-1.0",
        "Cc Zero": "CC0-1.0",
        "CC_BY_SA": "CC-BY-SA",
        "mit": "MIT",
        "_MIT_": "MIT",
        "“mpl” 2.0": "MPL-2.0",
        "MPLv2": "MPL-2.0",
        "bsd-2-clause": "BSD-2-Clause",
        "3-clause": "BSD-3-Clause",
    }
    cases = {
        f"{phrase} {alias}.".replace(" ", separator): [license_name]
        for phrase in grant_phrases
        for alias, license_name in license_by_alias.items()
        for separator in (" ", "\n * ")
    }
    cases["Wir fahren mit. Sie kommt mit dem Rad."] = []
    actual = collect_by_id(
        scan_licenses(documents(spark, list(cases))), "licenses.name"
    )
    assert {text: actual[i] for i, text in enumerate(cases)} == cases


def test_reports_span_and_sentences_for_license_at_end_of_long_text(spark):
    text = f"😀 {prose(random.Random(0), 200_000)}\n{HEADER}{MIT} Other words."
    row = scan_licenses(documents(spark, [text])).drop("text").first()
    assert [text[span.start : span.end] for span in row.licenses] == [HEADER + MIT]
    expected = [
        "Copyright",
        "AllRightsReserved",
        "MitPermission",
        "MitCondition",
        "AsIs",
    ]
    assert row.license_sentences == expected


def test_supports_custom_sentence_patterns_and_rules(spark):
    sentence_patterns = {
        "Trial": r"licensed for (?P<days>\d+) days",
        "NoResale": "no rights of resale",
    }
    clauses = ["Licensed for 30 days.", "No rights of resale."]
    docs_df = documents(spark, [" ".join(clauses), " ".join(reversed(clauses))])
    scanned_df = scan_licenses(
        docs_df, sentence_patterns, [("Trial-{days}", "Trial NoResale")]
    )
    assert collect_by_id(scanned_df, "licenses.name") == {0: ["Trial-30"], 1: []}


def test_custom_sentence_patterns_do_not_require_legal_keywords(spark):
    docs_df = documents(spark, ["Some words. For internal use only."])
    scanned_df = scan_licenses(
        docs_df, {"Internal": "internal use only"}, [("Internal", "Internal")]
    )
    assert collect_by_id(scanned_df, "licenses.name") == {0: ["Internal"]}
