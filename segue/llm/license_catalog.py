"""Known license sentence patterns, and the rules that map sentence sequences to licenses.

Sentences are matched in normalized form: lowercase, single spaces, no punctuation except the
dot in a version number, and ``NORMALIZATION_RULES`` applied.
"""

# (pattern, replacement) pairs that map spelling variants and long names to a canonical form.
NORMALIZATION_RULES = (
    (r"licenc(e|ed|es|ing)", r"licens\1"),
    (r"(a?gpl|lgpl|mpl)v(\d[\d.]*)", r"\1 \2"),
    (r"(?:version|ver|v) ?(\d[\d.]*)", r"\1"),
    (r"(?:gnu )?affero general public license(?: agpl)?|gnu agpl", "agpl"),
    (r"(?:gnu )?(?:lesser|library) general public license(?: lgpl)?|gnu lgpl", "lgpl"),
    (r"(?:gnu )?general public license(?: gpl)?|gnu gpl", "gpl"),
    (r"mozilla public license(?: mpl)?", "mpl"),
    (r"creative commons", "cc"),
    (r"cc (?:zero|cc0)", "cc0"),
    (r"cc attribution", "cc by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative)?s", "nd"),
)

_LICENSED_UNDER_PATTERN = (
    "(?:(?:licensed|released|distributed|published|available|provided|covered|modify it) under"
    "(?: the terms of)?|governed by|subject to the terms of|^license)(?: the| an?)?"
)
_CONJUNCTION_PATTERN = "(?:or|and)(?: under)?(?: the| an?)"
_GRANT_PATTERN = f"(?:{_LICENSED_UNDER_PATTERN}|{_CONJUNCTION_PATTERN})"
_VERSION_PATTERN = r"(?: (?P<version>\d(?:\.\d)?))?"
_BY_FSF_PATTERN = (
    "(?: license)?(?: as published by the free software foundation)?(?: either)?"
)
_OR_LATER_PATTERN = (
    "(?P<later>(?: of the license)? or(?: at your option)?(?: any)? later)?"
)

# Sentence identifier -> regex. Named groups fill the placeholders in a rule's license name.
SENTENCE_PATTERNS = {
    "Copyright": r"copyright(?: c)? (?:19|20)\d\d",
    "AllRightsReserved": "all rights reserved",
    "MitNotice": f"{_GRANT_PATTERN} mit(?: license|$)",
    "MitPermission": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitCondition": "the above copyright notice and this permission notice shall be included",
    "AsIs": "software is provided(?: by(?: \\w+){1,8}?)? as is",
    "IscNotice": f"{_GRANT_PATTERN} isc license",
    "IscPermission": "permission to use copy modify and(?: or)? distribute this software for any "
    "purpose with or without fee is hereby granted",
    "IscCondition": "provided that the above copyright notice and this permission notice appear",
    "BsdNotice": f"{_GRANT_PATTERN} (?:bsd )?(?P<clauses>[234]) clause(?: bsd)?(?: license|$)",
    "BsdPreamble": "redistribution and use in source and binary forms with or without "
    "modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ApacheNotice": f"{_GRANT_PATTERN} apache(?=(?: software)? license| \\d)(?: software)?(?: license)?"
    + _VERSION_PATTERN,
    "ApacheCompliance": "you may not use this file except in compliance with the license",
    "ApacheCopy": "you may obtain a copy of the license at",
    "ApacheAsIs": "unless required by applicable law or agreed to in writing",
    "ApacheTerms": "see the license for the specific language governing permissions",
    "GnuNotice": f"{_GRANT_PATTERN} (?P<family>[al]?gpl){_BY_FSF_PATTERN}{_VERSION_PATTERN}{_BY_FSF_PATTERN}{_OR_LATER_PATTERN}",
    "GnuNoWarranty": "is distributed in the hope that it will be useful",
    "GnuDetails": "see the [al]?gpl for more details",
    "GnuCopy": "you should have received a copy of the [al]?gpl",
    "MplNotice": f"{_GRANT_PATTERN} mpl{_VERSION_PATTERN}",
    "MplCopy": "if a copy of the mpl was not distributed with this file",
    "CcNotice": f"{_GRANT_PATTERN} cc (?P<terms>by(?: nc)?(?: sa| nd)?){_VERSION_PATTERN}",
    "Cc0Notice": f"{_GRANT_PATTERN} cc0",
    "Unlicense": "this is free and unencumbered software released into the public domain",
    "PublicDomain": "(?:released|placed|dedicated) (?:into|in|to) the public domain",
}

# (license name template, sentence identifiers) pairs in order of precedence. A "?" suffix marks an
# optional sentence. Copyright lines that precede a match are included in it.
LICENSE_RULES = (
    ("{spdx}", "SpdxTag"),
    (
        "BSD-4-Clause",
        "BsdPreamble BsdSource BsdBinary BsdAdvertising BsdEndorsement AsIs?",
    ),
    ("BSD-3-Clause", "BsdPreamble BsdSource BsdBinary BsdEndorsement AsIs?"),
    ("BSD-2-Clause", "BsdPreamble BsdSource BsdBinary AsIs?"),
    ("BSD-{clauses}-Clause", "BsdNotice"),
    ("MIT", "MitNotice? MitPermission MitCondition AsIs?"),
    ("MIT-0", "MitPermission AsIs"),
    ("MIT", "MitNotice"),
    ("ISC", "IscNotice? IscPermission IscCondition AsIs?"),
    ("0BSD", "IscPermission AsIs"),
    ("ISC", "IscNotice"),
    (
        "Apache-{version}",
        "ApacheNotice ApacheCompliance? ApacheCopy? ApacheAsIs? ApacheTerms?",
    ),
    ("{family}-{version}-{later}", "GnuNotice GnuNoWarranty? GnuDetails? GnuCopy?"),
    ("MPL-{version}", "MplNotice MplCopy?"),
    ("CC-{terms}-{version}", "CcNotice"),
    ("CC0-1.0", "PublicDomain? Cc0Notice"),
    ("Unlicense", "Unlicense"),
    ("LicenseRef-Public-Domain", "PublicDomain"),
    ("LicenseRef-All-Rights-Reserved", "AllRightsReserved"),
)
HEADER_SENTENCES = ("Copyright", "AllRightsReserved")

# Category -> regex for its license names, ordered from least to most restrictive.
CATEGORY_PATTERNS = {
    "public_domain": "CC0|Unlicense|LicenseRef-Public-Domain",
    "permissive": r"MIT|0?BSD|ISC|Apache|Zlib|CC-BY(-\d|$)",
    "copyleft": "[AL]?GPL|MPL|EPL|CC-BY-SA",
    "unknown": "(?!)",
    "restricted": "CC-BY-N[CD]",
    "proprietary": "LicenseRef-All-Rights-Reserved",
}

# Prefilter: every known sentence contains one of these keywords before normalization, so sentences
# without any are skipped. Short acronyms match only after the trailing words of
# ``_LICENSED_UNDER_PATTERN``, because "mit" is a common German word.
LEGAL_KEYWORDS_PATTERN = (
    r"(?i:licen[cs]|copyright|rights|permission|distribut|software|domain|applicable|commons"
    r"|gpl|apache|clause"
    r"|(?:under|governed[\W_]+by|terms[\W_]+of)[\W_]+(?:(?:the|an?)[\W_]+)?(?:mit|mpl|cc))"
)
