"""Sentence patterns, matching rules and license categories used by the license scanner.

Sentence patterns match normalised text: lowercased, with the spelling 'license', punctuation replaced
by single spaces, and version numbers without a prefix or trailing '.0'. Licenses use SPDX identifiers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "weak-copyleft", "copyleft", "restricted")

# Every known sentence contains at least one of these stems. Sentences with none are not treated as license text.
LEGAL_KEYWORDS = (
    *(
        "licen",
        "copyright",
        "©",
        "rights reserved",
        "permission",
        "warrant",
        "redistribut",
        "public domain",
    ),
    *("liable", "acknowledg", "creative commons", "gpl", "cc by", "cc-by", "cc0"),
    *(
        "released under",
        "distributed under",
        "published under",
        "available under",
        "provided under",
    ),
)


class LicenseRule(NamedTuple):
    """A rule that matches a license when its sentences appear consecutively and in order."""

    license: str
    sentences: tuple[str, ...]


def _build_gnu_pattern(short_name: str, long_name: str, version: str) -> str:
    publisher = "(as published by the free software foundation )?(either )?"
    return f"(gnu )?({short_name}|{long_name} public license( {short_name})?) {publisher}{version}"


# Patterns for Creative Commons conditions, and the category of each combination of conditions.
_CC_CONDITION_PATTERNS = {
    "NC": "(nc|non ?commercial)",
    "ND": "(nd|no ?deriv(ative)?s)",
    "SA": "(sa|share ?alike)",
}
_CC_CATEGORIES = {
    ("NC", "ND"): "restricted",
    ("NC", "SA"): "restricted",
    ("NC",): "restricted",
    ("ND",): "restricted",
    ("SA",): "copyleft",
    (): "permissive",
}


def _build_cc_license(conditions: tuple[str, ...], version: str) -> tuple[str, str]:
    """Return the name and pattern of a Creative Commons license. `version` may be empty."""
    parts = [
        "(cc by|creative commons attribution)",
        *map(_CC_CONDITION_PATTERNS.get, conditions),
        version.removesuffix(".0"),
    ]
    return "-".join(filter(None, ["CC-BY", *conditions, version])), " ".join(
        filter(None, parts)
    )


# Maps each license to its category and a pattern for its name in notices. The first matching entry takes precedence.
LICENSES = {
    "MIT": ("permissive", "mit|expat"),
    "ISC": ("permissive", "isc"),
    "Apache-2.0": ("permissive", "apache (software )?(license )?2"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|(2 clause|simplified) bsd"),
    "BSD-3-Clause": ("permissive", "bsd 3 clause|(3 clause|new|modified|revised) bsd"),
    "BSD-4-Clause": ("permissive", "bsd 4 clause|(4 clause|original) bsd"),
    "BSL-1.0": ("permissive", "boost software license|bsl 1"),
    "Zlib": ("permissive", "zlib"),
    "MPL-2.0": ("weak-copyleft", "(mozilla public license|mpl) 2"),
    "EPL-2.0": ("weak-copyleft", "(eclipse public license|epl) 2"),
    "LGPL-2.1": ("weak-copyleft", _build_gnu_pattern("lgpl", "lesser general", "2.1")),
    "LGPL-3.0": ("weak-copyleft", _build_gnu_pattern("lgpl", "lesser general", "3")),
    "AGPL-3.0": ("copyleft", _build_gnu_pattern("agpl", "affero general", "3")),
    "GPL-2.0": ("copyleft", _build_gnu_pattern("gpl", "general", "2")),
    "GPL-3.0": ("copyleft", _build_gnu_pattern("gpl", "general", "3")),
    "GPL": ("copyleft", "(gnu )?(gpl|general public license)"),
    "GFDL": ("copyleft", "gfdl|gnu free documentation license"),
    "CC0-1.0": ("public-domain", "cc0|creative commons (cc0|zero)"),
    "Unlicense": ("public-domain", "unlicense"),
    **{
        name: (category, pattern)
        for conditions, category in _CC_CATEGORIES.items()
        for name, pattern in (
            _build_cc_license(conditions, version)
            for version in ("4.0", "3.0", "2.5", "2.0", "")
        )
    },
}

# Matches the grant phrase that precedes a license name, such as "released under the".
GRANT_PATTERN = (
    "(?<!not )(?<!never )(?<!longer )"
    "((licensed|released|distributed|published|available|provided|modify it|to you) under|subject to"
    "|spdx license identifier|^ ?license)( the terms( and conditions)? of)?( the| an?)?"
)

# Patterns for sentences in license texts and standard headers. The first matching entry takes precedence.
SENTENCE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": "permission to use copy modify and( or)? distribute this software for any purpose with or without fee",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-no-endorsement": "to endorse or promote products derived from this software without specific prior written",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(released into|dedicated to|placed in(to)?|is in) the public domain",
    "where-to-read": "you (should have received|may obtain) a copy of the|see the .{0,40}license for",
    "no-warranty": "without (any )?(express or implied )?warrant(y|ies)|warranties .{0,200}disclaimed|disclaims all",
    "no-liability": "in no event (shall|will) .{0,100}be (held )?liable",
    "rights-reserved": "all rights reserved",
    "copyright": r"copyright( c)? \d{4}",
}

# Rules apply in order and consume the sentences they match, so the longer of two related rules comes first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        (
            "bsd-grant",
            "bsd-source",
            "bsd-binary",
            "bsd-advertising",
            "bsd-no-endorsement",
        ),
    ),
    LicenseRule(
        "BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement")
    ),
    LicenseRule(
        "BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "no-warranty")
    ),
    LicenseRule("MIT", ("mit-grant", "mit-notice")),
    LicenseRule("ISC", ("isc-grant", "no-warranty")),
    LicenseRule("Zlib", ("no-warranty", "no-liability", "zlib-grant")),
    LicenseRule("Unlicense", ("unlicense-grant",)),
    *(LicenseRule(name, (f"under-{name}",)) for name in LICENSES),
)
