"""Licence detection rules: patterns for known sentences, and the sentence sequences that identify each licence.

Sentence patterns are Java regular expressions matched against normalised sentences: lowercase, American
spelling, single spaces, and no punctuation except the dots in version numbers.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """Maps a sequence of sentence identifiers to a licence. ``a?`` is optional, and ``a|b`` matches either."""

    license: str
    terms: str
    sentences: str


# Licence categories, ordered from most to least restrictive.
LICENSE_CATEGORIES = (
    "proprietary",
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)

# A sentence without any of these stems is treated as unrelated to licensing. Every known sentence contains one.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "endorse",
    "advertising",
    "domain",
    "commons",
    "cc0",
    "cc[ -]by",
    "vorbehalten",
    "réservés",
    "reservados",
)

# (pattern, replacement) pairs that rewrite equivalent wordings to the canonical form used by the sentence patterns.
NORMALISATION_RULES = (
    (r"\blicenc(?=e|ing)", "licens"),
    (r"\b(?:version |ver |v ?)(?=\d)", ""),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r"\b(?:gnu )?affero (?:general public license|gpl)|\bgnu agpl", "agpl"),
    (
        r"\b(?:gnu )?(?:lesser|library) (?:general public license|gpl)|\bgnu lgpl",
        "lgpl",
    ),
    (r"\b(?:gnu )?general public license|\bgnu gpl", "gpl"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:s|atives|ative works)\b", "nd"),
    # Strip boilerplate phrases that look like restrictions but impose none.
    (r" you may not use this \w+ except in compliance with the license", ""),
    (r" ?\b(?:except (?:where|as)|unless) (?:otherwise \w+ed|\w+ed otherwise)\b", ""),
    (r"(?<=\d) only$|(?<=\d) only(?= (?:and|or|with|as published) )", ""),
    (r"^(spdx .*?) with (?:[\w.]+ ){1,3}(?:exception|note)(?: [\d.]+)?", "$1"),
)

# Words that negate, restrict or defer an apparent licence grant.
_QUALIFIERS = r"""
    not no never none nothing neither nor cannot \w+n\st only solely except excluding unless if until once but however
    would could might should will formerly previously originally (?<!by\s)nc commercial(?:ly)? commons\sclause
    additional (?:restrict|prohibit|forbid|revok|withdr)\w*
""".split()

# Text allowed after the licence name in a grant: the rest of its title and a reference to the full text.
_TITLE_WORDS = r"license|the|version|international|universal|unported|generic|public|mit|cc|by|nc|sa|nd|[al]?gpl"
_REFERENCE_PHRASES = r"see|as published|(?:which|that) (?:can be found|is included|accompanies)|found in|available at|a copy"
_REFERENCE_PHRASES += r"|for (?:more )?(?:details|information)|https?|www|copyright"
_NAME_SUFFIX = rf"(?: (?:{_TITLE_WORDS}|[\d.]+))*(?: (?:{_REFERENCE_PHRASES})\b.*)?$"

# Text required before the licence name, unless the name starts the sentence.
_NAME_PREFIX = r"(?:under|license|license identifier|subject to|governed by) (?:the terms (?:and conditions )?of )?"

# Licence families. A sentence that combines two is left for manual review rather than classified as the first.
_LICENSE_FAMILY = r"mit(?= license| and | or |$)|apache|bsd|[al]?gpl|mpl|mozilla|epl|eclipse|cc by|cc0"

# Licences that a single sentence can grant by name, as (identifier, category, name pattern).
_NAMED_LICENSES = [
    ("MIT", "permissive", r"(?:mit|expat)(?: style)?(?: license|$)"),
    ("Apache-2.0", "permissive", r"apache (?:software )?(?:license )?2(?:\.0)?"),
    ("Apache-1.1", "permissive", r"apache (?:software )?(?:license )?1\.1"),
    (
        "BSD-3-Clause",
        "permissive",
        r"(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("ISC", "permissive", r"isc(?: license|$)"),
    ("Zlib", "permissive", r"zlib(?: license|$)"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl) 1\.0"),
    ("MPL-2.0", "weak_copyleft", r"(?:mozilla public license|mpl) 2(?:\.0)?"),
    ("MPL-1.1", "weak_copyleft", r"(?:mozilla public license|mpl) 1\.1"),
    ("EPL-2.0", "weak_copyleft", r"(?:eclipse public license|epl) 2(?:\.0)?"),
    ("EPL-1.0", "weak_copyleft", r"(?:eclipse public license|epl) 1(?:\.0)?"),
    ("GFDL", "copyleft", r"(?:gnu free documentation license|gfdl)"),
    (
        "CC0-1.0",
        "public_domain",
        r"(?:(?:creative commons )?cc0|creative commons zero)",
    ),
    ("Unlicense", "public_domain", r"unlicense"),
]

# GNU licences as (family, category, versions), followed by the Creative Commons licences, longest names first.
_GNU_LICENSES = [
    ("AGPL", "copyleft", ("3.0",)),
    ("LGPL", "weak_copyleft", ("3.0", "2.1", "2.0")),
    ("GPL", "copyleft", ("3.0", "2.0", "1.0")),
]
_CC_LICENSES = [
    ("CC-BY-NC-SA", "noncommercial"),
    ("CC-BY-NC-ND", "noncommercial"),
    ("CC-BY-NC", "noncommercial"),
    ("CC-BY-ND", "no_derivatives"),
    ("CC-BY-SA", "copyleft"),
    ("CC-BY", "permissive"),
]
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?:\.0)?(?!\.)" if minor == "0" else rf"{major}\.{minor}"


def _expand_named_licenses() -> list[tuple[str, str, str]]:
    """Return :data:`_NAMED_LICENSES` plus every GNU and CC variant, with each name before any name it contains."""
    licenses = list(_NAMED_LICENSES)
    for family, category, versions in _GNU_LICENSES:
        name = family.lower()
        for version in versions:
            versioned = rf"{name} (?:license |as published by the free software foundation |either )*{_version_pattern(version)}"
            or_later = (
                r"(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)"
            )
            licenses += [
                (f"{family}-{version}-or-later", category, versioned + or_later)
            ]
            licenses += [
                (
                    f"{family}-{version}",
                    category,
                    rf"(?:{versioned}|{_version_pattern(version)} of the {name})",
                )
            ]
        licenses += [(family, category, name)]
    for family, category in _CC_LICENSES:
        name = "(?:creative commons )?" + family.lower().replace("-", " ")
        licenses += [
            (f"{family}-{v}", category, rf"{name} (?:license )?{_version_pattern(v)}")
            for v in _CC_VERSIONS
        ]
        licenses += [(family, category, name)]
    return licenses


# (identifier, pattern) for each known sentence. The first matching pattern determines the identifier.
SENTENCE_PATTERNS = [
    (
        "mit_grant",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit_notice",
        r"the above copyright notice and this permission notice .{0,40}shall be included",
    ),
    ("mit_warranty", r"the software is provided as is without warranty of any kind"),
    (
        "isc_grant",
        r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    ),
    (
        "isc_warranty",
        r"the software is provided as is and .{1,60} disclaims? all warranties",
    ),
    (
        "bsd_grant",
        r"redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd_source",
        r"redistributions of source code must retain the (?:above )?copyright notice",
    ),
    (
        "bsd_binary",
        r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    ),
    (
        "bsd_advertising",
        r"all advertising materials mentioning features or use of this software must display",
    ),
    (
        "bsd_endorsement",
        r"be used to endorse or promote products derived from this software",
    ),
    (
        "bsd_warranty",
        r"this software is provided .{0,120}as is and any express(?:ed)? or implied warranties",
    ),
    (
        "zlib_warranty",
        r"this software is provided as is without any express or implied warranty",
    ),
    (
        "zlib_grant",
        r"permission is granted to anyone to use this software for any purpose including commercial",
    ),
    ("no_liability", r"in no event (?:shall|will) .{1,120} be (?:held )?liable"),
    (
        "unlicense_grant",
        r"this is free and unencumbered software released into the public domain",
    ),
    ("apache_copy", r"you may obtain a copy of the license at"),
    (
        "apache_warranty",
        r"distributed under the license is distributed on an as is basis",
    ),
    ("apache_see", r"see the license for the specific language governing"),
    (
        "gnu_warranty",
        r"is distributed in the hope that it will be useful but without any warranty",
    ),
    ("gnu_see", r"see the [al]?gpl for more details"),
    ("gnu_copy", r"you should have received a copy of the [al]?gpl"),
    (
        "several_licenses",
        rf"({_LICENSE_FAMILY})\b.{{0,40}}? (?:and|or) .{{0,60}}?\b(?!\1\b)(?:{_LICENSE_FAMILY})",
    ),
    (
        "qualified",
        rf"^(?=.*(?:licens|under|public domain|cc by|cc0)).*\b(?:{'|'.join(_QUALIFIERS)})",
    ),
    *(
        (f"under_{name}", rf"(?:^|{_NAME_PREFIX})(?:the |an? )?{pattern}{_NAME_SUFFIX}")
        for name, _, pattern in _expand_named_licenses()
    ),
    (
        "dedication",
        r"(?:released|dedicated|placed|(?:work|file|code|text) is) (?:in|into|to) the public domain",
    ),
    (
        "rights_reserved",
        r"all rights reserved|alle rechte vorbehalten|tous droits réservés|derechos reservados",
    ),
    ("copyright", r"copyright (?:c |copyright )?\d{4}"),
]

# Rules are applied in order, and each consumes the sentences it matches. This keeps BSD-4-Clause from also matching
# as BSD-2-Clause, and "all rights reserved" directly before a grant from classifying the text as proprietary.
# ``prose`` marks other text that follows a rights reservation. Only full licence texts can match across it.
_RIGHTS_RESERVED = "rights_reserved? prose?"
_BSD_CLAUSES = f"{_RIGHTS_RESERVED} bsd_grant bsd_source bsd_binary"
LICENSE_RULES = [
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_CLAUSES} bsd_advertising bsd_endorsement bsd_warranty? no_liability?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_CLAUSES} bsd_endorsement bsd_warranty? no_liability?",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", f"{_BSD_CLAUSES} bsd_warranty? no_liability?"
    ),
    LicenseRule(
        "MIT",
        "permissive",
        f"{_RIGHTS_RESERVED} mit_grant mit_notice mit_warranty? no_liability?",
    ),
    LicenseRule(
        "MIT-0",
        "permissive",
        f"{_RIGHTS_RESERVED} mit_grant mit_warranty no_liability?",
    ),
    LicenseRule(
        "ISC", "permissive", f"{_RIGHTS_RESERVED} isc_grant isc_warranty? no_liability?"
    ),
    LicenseRule(
        "Zlib",
        "permissive",
        f"{_RIGHTS_RESERVED} zlib_warranty no_liability? zlib_grant",
    ),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant"),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        f"{_RIGHTS_RESERVED} under_Apache-2.0 apache_copy apache_warranty? apache_see?",
    ),
    *(
        LicenseRule(
            name,
            category,
            f"{_RIGHTS_RESERVED} under_{name} gnu_warranty gnu_see? gnu_copy?",
        )
        for name, category, _ in _expand_named_licenses()
        if "GPL" in name
    ),
    *(
        LicenseRule(name, category, f"rights_reserved? under_{name}")
        for name, category, _ in _expand_named_licenses()
    ),
    LicenseRule("Public-Domain", "public_domain", "dedication"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
]
