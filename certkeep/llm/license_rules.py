"""Clause patterns, license names and matching rules for license detection.

Sentences are normalized before matching: text is lowercased, "licence" becomes "license", and
words, colons and copyright signs are delimited by single spaces. All other characters are dropped.
"""

from collections.abc import Iterator
from typing import NamedTuple

# Ordered from most to least restrictive. A document takes the category of its strictest license.
CATEGORIES = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)
# Fallback categories for documents that grant no license.
PROPRIETARY = "proprietary"
UNKNOWN = "unknown"


class LicenseRule(NamedTuple):
    """A sequence of consecutive legal sentence IDs that identifies a license.

    ``NAME?`` marks an optional sentence, and ``...NAME`` allows other sentences before it.
    """

    license: str
    category: str
    sentences: str


class LicenseName(NamedTuple):
    """A regex for a license's name. Sentences that grant the license use ``license`` as their ID."""

    license: str
    category: str
    pattern: str


# A sentence is treated as legal text only if one of its words starts with one of these patterns.
LEGAL_KEYWORDS = (
    "licen[cs] copyright © rights permission redistribut warrant public.domain liable endorse"
    " advertising as.is[^a-z\\s] creative.commons cc.by cc0 gpl agpl lgpl apache bsd mpl epl"
    " mit(?<=under.mit) mit(?<=under.the.mit) isc\\b"
).split()

# Sentences from the published license texts. "..." is a wildcard for variable or omitted wording.
CLAUSES = {
    "GPL_1_TITLE": "GNU General Public License Version 1, February 1989",
    "GPL_2_TITLE": "GNU General Public License Version 2, June 1991",
    "GPL_3_TITLE": "GNU General Public License Version 3, 29 June 2007",
    "AGPL_3_TITLE": "GNU Affero General Public License Version 3, 19 November 2007",
    "LGPL_2_TITLE": "GNU Library General Public License Version 2, June 1991",
    "LGPL_2_1_TITLE": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL_3_TITLE": "GNU Lesser General Public License Version 3, 29 June 2007",
    "GFDL_1_2_TITLE": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL_1_3_TITLE": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GNU_VERBATIM": "Everyone is permitted to copy and distribute verbatim copies of this license"
    " document, but changing it is not allowed.",
    "GNU_NO_WARRANTY": "There is no warranty for the ... to the extent permitted by applicable law",
    "GNU_EMPLOYER": "You should also get your employer (if you work as a programmer) or ... to sign"
    ' a "copyright disclaimer" for the ..., if necessary.',
    "GNU_HOPE": "This ... is distributed in the hope that it will be useful, but without any"
    " warranty ...",
    "LGPL_3_BASIS": "This version of the GNU Lesser General Public License incorporates the terms"
    " and conditions of version 3 of the GNU General Public License, ...",
    "LGPL_3_PROXY": "If the Library as you received it specifies that a proxy can decide ...",
    "GFDL_PURPOSE": "The purpose of this License is to make a manual, textbook, or other ...",
    "GFDL_EXAMPLES": "If your document contains nontrivial examples of program code, ...",
    "APACHE_TITLE": "Apache License Version 2.0, January 2004 ...",
    "APACHE_TERMS": '"License" shall mean the terms and conditions for use, reproduction, and'
    " distribution as defined by Sections 1 through 9 of this document.",
    "APACHE_FEE": "While redistributing the Work or Derivative Works thereof, You may choose to"
    " offer, and charge a fee for, ...",
    "APACHE_SEE": "See the License for the specific language governing permissions and limitations"
    " under the License.",
    "MPL_DOCUMENT": '"License" means this document.',
    "MPL_1_CHOICE": "If you do not delete the provisions above, a recipient may use your version of"
    " this file under either the MPL or ...",
    "MPL_2_INCOMPATIBLE": 'This Source Code Form is "Incompatible With Secondary Licenses", ...',
    "ARTISTIC_INTENT": "The intent of this document is to state the conditions under which a"
    " Package may be copied, ...",
    "ARTISTIC_PACKAGE": '"Package" refers to the collection of files distributed by the Copyright'
    " Holder, ...",
    "CC_NO_LAW_FIRM": "Creative Commons Corporation ... is not a law firm and does not provide ...",
    "CC0_NO_PARTY": "Affirmer understands and acknowledges that Creative Commons is not a party to"
    " this document ...",
    "MIT_GRANT": "Permission is hereby granted, free of charge, to any person obtaining a copy ...",
    "KEEP_NOTICE": "The above copyright notice and this permission notice ... shall be included in"
    " all copies ...",
    "ISC_GRANT": "Permission to use, copy, modify, and ... distribute this software for any purpose"
    " with or without fee is hereby granted ...",
    "BSD_GRANT": "Redistribution and use in source and binary forms ... are permitted ...",
    "BSD_SOURCE": "Redistributions of source code must retain ...",
    "BSD_BINARY": "Redistributions in binary form must reproduce ...",
    "BSD_ADVERT": "All advertising materials mentioning features or use of this software must ...",
    "BSD_ENDORSE": "... be used to endorse or promote products derived from this ...",
    "UNENCUMBERED": "This is free and unencumbered software released into the public domain.",
    "UNENCUMBERED_GIFT": "In jurisdictions that recognize copyright laws, the author or authors of"
    " this software dedicate any and all copyright interest in the software to the public domain.",
    "NO_WARRANTY": '... is provided ... "as is" ...',
    "RIGHTS_RESERVED": "All rights reserved.",
}

# Grant phrases that precede a license name, and the words that negate such a grant.
GRANT = (
    r"(?:(?:licensed|released|distributed|published|available|provided|offered|shared"
    r"|redistribute it|modify it)(?: \w+){0,4}? under|(?<=^ )under|covered by|governed by"
    r"|subject to|license (?:identifier )?:|(?:is|are|placed) in(?= the public domain)"
    r"|(?:released into|dedicated to)(?= the public domain))"
)
NEGATION_PATTERN = (
    r"(?:not|never|no longer|nothing|none|neither|nor|cannot|\w+n t|if|whether|unless)"
)

_VERSION_PREFIX_PATTERN = r"(?: ?v? ?|(?: \w+){0,12}? version )"
_OR_LATER_PATTERN = r"(?: \w+){0,8}? (?:or later|any later version)"
_CC_PATTERN = "(?:cc by|creative commons (?:by|attribution))"
_CC_TERMS = {
    "NC": " (?:nc|non ?commercial)",
    "ND": r" (?:nd|no ?deriv\w*)",
    "SA": " (?:sa|share ?alike)",
}


def _version_pattern(version: str) -> str:
    return version.replace(".0", "(?: 0)?+").replace(".", " ") + r"(?! \d )"


def _gnu_license_names(
    family: str, category: str, name_pattern: str, versions: str
) -> Iterator[LicenseName]:
    for version in versions.split():
        versioned_pattern = (
            f"(?:{name_pattern}){_VERSION_PREFIX_PATTERN}{_version_pattern(version)}"
        )
        yield LicenseName(
            f"{family}-{version}-or-later",
            category,
            versioned_pattern + _OR_LATER_PATTERN,
        )
        yield LicenseName(
            f"{family}-{version}",
            category,
            f"{versioned_pattern}(?!{_OR_LATER_PATTERN})",
        )
    yield LicenseName(
        family, category, rf"(?:{name_pattern})(?!{_VERSION_PREFIX_PATTERN}\d)"
    )


def _cc_license_names(category: str, *terms: str) -> Iterator[LicenseName]:
    family = "-".join(["CC-BY", *terms])
    any_term_pattern = "|".join(_CC_TERMS.values())
    name_pattern = (
        _CC_PATTERN
        + "".join(_CC_TERMS[term] for term in terms)
        + f"(?!(?:{any_term_pattern}) )"
    )
    yield LicenseName(f"{family}-4.0", category, f"{name_pattern} 4 0")
    yield LicenseName(family, category, rf"{name_pattern}(?! 4 0)(?: \d \d)?")


# Common license names and abbreviations.
LICENSE_NAMES = (
    *_gnu_license_names("GPL", "copyleft", "general public license|gpl", "1.0 2.0 3.0"),
    *_gnu_license_names(
        "AGPL", "copyleft", "affero general public license|agpl", "3.0"
    ),
    *_gnu_license_names(
        "LGPL",
        "weak_copyleft",
        "(?:lesser|library) general public license|lgpl",
        "2.0 2.1 3.0",
    ),
    *_gnu_license_names("GFDL", "copyleft", "free documentation license", "1.2 1.3"),
    LicenseName(
        "MPL-1.1",
        "weak_copyleft",
        "(?:mozilla public license|mpl) (?:version |v ?)?1 1",
    ),
    LicenseName(
        "MPL-2.0",
        "weak_copyleft",
        "(?:mozilla public license|mpl) (?:version |v ?)?2(?: 0)?",
    ),
    LicenseName(
        "EPL",
        "weak_copyleft",
        r"(?:eclipse public license|epl)(?: (?:version |v ?)?\d 0)?",
    ),
    LicenseName(
        "Apache-2.0",
        "permissive",
        "apache (?:software )?(?:license )?(?:version |v ?)?2(?: 0)?",
    ),
    LicenseName("MIT", "permissive", "mit"),
    LicenseName("ISC", "permissive", "isc"),
    LicenseName("BSD-3-Clause", "permissive", "bsd 3 clause|3 clause bsd|new bsd"),
    LicenseName(
        "BSD-2-Clause", "permissive", "bsd 2 clause|2 clause bsd|simplified bsd"
    ),
    *_cc_license_names("non_commercial", "NC", "SA"),
    *_cc_license_names("non_commercial", "NC", "ND"),
    *_cc_license_names("non_commercial", "NC"),
    *_cc_license_names("no_derivatives", "ND"),
    *_cc_license_names("copyleft", "SA"),
    *_cc_license_names("permissive"),
    LicenseName("CC0-1.0", "public_domain", "(?:cc0|creative commons zero)(?: 1 0)?"),
    LicenseName("Public-Domain", "public_domain", "public domain"),
)

_GNU_BODY = "...GNU_VERBATIM ...GNU_NO_WARRANTY? ...GNU_EMPLOYER?"
_GFDL_BODY = "...GNU_VERBATIM ...GFDL_PURPOSE ...GFDL_EXAMPLES?"

# Order matters: each rule consumes its matched sentences and everything between them. Full license
# texts come first so that other licenses they mention and their sample notices don't count as grants.
LICENSE_RULES = (
    LicenseRule("GPL-1.0", "copyleft", f"GPL_1_TITLE {_GNU_BODY}"),
    LicenseRule("GPL-2.0", "copyleft", f"GPL_2_TITLE {_GNU_BODY}"),
    LicenseRule("GPL-3.0", "copyleft", f"GPL_3_TITLE {_GNU_BODY}"),
    LicenseRule("AGPL-3.0", "copyleft", f"AGPL_3_TITLE {_GNU_BODY}"),
    LicenseRule("LGPL-2.0", "weak_copyleft", f"LGPL_2_TITLE {_GNU_BODY}"),
    LicenseRule("LGPL-2.1", "weak_copyleft", f"LGPL_2_1_TITLE {_GNU_BODY}"),
    LicenseRule(
        "LGPL-3.0", "weak_copyleft", "LGPL_3_TITLE ...LGPL_3_BASIS ...LGPL_3_PROXY?"
    ),
    LicenseRule("GFDL-1.2", "copyleft", f"GFDL_1_2_TITLE {_GFDL_BODY}"),
    LicenseRule("GFDL-1.3", "copyleft", f"GFDL_1_3_TITLE {_GFDL_BODY}"),
    LicenseRule(
        "MPL-2.0", "weak_copyleft", "MPL-2.0 ...MPL_DOCUMENT ...MPL_2_INCOMPATIBLE?"
    ),
    LicenseRule("MPL-1.1", "weak_copyleft", "MPL-1.1 ...MPL_DOCUMENT ...MPL_1_CHOICE?"),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        "APACHE_TITLE ...APACHE_TERMS ...APACHE_FEE? ...APACHE_SEE?",
    ),
    LicenseRule(
        "Artistic-1.0",
        "weak_copyleft",
        "ARTISTIC_INTENT ARTISTIC_PACKAGE ...NO_WARRANTY?",
    ),
    LicenseRule("CC0-1.0", "public_domain", "CC0-1.0 CC_NO_LAW_FIRM ...CC0_NO_PARTY?"),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERT BSD_ENDORSE",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSE"
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY NO_WARRANTY"
    ),
    LicenseRule("MIT", "permissive", "MIT_GRANT KEEP_NOTICE NO_WARRANTY"),
    LicenseRule("ISC", "permissive", "ISC_GRANT NO_WARRANTY"),
    LicenseRule("Unlicense", "public_domain", "UNENCUMBERED UNENCUMBERED_GIFT"),
    *(
        LicenseRule(name, category, f"{name} GNU_HOPE")
        for name, category, _ in LICENSE_NAMES
        if "GPL" in name
    ),
    *(LicenseRule(name, category, name) for name, category, _ in LICENSE_NAMES),
    LicenseRule("All-Rights-Reserved", PROPRIETARY, "RIGHTS_RESERVED"),
)
