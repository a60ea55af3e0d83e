"""Sentence patterns for common licences, and the rules that map sentence sequences to a licence.

Patterns are Java regular expressions over normalised sentences: lower case, American spelling, single spaces, and no
punctuation except the dot in a version number, which directly follows the licence name.
"""

# Only sentences containing one of these keywords are classified.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights reserved",
    "rechte vorbehalten",
    "droits réservés",
    "derechos reservados",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "endorse",
    "advertising materials",
    "misrepresent",
    "public domain",
    "creative commons",
    "creativecommons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

# Patterns for clauses in licence texts and notices, keyed by identifier.
CLAUSE_PATTERNS = {
    "COPYRIGHT": (
        r"\bcopyright (?:c |copyright ){0,3}\d{4}\b|^copyright (?:c|copyright)\b"
        r"|^copyright .{0,60}\b(?:\d{4}|inc|ltd|llc|corporation|authors|contributors)\b"
    ),
    "ALL_RIGHTS": r"\b(?:all rights reserved|alle rechte vorbehalten|tous droits réservés|los derechos reservados)",
    "MIT_GRANT": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "MIT_CONDITION": r"\bcopyright notice and this permission notice .{0,40}shall be included in all copies\b",
    "BOOST_GRANT": r"\bpermission is hereby granted free of charge to any person or organization obtaining a copy\b",
    "ISC_GRANT": r"\bpermission to use copy modify and (?:or )?distribute this software for any purpose with or\b",
    "ISC_CONDITION": r"\bcopyright notice and this permission notice appear in all copies\b",
    "HPND_GRANT": r"\bpermission to use copy modify and distribute this software and its .{0,20}documentation\b",
    "BSD_GRANT": r"\bredistribution and use in source and binary forms .{0,40}are permitted\b",
    "BSD_SOURCE": r"\bredistributions? of source code must retain the (?:above )?copyright notice\b",
    "BSD_BINARY": r"\bredistributions? in binary form must reproduce the (?:above )?copyright notice\b",
    "BSD_ADVERTISING": r"\ball advertising materials mentioning features or use of this software\b",
    "BSD_ENDORSEMENT": r"\bbe used to endorse or promote products derived from this software\b",
    "ZLIB_GRANT": r"\bpermission is granted to anyone to use this software for any purpose including commercial\b",
    "ZLIB_ORIGIN": r"\bthe origin of this software must not be misrepresented\b",
    "ZLIB_ALTERED": r"\baltered source versions must be plainly marked as such\b",
    "PSF_GRANT": r"\bgrants licensee a non ?exclusive royalty free world wide license to reproduce analyze test\b",
    "GNU_OPENING": r"\beveryone is permitted to copy and distribute verbatim copies of this license document\b",
    "GNU_CLOSING": (
        r"\b(?:hereby disclaims all copyright interest in the|why not lgpl|choose that version for the library"
        r"|to permit their use in free software)\b"
    ),
    "UNLICENSE_GRANT": r"\bthis is free and unencumbered software released into the public domain\b",
    "DEDICATION": r"(?<!not )\b(?:dedicated to|released into|placed in|placed into|is in) the public domain\b",
    "WHERE_TO_FIND": r"\b(?:you (?:may|can) obtain (?:a copy|one)|you should have received a copy|for more details)\b",
    "NO_WARRANTY": r"\b(?:provided .{0,80}as is|on an as is basis|without any warranty)\b",
    "NO_LIABILITY": r"\bin no event (?:shall|will) .{0,160}liable\b",
}

_VERSION = r"(?: (\d(?:\.\d)?)\b)?"
_GNU_VERSION = (
    r"(?: a?l?gpl| license)?(?: as published by the free software foundation)?(?: either)?"
    + _VERSION
)
_CC_BY = (
    r"(?:cc by|creative commons (?:attribution|by)|creativecommons org licenses by)"
)
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv\w*)"
_SA = r" (?:sa|share ?alike)"
_CC_BY_VERSION = rf"\b(?!(?:{_NC}|{_ND}|{_SA})\b)(?: license)?{_VERSION}"

# Patterns for sentences that declare a licence by name. The capture group, if any, holds the version.
LICENCE_NAME_PATTERNS = {
    "MIT": r"(?:mit licens|under (?:the )?mit\b|(?:license|identifier|or) mit\b|expat license)",
    "ISC": r"isc\b",
    "Zlib": r"(?:zlib license|identifier zlib)\b",
    "BSL": rf"(?:boost software license|bsl\b){_VERSION}",
    "Unlicense": r"unlicense\b",
    "BSD-2-Clause": r"(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd)\b",
    "BSD-3-Clause": r"(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)\b",
    "BSD": r"(?<!clause |simplified |new |modified |revised )bsd\b(?! \d clause)",
    "Apache": r"apache(?: software)?(?: license| (?=\d))(?: ?(\d(?:\.\d)?)\b)?",
    "MPL": rf"(?:mozilla public license|mpl\b){_VERSION}",
    "EPL": rf"(?:eclipse public license|epl\b){_VERSION}",
    "EUPL": rf"(?:european union public license|eupl\b){_VERSION}",
    "Artistic": rf"artistic license{_VERSION}",
    "ODbL": rf"(?:open database license|odbl\b){_VERSION}",
    "GPL": rf"(?:(?<!lesser |library |affero )general public license|(?<!lesser |affero )gpl\b){_GNU_VERSION}",
    "LGPL": rf"(?:(?:lesser|library) (?:general public license|gpl)|lgpl\b){_GNU_VERSION}",
    "AGPL": rf"(?:affero (?:general public license|gpl)|agpl\b){_GNU_VERSION}",
    "GFDL": rf"(?:free documentation license|gfdl\b){_GNU_VERSION}",
    "CC0": rf"(?:cc0|creative commons zero|publicdomain zero)\b{_VERSION}",
    "CC-BY": _CC_BY + _CC_BY_VERSION,
    "CC-BY-SA": _CC_BY + _SA + _CC_BY_VERSION,
    "CC-BY-ND": _CC_BY + _ND + _CC_BY_VERSION,
    "CC-BY-NC": _CC_BY + _NC + _CC_BY_VERSION,
    "CC-BY-NC-SA": _CC_BY + _NC + _SA + _CC_BY_VERSION,
    "CC-BY-NC-ND": _CC_BY + _NC + _ND + _CC_BY_VERSION,
}
OR_LATER_PATTERN = r"\bor (?:at your option )?(?:any )?(?:later|newer)\b"

# A licence name only counts in a grant statement or in a short sentence without a verb, such as a title or badge.
GRANT_PATTERN = (
    r"\b(?:licensed|under|subject to|governed by|covered by|identifier)\b|^license "
    r"|^(?!.{0,80}\b(?:is|are|was|were|has|have|about|than|versus)\b).{0,80}$"
)

# Licence names are ignored in negations, compatibility notes, references to previous licences or to other works that
# may be combined with this one, and sentences that only point to the licence text.
NEGATED_GRANT_PATTERN = (
    r"\b(?:not|never|no longer|isn t) (?:be |been )?(?:licensed|released|distributed|available|covered) (?:under|by)\b"
    r"|\bgpl (?:\w+ )?(?:in)?compatible\b|compatible with (?:the )?(?:gnu|gpl)\b"
    r"|^(?!.*\bnow\b).*\b(?:previously|formerly) (?:licensed|released|distributed) under\b"
    r"|\b(?:if you|you may) (?:combine|link)\b.{0,80} with (?:a work|software|code) (?:that is )?licensed under\b"
    r"|^see |^you should have received "
)

# Optional trailing clauses of any licence. The quantifier is possessive, or Java would use stack for each repetition.
_DISCLAIMER_CLAUSES = "(?: (?:NO_WARRANTY|NO_LIABILITY|WHERE_TO_FIND))*+"

# A copyright line still belongs to the licence text when one or two unknown sentences separate them.
_COPYRIGHT_HOLDER = "(?:COPYRIGHT ALL_RIGHTS (?:UNKNOWN ){1,2})?"
_BSD = f"{_COPYRIGHT_HOLDER}BSD_GRANT BSD_SOURCE BSD_BINARY"

# (identifier sequence pattern, licence) pairs. Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    # Identify a full GNU licence text by its title, ignoring the other licences and sample notices it mentions.
    (
        r"NAMED:(\S+)(?: COPYRIGHT| UNKNOWN){0,2} GNU_OPENING .{0,4000}?GNU_CLOSING",
        "$1",
    ),
    # The MPL 1.x notice template includes "all rights reserved" for the initial developer.
    (
        r"NAMED:(MPL-1\.\d)(?: (?:NAMED:MPL|UNKNOWN|COPYRIGHT|NO_WARRANTY|WHERE_TO_FIND)){1,8} ALL_RIGHTS",
        "$1",
    ),
    # An unknown sentence between the conditions and the disclaimer is an extra condition with arbitrary terms.
    (
        f"{_BSD}(?: BSD_ADVERTISING)?(?: BSD_ENDORSEMENT)?(?=(?: UNKNOWN){{1,4}} NO_WARRANTY)",
        "BSD-Variant",
    ),
    (f"{_BSD} BSD_ADVERTISING BSD_ENDORSEMENT{_DISCLAIMER_CLAUSES}", "BSD-4-Clause"),
    (f"{_BSD} BSD_ADVERTISING{_DISCLAIMER_CLAUSES}", "BSD-Variant"),
    (f"{_BSD} BSD_ENDORSEMENT{_DISCLAIMER_CLAUSES}", "BSD-3-Clause"),
    (f"{_BSD}(?! UNKNOWN){_DISCLAIMER_CLAUSES}", "BSD-2-Clause"),
    (f"{_COPYRIGHT_HOLDER}MIT_GRANT MIT_CONDITION{_DISCLAIMER_CLAUSES}", "MIT"),
    (f"MIT_GRANT NO_WARRANTY{_DISCLAIMER_CLAUSES}", "MIT-0"),
    (f"PSF_GRANT{_DISCLAIMER_CLAUSES}", "PSF-2.0"),
    (f"HPND_GRANT{_DISCLAIMER_CLAUSES}", "HPND"),
    (f"BOOST_GRANT{_DISCLAIMER_CLAUSES}", "BSL-1.0"),
    (f"ISC_GRANT ISC_CONDITION{_DISCLAIMER_CLAUSES}", "ISC"),
    (f"ISC_GRANT{_DISCLAIMER_CLAUSES}", "0BSD"),
    ("(?:NO_WARRANTY )?(?:NO_LIABILITY )?ZLIB_GRANT ZLIB_ORIGIN ZLIB_ALTERED", "Zlib"),
    (
        f"UNLICENSE_GRANT DEDICATION(?: UNKNOWN){{0,2}}{_DISCLAIMER_CLAUSES}",
        "Unlicense",
    ),
    (rf"NAMED:((?:[AL]?GPL|GFDL)-\S+) OR_LATER{_DISCLAIMER_CLAUSES}", "$1-or-later"),
    (rf"NAMED:(\S+)(?: OR_LATER)?{_DISCLAIMER_CLAUSES}", "$1"),
    ("DEDICATION", "Public-Domain"),
    # When it precedes a licence, "all rights reserved" is just part of the copyright line.
    (r"(?:COPYRIGHT (?:ALL_RIGHTS )?){1,20}<(\S+)>", "$1"),
    ("(?:COPYRIGHT )?ALL_RIGHTS", "All-Rights-Reserved"),
)

# Licence name patterns by category, ordered from most to least restrictive.
CATEGORIES = {
    "proprietary": "All-Rights-Reserved",
    "restricted": "CC-BY-N[CD]",
    "copyleft": "[AL]?GPL|GFDL|MPL|EPL|EUPL|ODbL|CC-BY-SA",
    "unrecognised": "BSD-Variant",
    "permissive": "MIT|ISC|Zlib|BSL|0?BSD|Apache|Artistic|PSF|HPND|CC-BY",
    "public_domain": "CC0|Unlicense|Public-Domain",
}
