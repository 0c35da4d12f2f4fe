"""License detection catalog: license names, their standard sentences, and the rules that match those sentences.

All patterns are Java regular expressions and are applied in the order listed. They run on normalized text: lowercase
words and numbers separated by single spaces, "license" spelled with an s, and versions formatted like ``3.0``.
"""

# A sentence is license-related if it contains one of these stems or names a license by one of these abbreviations.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "rights reserved",
    "public domain",
    "creative commons",
    "warrant",
    "be liable",
    "held liable",
    "permission",
    "redistribut",
    "source distribution",
    "released under",
    "distributed under",
    "published under",
    "available under",
    "advertising materials",
    "misrepresented",
    "creativecommons.org",
)
LEGAL_ABBREVIATIONS = ("gpl", "lgpl", "agpl", "cc by", "cc-by", "cc0")

_CC_BY = (
    r"(?:cc by|creative commons (?:attribution|by)|creativecommons org licenses by)"
)
_NON_COMMERCIAL = r"(?:nc|non ?commercial)"
_SHARE_ALIKE = r"(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv(?:s|atives|ative works))"

# The SPDX name of each license family and a pattern matching its aliases.
LICENSE_NAMES = (
    ("AGPL", r"(?:gnu )?(?:affero general public license|affero gpl|agpl)"),
    ("LGPL", r"(?:gnu )?(?:(?:lesser|library) general public license|lesser gpl|lgpl)"),
    ("GPL", r"(?:gnu )?(?:general public license|gpl)"),
    ("GFDL", r"gnu free documentation license|gfdl"),
    ("Apache", r"apache(?: software)?"),
    ("MPL", r"mozilla public license|mpl"),
    ("EPL", r"eclipse public license|epl"),
    ("CDDL", r"common development and distribution license|cddl"),
    ("EUPL", r"european union public license|eupl"),
    ("OFL", r"(?:sil )?open font license|(?:sil )?ofl"),
    ("ODbL", r"open database license|odbl"),
    ("SSPL", r"server side public license|sspl"),
    ("BUSL", r"business source license|busl"),
    ("PSF", r"(?:python software foundation|psf)(?= license| \d\.\d)"),
    ("Artistic", r"artistic(?= license \d\.\d| \d\.\d)"),
    ("WTFPL", r"wtfpl"),
    ("0BSD", r"0bsd|(?:zero|0) clause bsd|bsd (?:zero|0) clause"),
    ("BSL", r"boost software license|bsl"),
    ("BSD-4-Clause", r"bsd 4 clause|(?:4 clause|original) bsd"),
    ("BSD-3-Clause", r"bsd 3 clause|(?:3 clause|new|modified|revised) bsd"),
    ("BSD-2-Clause", r"bsd 2 clause|(?:2 clause|simplified) bsd"),
    ("BSD", r"bsd(?: style)?"),
    ("MIT", r"mit(?: style)?|expat"),
    ("ISC", r"isc"),
    ("Zlib", r"zlib"),
    ("Unlicense", r"unlicense"),
    (
        "CC0",
        r"(?:creative commons )?cc0|creative commons zero|cc zero|creativecommons org publicdomain zero",
    ),
    ("CC-BY-NC-SA", f"{_CC_BY} {_NON_COMMERCIAL} {_SHARE_ALIKE}"),
    ("CC-BY-NC-ND", f"{_CC_BY} {_NON_COMMERCIAL} {_NO_DERIVATIVES}"),
    ("CC-BY-NC", f"{_CC_BY} {_NON_COMMERCIAL}"),
    ("CC-BY-SA", f"{_CC_BY} {_SHARE_ALIKE}"),
    ("CC-BY-ND", f"{_CC_BY} {_NO_DERIVATIVES}"),
    ("CC-BY", _CC_BY),
)

# These names can also refer to universities, peoples and programs. They count as licenses only when followed by a
# version, or when they are in a list of names that comes directly before or after a word like "licensed".
_AMBIGUOUS_NAME = r"(?:mit|expat|apache|bsd|isc|zlib|mpl|epl|ofl|bsl)"
_LIST_WORDS = r"or|and|either|both|of|the|an?|new|modified|revised|simplified|original|clause|style|software|only|later"
_LICENSE_LIST = rf"(?: (?:{_AMBIGUOUS_NAME}|[al]?gpl|gnu|0bsd|cc0|unlicense|[\d.]+|{_LIST_WORDS})\b){{0,20}}"
_LICENSE_PREFIX = (
    r"\blicensed under(?: the terms(?: and conditions)? of)?|\blicense identifier|\bdual licensed|^license|"
    r"\blicense(?= or| and)|\d clause|\d\.\d of|\bcopy of|\b(?:released|distributed) under(?= \w+ ?$)"
)
_ANY_NAME = "|".join(pattern for _, pattern in LICENSE_NAMES)

# Remove ambiguous names that do not refer to a license, and rewrite "uses the ... license" as "is under the ...".
DISAMBIGUATION_RULES = (
    (
        rf"((?:{_LICENSE_PREFIX}){_LICENSE_LIST})|\b{_AMBIGUOUS_NAME}\b(?!{_LICENSE_LIST} licens| \d\.\d| \d clause)",
        "$1",
    ),
    (
        rf"\buses(?= (?:the|an?) (?:{_ANY_NAME})(?: \d\.\d)?(?: license|(?<=license))\b)",
        "is under",
    ),
)

# The scope of a negation extends to the end of its clause.
NEGATION = (
    r"(?:not(?! only)|no(?! warrant| guarantee| charge| cost| fee| event)|cannot|never|nothing|none|neither|nor|"
    r"forbidden|prohibited)"
)
_NEW_CLAUSE = r"(?:but|although|instead|except|(?<!or )otherwise|while|whereas|all rights|and (?:it )?(?:is|are))"

# After canonicalization, only license names contain uppercase letters. They include the version, as in ``GPL-3.0``.
_NAME = r"(?:either |both )?(?:of )?(?:the |an? )?(0?[A-Z][\w.-]*)"
_UNDER_LICENSE = r"under (?:the terms (?:and conditions )?of )?" + _NAME
_GRANT_VERB = r"(?:licensed|released|distributed|published|available|provided|offered)"
_OTHER_WORKS = (
    r"(?:other|any) (?:software|works?|code|programs?) (?:(?:that|which) (?:is|are) )?"
)
_LEGACY_PERMISSION = (
    r"permission to use copy modify (?:and distribute|distribute and sell) "
    r"this software and its (?:associated )?documentation for any purpose"
)
_NEGATION_PREFIX = rf"{NEGATION} (?:(?!{_NEW_CLAUSE}\b)[^ <]+ ){{0,20}}?"

# Prefixes that mark a license claim as past, future, hypothetical or a question.
_HYPOTHETICAL_PREFIX = (
    r"(?:formerly|previously|once|used to be|(?:will|would|could|should|might)(?: \w+)? be|"
    r"(?:if|wish) (?:\w+ ){1,3}(?:was|were|had been)|whether(?: \w+){1,4}?|"
    r"^(?:is|are|was|were|can|may) (?:it|this|that|these|the|your)(?: \w+){0,3}?) "
)

# Suffixes that reject or revoke a license claim. Usage restrictions do not count as either.
_NEGATION_SUFFIX = (
    r"(?= (?:(?:or|and) (?:later|(?:the )?0?[A-Z][\w.-]*) ){0,8}(?:"
    r"(?:cannot|(?:is|are|was|were|will|wo|ca|may|must|shall|should) (?:not|never|no longer)) "
    r"(?:be )?(?:accepted|acceptable|allowed|permitted|welcome|merged|submitted|possible|true|correct)|"
    r"(?:is|are) (?:strictly )?(?:forbidden|prohibited|banned|excluded)|"
    r"but (?:it )?(?:is )?(?:no longer|not any ?more)(?: is)?$|"
    r"(?:which|but (?:it|(?:this|that|the)(?: license| grant| offer)?)) (?:is|was|has been) (?:revoked|withdrawn)"
    r")\b)"
)
_WORK = (
    r"(?:photo(?:graph)?|image|picture|illustration|figure|map|icons?|video|music|text)"
)

# Phrases that declare a work's license terms. Each applies unless it is negated.
_CLAIMS = (
    (
        "DEDICATION",
        r"(?:released into|dedicated to|placed in(?:to)?|is in) the public domain",
    ),
    ("GRANT", f"{_GRANT_VERB} {_UNDER_LICENSE}"),
    ("GRANT", f"(?:subject to the terms of|governed by|covered by) {_NAME}"),
    ("GRANT", f"dual (?:licensed )?{_NAME}"),
    ("DESCRIPTION", rf"this (?:\w+ ){{1,2}}is {_UNDER_LICENSE}"),
    ("DESCRIPTION", f"(?:is|are) {_NAME} licensed"),
    (
        "CREDIT",
        rf"{_WORK} (?:by|from|credit) (?:(?!{NEGATION}\b)[^ <]+ ){{1,8}}?(CC[\w.-]*)",
    ),
)

# The ID and key phrase of each known sentence. A capture group in the pattern becomes the tag's argument.
KNOWN_SENTENCES = (
    *(
        ("DENIAL", f"(?:{_NEGATION_PREFIX}|{_HYPOTHETICAL_PREFIX}){claim}")
        for _, claim in _CLAIMS
    ),
    *(("DENIAL", claim + _NEGATION_SUFFIX) for _, claim in _CLAIMS),
    ("MENTION", f"{_OTHER_WORKS}{_GRANT_VERB} {_UNDER_LICENSE}"),
    ("SPDX_TAG", f"spdx license identifier {_NAME}"),
    ("GNU_GRANT", f"you can redistribute it and or modify it {_UNDER_LICENSE}"),
    (
        "GNU_VERSION",
        r"as published by the free software foundation (?:either )?(\d\.\d)",
    ),
    ("OR_LATER", r"or (?:at your option )?any later version|or later"),
    ("GNU_DISCLAIMER", r"in the hope that it will be useful but without any warranty"),
    ("GNU_DETAILS", rf"see {_NAME} for more details"),
    ("GNU_COPY", f"you should have received a copy of {_NAME}"),
    (
        "GNU_VERBATIM",
        r"everyone is permitted to copy and distribute verbatim copies of this license document",
    ),
    (
        "APACHE_COMPLIANCE",
        r"you may not use this file except in compliance with the license",
    ),
    ("APACHE_COPY", r"you may obtain a copy of the license at"),
    ("APACHE_DISCLAIMER", r"unless required by applicable law or agreed to in writing"),
    (
        "APACHE_DETAILS",
        r"see the license for the specific language governing permissions",
    ),
    ("APACHE_TERMS", r"terms and conditions for use reproduction and distribution"),
    ("MPL_COPY", r"if a copy of the MPL was not distributed with this file"),
    ("MPL_PORTIONS", r"portions created by .{0,80}?are copyright(?: c)?"),
    (
        "PSF_PARTIES",
        r"this license agreement is between the python software foundation",
    ),
    (
        "PSF_GRANT",
        r"hereby grants licensee a non ?exclusive royalty free world ?wide license to reproduce",
    ),
    ("QUOTED_NOTICE", r"notice of copyright i e .{0,400}?all rights reserved"),
    (
        "ARTISTIC_INTENT",
        r"the intent of this document is to state the conditions under which a package may be copied",
    ),
    (
        "OFL_GRANT",
        r"permission is hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "BOOST_GRANT",
        r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "MIT_GRANT",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MIT_NOTICE",
        r"the above copyright notice and this permission notice .{0,40}?shall be included in all copies",
    ),
    ("MIT_DISCLAIMER", r"is provided as is without warranty of any kind"),
    (
        "BSD_GRANT",
        r"redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "BSD_SOURCE",
        r"redistributions of source code must retain the (?:above )?copyright notice",
    ),
    (
        "BSD_BINARY",
        r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    ),
    (
        "BSD_ADVERTISING",
        r"all advertising materials mentioning features or use of this software",
    ),
    (
        "BSD_ENDORSEMENT",
        r"be used to endorse or promote products derived from this software",
    ),
    ("BSD_DISCLAIMER", r"as is and any express(?:ed)? or implied warranties"),
    (
        "ISC_GRANT",
        r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    ),
    (
        "ISC_NOTICE",
        r"the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "POSTGRESQL_GRANT",
        f"{_LEGACY_PERMISSION} without fee and without a written agreement",
    ),
    ("HPND_GRANT", _LEGACY_PERMISSION),
    ("HPND_NOTICE", r"provided that the above copyright notice appears? in all copies"),
    ("ISC_DISCLAIMER", r"disclaims? all warranties with regard to this software"),
    ("ZLIB_DISCLAIMER", r"is provided as is without any express or implied warranty"),
    (
        "ZLIB_GRANT",
        r"permission is granted to anyone to use this software for any purpose",
    ),
    ("ZLIB_ORIGIN", r"the origin of this software must not be misrepresented"),
    ("ZLIB_ALTERED", r"altered source versions must be plainly marked as such"),
    (
        "ZLIB_NOTICE",
        r"this notice may not be removed or altered from any source distribution",
    ),
    ("NO_LIABILITY", r"in no event (?:shall|will) .{0,100}?be (?:held )?liable"),
    (
        "UNLICENSE_GRANT",
        r"this is free and unencumbered software released into the public domain",
    ),
    *_CLAIMS,
    ("GRANT", f"(?<=> )but (?:only |rather )?{_UNDER_LICENSE}"),
    ("LINK", r"https? (?:www )?(CC[\w.-]*)"),
    ("ALTERNATIVE", f"(?<=> ){_NAME}(?= or | and | licenses|$)"),
    ("ALTERNATIVE", f"(?:or|and) (?:under )?{_NAME}"),
    (
        "TITLE",
        rf"^(?:license )?{_NAME}(?=(?: [A-Z][\w.-]*| \d*\s?\w+ \d{{4}}\b.*| copyright .*)?$)",
    ),
    ("RESERVATION", r"all rights reserved"),
    ("COPYRIGHT", r"copyright (?:c|copyright|\d{4})"),
)

_GNU = r"(?:AGPL|LGPL|GPL|GFDL)"
_STATEMENT = r"(?:SPDX_TAG|GNU_GRANT|GRANT|DESCRIPTION|CREDIT|LINK|TITLE)"
_HOLDERS = r"(?:<COPYRIGHT>|<RESERVATION>){0,40}"
_BSD_OPENING = f"(?:<TITLE:BSD[^>]*>)?{_HOLDERS}<BSD_GRANT><BSD_SOURCE><BSD_BINARY>"

# Map sequences of sentence tags to licenses. Each rule consumes the tags it matches and replaces them with
# [license], so longer and stricter rules come first.
LICENSE_RULES = (
    # A full GNU license text mentions related licenses and ends with a sample notice. Neither is a declaration.
    (
        "[$1]",
        rf"<TITLE:({_GNU}[^>]*)><COPYRIGHT><GNU_VERBATIM>(?:<(?!TITLE|GNU_COPY|(?!GNU)\w+_GRANT)[^>]+>)*+",
    ),
    ("[BSD-4-Clause]", f"{_BSD_OPENING}<BSD_ADVERTISING><BSD_ENDORSEMENT>"),
    ("[BSD-3-Clause]", f"{_BSD_OPENING}<BSD_ENDORSEMENT>"),
    ("[BSD-2-Clause]", f"{_BSD_OPENING}(?:<BSD_DISCLAIMER>|$)"),
    ("[MIT]", r"<MIT_GRANT><MIT_NOTICE>"),
    ("[MIT-0]", r"<MIT_GRANT><MIT_DISCLAIMER>"),
    ("[BSL-1.0]", r"<BOOST_GRANT>(?:<UNKNOWN>)?<MIT_DISCLAIMER>"),
    ("[ISC]", r"<ISC_GRANT><ISC_NOTICE>"),
    ("[0BSD]", r"<ISC_GRANT>(?:<ISC_DISCLAIMER>|$)"),
    ("[HPND]", r"<HPND_GRANT><HPND_NOTICE>"),
    ("[PostgreSQL]", r"<POSTGRESQL_GRANT>"),
    ("[PSF-2.0]", r"<PSF_PARTIES><PSF_GRANT>"),
    ("[Artistic-1.0]", r"<ARTISTIC_INTENT>"),
    ("[OFL]", r"<OFL_GRANT>"),
    ("[Zlib]", r"<ZLIB_GRANT><ZLIB_ORIGIN><ZLIB_ALTERED><ZLIB_NOTICE>"),
    ("[Unlicense]", r"<UNLICENSE_GRANT>"),
    ("[$1-$2-or-later]", rf"<{_STATEMENT}:({_GNU})><GNU_VERSION:([\d.]+)><OR_LATER>"),
    ("[$1-$2]", rf"<{_STATEMENT}:({_GNU})><GNU_VERSION:([\d.]+)>"),
    ("[$1-or-later]", rf"<{_STATEMENT}:({_GNU}-[\d.]+)><OR_LATER>"),
    ("[$1]", rf"<{_STATEMENT}:([^>]+)>"),
    # Match any number of alternatives, each directly following a declared license or the previous alternative.
    ("[$1]", r"(?:(?<=\])|\G(?!^))<ALTERNATIVE:([^>]+)>"),
    ("[Public-Domain]", r"<DEDICATION>"),
    # "All rights reserved" is just boilerplate when it appears between a copyright line and a license.
    (
        "",
        rf"<COPYRIGHT><RESERVATION>(?={_HOLDERS}(?:<UNKNOWN>)?\[)|<MPL_PORTIONS><RESERVATION>",
    ),
    ("[All-Rights-Reserved]", r"<RESERVATION>"),
)

# License categories, ordered from most to least restrictive.
CATEGORIES = (
    ("proprietary", r"^All-Rights-Reserved"),
    ("source_available", r"^(?:BUSL|SSPL)"),
    ("non_commercial", r"^CC-BY-NC"),
    ("no_derivatives", r"^CC-BY-ND"),
    ("copyleft", r"^(?:AGPL|GPL|GFDL|EUPL|ODbL|CC-BY-SA)"),
    ("weak_copyleft", r"^(?:LGPL|MPL|EPL|CDDL|OFL|Artistic)"),
    (
        "permissive",
        r"^(?:MIT|0?BSD|BSL|Apache|ISC|HPND|PostgreSQL|PSF|WTFPL|Zlib|CC-BY)",
    ),
    ("public_domain", r"^(?:CC0|Unlicense|Public-Domain)"),
)
