"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using only built-in Spark functions.

Text is split into sentences, and those containing a legal keyword are normalised and mapped to known sentence ids.
Rules are then applied in order to the id sequence, each consuming the ids it matches. As a result, BSD-3-Clause is not
also reported as BSD-2-Clause, and merely mentioning a licence does not count as a grant.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

UNKNOWN = "UNKNOWN"
# Ordered from least to most restrictive.
LICENSE_CATEGORIES = ("permissive", "copyleft", "restricted", "reserved")

LEGAL_KEYWORDS_PATTERN = (
    r"(?i)licen[cs]|copyright|©|rights\W+reserved|permission|redistribut|warrant|public\W+domain|creative\W+commons"
    r"|under\W+(?:the\W+)?(?:cc|[al]?gpl|mit|mpl|apache|bsd|eu?pl|cddl|odbl)|advertising\W+materials|misrepresent"
)
_SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?])(?<!\b[vV]\.)\s+|\n[ \t\r]*\n"
# Applied in order to a lowercased sentence, leaving words and version numbers separated by single spaces.
_NORMALISATION_RULES = (
    ("licenc", "licens"),
    (r"©|\(c\)", " copyright "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"(?<=\d)\+", " or later "),
    (r"[^a-z0-9.]+", " "),
    (r"(?: version |(?<=gpl)v| v ?)(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    ("non commercial|noncommercial", "nc"),
    ("share ?alike", "sa"),
    ("no ?deriv(?:ative)?s", "nd"),
    ("creative commons attribution", "cc by"),
    ("(?:gnu )?(?:affero general public license|agpl)", "agpl"),
    ("(?:gnu )?(?:(?:lesser|library) general public license|lgpl)", "lgpl"),
    ("(?:gnu )?(?:general public license|gpl)", "gpl"),
    (" as published by the free software foundation(?: either)?", ""),
)

_GRANT_PATTERN = (
    "(?<! not| never| no longer)(?: (?:licensed|released|distributed|available|published|provided|modify it) under"
    "| subject to| governed by|^ license| spdx license identifier)(?: the terms of)?(?: .{1,60}? (?:or|and))??"
    "(?: the| an?)? "
)
_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_GNU_LICENSES = [
    f"{family}-{version}"
    for family, versions in _GNU_VERSIONS.items()
    for version in versions
]
_CC_CATEGORIES = {
    "CC-BY": "permissive",
    "CC-BY-SA": "copyleft",
    "CC-BY-ND": "restricted",
    "CC-BY-NC": "restricted",
    "CC-BY-NC-SA": "restricted",
    "CC-BY-NC-ND": "restricted",
}
_CC_LICENSES = {
    f"{family}-{version}": category
    for family, category in _CC_CATEGORIES.items()
    for version in ("2.0", "3.0", "4.0")
}
# Licences referenced by name in a grant: (SPDX id, category, regex for the normalised name and its aliases).
_NAMED_LICENSES = (
    ("0BSD", "permissive", "0bsd|bsd zero clause|zero clause bsd"),
    ("Apache-2.0", "permissive", "apache(?: software)?(?: license)? 2"),
    ("Artistic-2.0", "permissive", "artistic(?: license)? 2"),
    ("BSD-2-Clause", "permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    ("BSD-3-Clause", "permissive", "bsd 3 clause|3 clause bsd|new bsd"),
    ("BSD-4-Clause", "permissive", "bsd 4 clause|4 clause bsd|original bsd"),
    ("BSL-1.0", "permissive", "boost software license|bsl 1"),
    ("BUSL-1.1", "restricted", r"(?:business source license|busl) 1\.1"),
    ("CC0-1.0", "permissive", "cc0|creative commons zero"),
    ("CDDL-1.0", "copyleft", "(?:common development and distribution license|cddl) 1"),
    ("EPL-1.0", "copyleft", "(?:eclipse public license|epl) 1"),
    ("EPL-2.0", "copyleft", "(?:eclipse public license|epl) 2"),
    ("EUPL-1.2", "copyleft", r"(?:european union public license|eupl) 1\.2"),
    ("ISC", "permissive", "isc"),
    ("MIT", "permissive", "mit(?! 0 | no attribution )|expat"),
    ("MIT-0", "permissive", "mit 0|mit no attribution"),
    ("MPL-1.1", "copyleft", r"(?:mozilla public license|mpl) 1\.1"),
    ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl) 2"),
    ("ODbL-1.0", "copyleft", "open database license|odbl"),
    ("SSPL-1.0", "restricted", "server side public license|sspl"),
    ("Unlicense", "permissive", "unlicense"),
    ("Zlib", "permissive", "zlib"),
)


def _normalise_license_name(name: str) -> str:
    return name.lower().replace("-", " ").removesuffix(".0")


# Known licence sentences: sentence id -> regex over the normalised text.
SENTENCE_PATTERNS = {
    "COPYRIGHT": r" copyright \d{4} ",
    "RESERVED": " all rights reserved ",
    "MIT-GRANT": " permission is hereby granted free of charge to any person obtaining a copy ",
    "MIT-NOTICE": " the above copyright notice and this permission notice shall be included ",
    "ISC-GRANT": " permission to use copy modify and(?: or)? distribute this software for any purpose with or without ",
    "ISC-NOTICE": " provided that the above copyright notice and this permission notice appear in all copies ",
    "BSD-GRANT": " redistribution and use in source and binary forms with or without modification are permitted ",
    "BSD-SOURCE": " redistributions of source code must retain the above copyright notice ",
    "BSD-BINARY": " redistributions in binary form must reproduce the above copyright notice ",
    "BSD-ADVERTISE": " all advertising materials mentioning features or use of this software must display ",
    "BSD-ENDORSE": " be used to endorse or promote products derived from this software without ",
    "ZLIB-GRANT": " permission is granted to anyone to use this software for any purpose including commercial ",
    "ZLIB-ORIGIN": " the origin of this software must not be misrepresented ",
    "ZLIB-ALTERED": " altered source versions must be plainly marked as such ",
    "BOOST-GRANT": " permission is hereby granted free of charge to any person or organization obtaining a copy ",
    "BOOST-NOTICE": " the copyright notices in the software and this entire statement ",
    "APACHE-COMPLY": " you may not use this file except in compliance with the license ",
    "UNLICENSE-GRANT": " free and unencumbered software released into the public domain ",
    "PUBLIC-DOMAIN": " (?:is|are)(?: hereby)? (?:in|placed in|dedicated to|released into) the public domain ",
    **{
        f"{name}-NAMED": f"{_GRANT_PATTERN}(?:{pattern}) "
        for name, _, pattern in _NAMED_LICENSES
    },
    **{
        f"{name}-NAMED": f"{_GRANT_PATTERN}{_normalise_license_name(name)} "
        for name in [*_GNU_LICENSES, *_CC_LICENSES]
    },
    "OR-LATER": " or(?: at your option)? (?:any )?later ",
    "LICENSE-COPY": " (?:you may obtain|you should have received) a copy of the ",
    "NO-WARRANTY": " as is (?:basis )?(?:without|and any express|and the author)| without any warranty ",
}


class LicenseRule(NamedTuple):
    """A licence, its category, and a regex over sentence ids in which each id is followed by a space."""

    license: str
    terms: str
    sentences: str


_BSD_CLAUSES = "BSD-GRANT BSD-SOURCE BSD-BINARY "
# Licences use SPDX ids. Order matters: each rule must precede any rule that matches part of its pattern.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD_CLAUSES}BSD-ADVERTISE (?:BSD-ENDORSE )?"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_CLAUSES}BSD-ENDORSE "),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", "MIT-GRANT MIT-NOTICE "),
    LicenseRule("MIT-0", "permissive", "MIT-GRANT NO-WARRANTY "),
    LicenseRule("ISC", "permissive", "ISC-GRANT ISC-NOTICE "),
    LicenseRule("0BSD", "permissive", "ISC-GRANT "),
    LicenseRule(
        "Zlib", "permissive", "(?:NO-WARRANTY )?ZLIB-GRANT ZLIB-ORIGIN ZLIB-ALTERED "
    ),
    LicenseRule("BSL-1.0", "permissive", "BOOST-GRANT BOOST-NOTICE "),
    *[
        LicenseRule(name, category, f"{name}-NAMED ")
        for name, category, _ in _NAMED_LICENSES
    ],
    *[
        LicenseRule(f"{name}-or-later", "copyleft", f"{name}-NAMED OR-LATER ")
        for name in _GNU_LICENSES
    ],
    *[
        LicenseRule(f"{name}-only", "copyleft", f"{name}-NAMED ")
        for name in _GNU_LICENSES
    ],
    *[
        LicenseRule(name, category, f"{name}-NAMED ")
        for name, category in _CC_LICENSES.items()
    ],
    LicenseRule("Unlicense", "permissive", "UNLICENSE-GRANT "),
    LicenseRule("LicenseRef-Public-Domain", "permissive", "PUBLIC-DOMAIN "),
    LicenseRule("LicenseRef-All-Rights-Reserved", "reserved", "RESERVED "),
)


def _normalise_sentence(sentence: Column) -> Column:
    padded = concat(lit(" "), lower(sentence), lit(" "))
    return reduce(
        lambda text, substitution: regexp_replace(text, *substitution),
        _NORMALISATION_RULES,
        padded,
    )


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the space-separated ids of patterns matching a normalised sentence, in text order, or UNKNOWN if none."""
    match_positions = [
        struct(
            regexp_instr(sentence, lit(pattern)).alias("place"), lit(name).alias("name")
        )
        for name, pattern in patterns.items()
    ]
    matched_ids = sort_array(
        F.filter(array(*match_positions), lambda match: match["place"] > 0)
    )["name"]
    return regexp_replace(array_join(matched_ids, " "), "^$", UNKNOWN)


def _apply_rule(sequence: Column, rule: LicenseRule) -> Column:
    """Replace each match of `rule` with a licence tag.

    'All rights reserved' in a copyright line directly before a grant is consumed as part of that grant.
    """
    return regexp_replace(
        sequence,
        rf"(?<!\S)(?:COPYRIGHT RESERVED )?(?:{rule.sentences})",
        f"<{rule.license}> ",
    )


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
) -> DataFrame:
    """Detect licences, adding `sentence_ids` (in text order), `licenses` (sorted) and `terms` columns.

    `terms` is the most restrictive of `LICENSE_CATEGORIES` among the detected licences. It is `unknown` if there are
    legal sentences but no rule matches, and `none` if there are no legal sentences, as with null or empty text. No
    shuffle is needed. All rows are preserved, including duplicates, and existing output columns are overwritten.
    """
    text = col("text").cast("string")
    sentences = split(
        when(text.rlike(LEGAL_KEYWORDS_PATTERN), text).otherwise(""),
        _SENTENCE_BOUNDARY_PATTERN,
    )
    legal_sentences = transform(
        F.filter(sentences, lambda sentence: sentence.rlike(LEGAL_KEYWORDS_PATTERN)),
        _normalise_sentence,
    )
    sentence_ids = flatten(
        transform(
            legal_sentences,
            lambda sentence: split(_match_sentence_ids(sentence, patterns), " "),
        )
    )

    tagged_sequence = reduce(
        _apply_rule, rules, concat(array_join("sentence_ids", " "), lit(" "))
    )
    licenses = sort_array(
        array_distinct(regexp_extract_all(tagged_sequence, lit("<(.+?)>")))
    )

    def has_category(category: str) -> Column:
        names = [rule.license for rule in rules if rule.terms == category]
        return arrays_overlap("licenses", lit(names).cast("array<string>"))

    fallback = when(size("sentence_ids") > 0, "unknown").otherwise("none")
    terms = coalesce(
        *[
            when(has_category(category), category)
            for category in reversed(LICENSE_CATEGORIES)
        ],
        fallback,
    )
    return (
        docs.withColumn("sentence_ids", sentence_ids)
        .withColumn("licenses", licenses)
        .withColumn("terms", terms)
    )
