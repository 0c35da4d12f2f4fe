"""Detect the licenses declared in documents using sentence matching (German et al., 2010).

License-related sentences are normalized and tagged with known sentence IDs. Ordered rules then match sequences of
tags, which distinguishes licenses that share most of their wording. The scan is a single projection of built-in
functions, with no shuffle and no Python UDFs.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.frames import sanitized_text
from routeloom.llm.license_catalog import (
    CATEGORIES,
    DISAMBIGUATION_RULES,
    KNOWN_SENTENCES,
    LEGAL_ABBREVIATIONS,
    LEGAL_STEMS,
    LICENSE_NAMES,
    LICENSE_RULES,
    NEGATION,
)

UNKNOWN = "UNKNOWN"

# Notices are line-wrapped and often inside source comments. Without punctuation, only a blank line ends a sentence.
_UNWRAP_RULES = (
    (r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|;+|--+|%+|>+)", ""),
    (r"\n[ \t\r]*\n", ". "),
    (r"[\h\v]{2,}|[\h\v&&[^ ]]", " "),
)
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\bver\.)(?<!\binc\.)(?<!\bltd\.) "
_LICENSE_CONTEXT_TEMPLATE = r"\b(?:under|of|by) (?:the )?(?:gnu )?{word}\b|\b{word}(?:[ -]nc)?(?:[ -]nd|[ -]sa)?[ -]?v?\d"
_COLLAPSE_SPACES_RULE = (r"^ +| +$| (?= )", "")
NORMALIZATION_RULES = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"""\blicense["']? ?[:=]""", "licensed under "),
    (r"n['’]t\b", " not"),
    (
        rf"(\b{NEGATION}\b[^;]{{0,300}}?)(?:;|,(?= (?:it|this|they) (?:is|are) ))",
        "$1 but ",
    ),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    (r"(?:\b(?:version|ver|v) ?|(?<=gpl) ?v?)(\d\.\d)\b", " $1"),
    (r"(?:\b(?:version|ver|v) ?|(?<=gpl|apache) ?v?)(\d)\b(?!\.)", " $1.0"),
    _COLLAPSE_SPACES_RULE,
    *DISAMBIGUATION_RULES,
    _COLLAPSE_SPACES_RULE,
)
CANONICAL_NAME_RULES = (
    *((rf"\b(?:{pattern})\b(?: license\b)?", name) for name, pattern in LICENSE_NAMES),
    (r"\b(\d\.\d) of the ([A-Z][\w-]*)", "$2 $1"),
    (
        r"\b([A-Z][\w-]*)(?: \1)? (\d\.\d)(?: international| universal| unported)?(?: public)?(?: license)?\b",
        "$1-$2",
    ),
)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Scan the full text of each document for license notices.

    Returns one row per input row, including duplicates and rows with null IDs:

    - ``doc_id``.
    - ``licenses``: the distinct SPDX license names in order of appearance, with versions where specified.
      An unversioned name is dropped if the same license also appears with a version.
    - ``category``: the category of the most restrictive license. If no rule matches, it is ``unrecognised`` for
      license-related text and ``none`` otherwise, including for null and empty text.
    - ``sentence_ids``: the matched sentence IDs. ``UNKNOWN`` marks a license-related sentence not in the catalog.

    Licenses that are negated, revoked, asked about, only planned or only mentioned are excluded. Empty input returns
    an empty DataFrame.
    """
    unwrapped = documents.select(
        "doc_id",
        F.lower(_apply_replacements(sanitized_text(), _UNWRAP_RULES)).alias("text"),
    )
    sentences = F.when(
        _has_legal_terms(F.col("text")),
        F.filter(F.split("text", _SENTENCE_END), _has_legal_terms),
    )
    tag_sequence = F.coalesce(
        F.array_join(F.transform(sentences, _tag_sentence), ""), F.lit("")
    )
    tagged = unwrapped.select("doc_id", tag_sequence.alias("sequence"))

    matched = _apply_replacements(
        F.col("sequence"),
        ((pattern, replacement) for replacement, pattern in LICENSE_RULES),
    )
    detected = tagged.select(
        "doc_id",
        F.array_distinct(F.regexp_extract_all(matched, F.lit(r"\[([^\]]+)\]"))).alias(
            "licenses"
        ),
        F.regexp_extract_all("sequence", F.lit("<([^>]+)>")).alias("sentence_ids"),
    )
    detected = detected.withColumn(
        "licenses", _drop_redundant_unversioned(F.col("licenses"))
    )
    return detected.select(
        "doc_id", "licenses", _license_category().alias("category"), "sentence_ids"
    )


def _apply_replacements(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    return reduce(lambda acc, rule: F.regexp_replace(acc, *rule), rules, text)


def _has_legal_terms(text: Column) -> Column:
    """Check for licensing terms. Substring checks run first because they reject text much faster than a regex."""
    stem_checks = [text.contains(stem) for stem in LEGAL_STEMS]
    abbreviation_checks = [
        text.contains(word) & text.rlike(_LICENSE_CONTEXT_TEMPLATE.format(word=word))
        for word in LEGAL_ABBREVIATIONS
    ]
    return reduce(or_, stem_checks + abbreviation_checks)


def _tag_sentence(sentence: Column) -> Column:
    """Convert a sentence to an ``<ID>`` or ``<ID:argument>`` tag. Concatenated notices produce multiple tags.

    An alternative must follow a license statement in the same sentence. Otherwise the sentence is tagged as unknown.
    """
    tagging_rules = (
        (
            rf"(?<![\w:])(?:{pattern})(?![\w>])",
            f"<{name}:$1>" if _has_capture_group(pattern) else f"<{name}>",
        )
        for name, pattern in KNOWN_SENTENCES
    )
    tagged = _apply_replacements(
        sentence, (*NORMALIZATION_RULES, *CANONICAL_NAME_RULES, *tagging_rules)
    )
    tags = F.array_join(F.regexp_extract_all(tagged, F.lit("<[^>]+>"), 0), "")
    return F.regexp_replace(tags, "^(?=<ALTERNATIVE|$)", f"<{UNKNOWN}>")


def _has_capture_group(pattern: str) -> bool:
    return pattern.count("(") > pattern.count("(?")


def _drop_redundant_unversioned(licenses: Column) -> Column:
    return F.array_except(
        licenses,
        F.transform(licenses, lambda name: F.regexp_extract(name, "^(.+?)-[1-9]", 1)),
    )


def _license_category() -> Column:
    def has_license(pattern: str) -> Column:
        return F.exists("licenses", lambda name: name.rlike(pattern))

    category_cases = [
        F.when(has_license(pattern), category) for category, pattern in CATEGORIES
    ]
    return F.coalesce(
        *category_cases,
        F.when(F.size("sentence_ids") > 0, "unrecognised"),
        F.lit("none"),
    )
