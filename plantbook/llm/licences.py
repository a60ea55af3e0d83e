"""Licence detection by sentence matching (German, Manabe and Inoue, ASE 2010), using only built-in Spark functions.

Text is split into sentences, and those with legal keywords are normalised and mapped to the identifiers of known
licence sentences. Ordered rules then map identifier sequences to licences. All processing is per row, so there is no
shuffle, and text without any legal keyword skips sentence splitting.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from plantbook.llm import licence_rules as known

_COMMENT_MARKER_PATTERN = r"(?m)^[ \t]*+(?:<!--|[/*#;%!-]++)|\*/|-->"

# A sentence ends at terminal punctuation, at a blank line, or before a line that starts a notice.
_SENTENCE_END_PATTERN = (
    r"(?<=[.!?])(?<!\bv\.|\bver\.|\binc\.|\bltd\.)\s+|\n[ \t\r]*+\n"
    r"|\n(?=[ \t]*+(?:copyright\W{1,5}(?:c\W{1,3})?\d|©|spdx|licen[cs]e:))"
)

# (pattern, replacement) pairs, applied in order to normalise a lower-case sentence.
_NORMALISATION_RULES = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"(?:\bversion|\bver|\bv|(?<=gpl)v?)\.?\s*+(?=\d)", " "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)


def scan_licences(documents: DataFrame) -> DataFrame:
    """Scan the full text of each row in `documents` and return its doc_id and licence information.

    `licences` lists the distinct licences in order of appearance, as SPDX identifiers where the text is specific
    enough. `category` is their most restrictive category: proprietary, restricted, copyleft, permissive or
    public_domain. It is "unrecognised" if the legal sentences match no licence or modify the conditions of a
    permissive one, and "none" if there are no legal sentences, as with null or empty text. `sentences` contains the
    identifiers of all legal sentences, and `unexplained` contains those that no rule matched.
    """
    lowercased_df = documents.select(
        "doc_id", lower(coalesce(col("text").cast("string"), lit(""))).alias("text")
    )
    # Prefilter on the longest word of each phrase, since the full phrase may still span a line break.
    has_legal_keyword = _contains_any(
        col("text"), (max(phrase.split(), key=len) for phrase in known.LEGAL_KEYWORDS)
    )
    sentences = when(
        has_legal_keyword, _extract_legal_sentences(col("text"))
    ).otherwise(array().cast("array<string>"))
    classified_df = lowercased_df.select(
        "doc_id", flatten(transform(sentences, _classify_sentence)).alias("sentences")
    )

    sequence = array_join("sentences", " ")
    for pattern, licence in known.RULES:
        sequence = regexp_replace(sequence, rf"(?<!\S){pattern}(?!\S)", f"<{licence}>")
    matched_df = classified_df.withColumn("sequence", sequence).select(
        "doc_id",
        _keep_most_specific_licences(
            regexp_extract_all("sequence", lit(r"<(\S+)>"))
        ).alias("licences"),
        "sentences",
        regexp_extract_all("sequence", lit(r"(?<!\S)([^<\s]\S*)")).alias("unexplained"),
    )
    licence_names = array_join("licences", " ")
    category_cases = [
        when(licence_names.rlike(rf"(?<!\S)(?:{regex})"), name)
        for name, regex in known.CATEGORIES.items()
    ]
    category = coalesce(
        *category_cases, when(size("sentences") > 0, "unrecognised"), lit("none")
    )
    return matched_df.select(
        "doc_id", "licences", category.alias("category"), "sentences", "unexplained"
    )


def _keep_most_specific_licences(licences: Column) -> Column:
    """Deduplicate licences, dropping an unversioned name such as "Apache" when a versioned one is present."""
    return array_except(
        licences,
        transform(licences, lambda name: regexp_extract(name, r"^(.+?)-\d", 1)),
    )


def _contains_any(text: Column, phrases: Iterable[str]) -> Column:
    return reduce(or_, map(text.contains, phrases))


def _extract_legal_sentences(text: Column) -> Column:
    """Extract and normalise the sentences that contain a legal keyword."""
    sentences = split(
        regexp_replace(text, _COMMENT_MARKER_PATTERN, " "), _SENTENCE_END_PATTERN
    )
    unwrapped = transform(
        sentences, lambda sentence: regexp_replace(sentence, r"\s+", " ")
    )
    return transform(
        F.filter(
            unwrapped, lambda sentence: _contains_any(sentence, known.LEGAL_KEYWORDS)
        ),
        _normalise_sentence,
    )


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _classify_sentence(sentence: Column) -> Column:
    """Return the identifiers of all licence names and clauses in a normalised sentence, or UNKNOWN if none match."""
    name_cases = [
        when(sentence.rlike(rf"\b{pattern}"), _named_licence_identifier(sentence, name))
        for name, pattern in known.LICENCE_NAME_PATTERNS.items()
    ]
    or_later = when(sentence.rlike(known.OR_LATER_PATTERN), "OR_LATER")
    is_grant = sentence.rlike(known.GRANT_PATTERN) & ~sentence.rlike(
        known.NEGATED_GRANT_PATTERN
    )
    licence_ids = when(is_grant, array(*name_cases, or_later)).otherwise(
        array().cast("array<string>")
    )
    clause_ids = array(
        *(
            when(sentence.rlike(pattern), name)
            for name, pattern in known.CLAUSE_PATTERNS.items()
        )
    )
    return split(
        regexp_replace(concat_ws(" ", licence_ids, clause_ids), "^$", "UNKNOWN"), " "
    )


def _named_licence_identifier(sentence: Column, name: str) -> Column:
    """Build the identifier for a named licence, with its major.minor version if present, e.g. NAMED:GPL-3.0."""
    version = regexp_extract(sentence, rf"\b{known.LICENCE_NAME_PATTERNS[name]}()", 1)
    suffix = regexp_replace(regexp_replace(version, r"^(\d)$", "$1.0"), r"^(?=\d)", "-")
    return concat(lit(f"NAMED:{name}"), suffix)
