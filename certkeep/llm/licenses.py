"""Rule-based license detection using built-in Spark functions, with no shuffle.

Text is split into sentences. Each sentence with a legal keyword is normalized and classified as
either a clause of a known license text or a grant of one or more named licenses. Mentioning a
license does not count as a grant. The sequence of sentence IDs is then matched against ordered rules.
"""

import re
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.functions.text import first_match
from certkeep.llm.license_rules import (
    CATEGORIES,
    CLAUSES,
    NEGATION_PATTERN,
    GRANT,
    LEGAL_KEYWORDS,
    LICENSE_NAMES,
    PROPRIETARY,
    LICENSE_RULES,
    UNKNOWN,
    LicenseName,
    LicenseRule,
)

# Matches terminal punctuation (except in "v. 2.0") or a line that is blank apart from comment markers.
SENTENCE_END_PATTERN = (
    r"(?=[.!?:\n])(?:[.!?](?<![ ,][vV]\.)\s|:[ \t\r]*+\n|\n[ \t\r#*/;-]*+\n)"
)
# A lookahead on the first letter avoids trying every keyword at most positions.
_FIRST_LETTERS = "".join(sorted({word[0] for word in LEGAL_KEYWORDS}))
LEGAL_KEYWORD_PATTERN = (
    f"(?i)(?=[{_FIRST_LETTERS}])(?<![a-z])(?:{'|'.join(LEGAL_KEYWORDS)})"
)
DENIAL = rf" {NEGATION_PATTERN} (?:\w+ ){{0,6}}{GRANT} "
# Java's regex engine matches a lazy atomic group iteratively. A plain group recurses on every
# repetition, so a long run of these words would overflow the stack.
_NAME_PREFIX_PATTERN = "(?>(?:the|a|an|terms|and|conditions|of|either|both|gnu) )*?"
_NAME_SUFFIX_PATTERN = "(?>(?:license|international|universal|unported|only) )*?"
# Upper bound on the number of legal sentences in any license text.
_MAX_GAP = 200


def clause_pattern(clause: str) -> str:
    """Build a regex matching a clause as a normalized sentence, allowing an unpunctuated heading first."""
    parts = clause.lower().removeprefix("...").split("...")
    literals = (
        "".join(f"{word} " for word in re.findall(r"[^\W_]+|[:©]", part))
        for part in parts
    )
    return " " + ".{0,900}?(?<= )".join(literals) + "$"


def grant_pattern(name: LicenseName) -> str:
    """Build a regex matching a normalized sentence that grants a license or contains only its name."""
    name_pattern = f"{_NAME_PREFIX_PATTERN}(?:{name.pattern}) "
    return rf" {GRANT} (?:(?:\w+ ){{1,8}}?(?:or|and) )?{name_pattern}|(?:^|:) {name_pattern}{_NAME_SUFFIX_PATTERN}$"


def _normalize_sentence(sentence: Column) -> Column:
    padded = F.regexp_replace(
        F.concat(F.lit(" "), sentence, F.lit(" ")), "[:©]", " $0 "
    )
    words = F.regexp_replace(padded, r"[^\p{L}\p{N}:©]+", " ")
    lowercased = F.translate(words, ascii_uppercase, ascii_lowercase)
    return F.replace(lowercased, F.lit("licenc"), F.lit("licens"))


def sentence_ids(
    text: Column | str,
    clauses: Mapping[str, str] = CLAUSES,
    names: Sequence[LicenseName] = LICENSE_NAMES,
) -> Column:
    """Return the IDs of a text's legal sentences, in order.

    Each sentence maps to the first of these that applies: the first clause it matches, ``DENIAL``
    for a negated or conditional grant, the licenses it grants (in ``names`` order), or ``UNKNOWN``.
    """

    def classify_sentence(sentence: Column) -> Column:
        clause_matches = {
            key: sentence.rlike(clause_pattern(clause))
            for key, clause in clauses.items()
        }
        matched_id = first_match(clause_matches | {"DENIAL": sentence.rlike(DENIAL)})
        granted_licenses = (
            F.when(sentence.rlike(grant_pattern(name)), name.license) for name in names
        )
        return F.coalesce(matched_id, F.concat_ws(" ", *granted_licenses))

    def split_ids(ids: Column) -> Column:
        return F.split(F.when(ids != "", ids).otherwise("UNKNOWN"), " ")

    legal_sentences = F.filter(
        F.split(text, SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(LEGAL_KEYWORD_PATTERN),
    )
    id_arrays = F.transform(
        F.transform(
            F.transform(legal_sentences, _normalize_sentence), classify_sentence
        ),
        split_ids,
    )
    return F.coalesce(F.flatten(id_arrays), F.array())


def _rule_pattern(rule: LicenseRule) -> str:
    def token_to_regex(token: str) -> str:
        gap = f"(?:<[^>]++>){{0,{_MAX_GAP}}}?" if token.startswith("...") else ""
        return f"(?:{gap}<{re.escape(token.strip('.?'))}>)" + "?" * token.endswith("?")

    return "".join(map(token_to_regex, rule.sentences.split()))


def matching_rules(ids: Column, rules: Sequence[LicenseRule] = LICENSE_RULES) -> Column:
    """Return the rules matching the sentence IDs, multi-sentence rules first, then strictest first."""
    category_order = (*CATEGORIES, PROPRIETARY)
    rule_structs = [
        F.struct(
            F.lit(" " not in rule.sentences).alias("is_single_sentence"),
            F.lit(category_order.index(rule.category)).alias("rank"),
            F.lit(rule.license).alias("license"),
            F.lit(rule.category).alias("category"),
            F.lit(_rule_pattern(rule)).alias("pattern"),
        )
        for rule in rules
    ]

    def make_state(remaining: Column, matches: Column) -> Column:
        return F.struct(remaining.alias("rest"), matches.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(acc.rest, rule.pattern, F.lit("<>"))
        next_state = make_state(remaining, F.array_append(acc.found, rule))
        return F.when(F.regexp_like(acc.rest, rule.pattern), next_state).otherwise(acc)

    no_matches = F.slice(F.array(*rule_structs), 1, 0)
    id_sequence = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    matches = F.aggregate(
        F.array(*rule_structs),
        make_state(id_sequence, no_matches),
        apply_rule,
        lambda acc: acc.found,
    )
    return F.when(F.size(ids) > 0, F.sort_array(matches)).otherwise(no_matches)


def scan_licenses(
    docs: DataFrame,
    clauses: Mapping[str, str] = CLAUSES,
    names: Sequence[LicenseName] = LICENSE_NAMES,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
) -> DataFrame:
    """Add ``sentence_ids``, all matched ``licenses``, the top-ranked ``license`` and the ``category``.

    Multi-sentence matches rank above single-sentence ones, then stricter licenses rank first, with
    ties broken by name. The category is the strictest among all matches. "All rights reserved"
    determines the result only if no license is granted. Legal text that matches no rule gets a null
    license and category ``unknown``. Any other text, including null or empty, gets category ``none``.

    Each row is scanned independently and without truncation, and duplicate rows are preserved. Empty
    input gives empty output. Existing columns with any of the four output names are overwritten.
    """
    ranked_categories = F.arrays_zip("licenses.rank", "licenses.category")
    default_category = F.when(F.size("sentence_ids") > 0, UNKNOWN).otherwise("none")
    return (
        docs.withColumn("sentence_ids", sentence_ids("text", clauses, names))
        .withColumn("licenses", matching_rules(F.col("sentence_ids"), rules))
        .withColumns(
            {
                "licenses": F.array_distinct("licenses.license"),
                "license": F.get("licenses", 0).license,
                "category": F.coalesce(
                    F.array_min(ranked_categories).category, default_category
                ),
            }
        )
    )
