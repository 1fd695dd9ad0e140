"""Detect licences by sentence matching, using only DataFrame functions and no shuffle.

Each text is split into sentences. Licence-related sentences are normalised and mapped to the identifiers
of known sentences, and ordered rules then rewrite sequences of identifiers into licences. The method is
that of German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files" (2010).
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.functions.evaluation import evaluate_once, unique_column_name
from tallypress.llm.columns import text_or_empty, with_struct_fields
from tallypress.llm.license_rules import (
    NORMALISATION_RULES,
    LEGAL_STEMS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

# Identifiers with no pattern: an unrecognised licence-related sentence, an unrelated sentence that
# follows a "rights reserved" notice, and the OR operator of an SPDX expression.
UNKNOWN = "unknown"
PROSE = "prose"
EITHER = "either"

# The lookahead rejects most positions with a single check instead of one per stem.
_LEGAL_STEM_PATTERN = f"(?=[{''.join(sorted({stem[0] for stem in LEGAL_STEMS}))}])(?:{'|'.join(LEGAL_STEMS)})"
_COMMENT_PREFIX = r"[ \t]*+(?:[/*#;%>]++|--++)"
_LAST_COMMENT_LINE = rf"(?m)^{_COMMENT_PREFIX}.*+\r?\n(?!{_COMMENT_PREFIX})"
_RIGHTS_RESERVED_PATTERN = "reserved|vorbehalten|réservés|reservados"
_SPDX_PREFIX = "spdx license identifier "
_ONE_LINE_STATEMENT = r"(?m)^[ \t]*+(?:(?:copyright|©)[ (c)©]*+\d{4}|spdx-license-identifier:|licen[cs]e:).*+"
# Notices are usually hard-wrapped, so a single line break does not end a sentence. Nor does the dot in "v. 2.0".
_SENTENCE_END = r"[.!?](?<!\bv\.)[\"')]?\s|\n[ \t\r]*+\n|:[ \t\r]*+\n"


def _split_sentences(lower_text: Column) -> Column:
    uncommented = F.regexp_replace(
        F.regexp_replace(lower_text, _LAST_COMMENT_LINE, "$0\n"),
        f"(?m)^{_COMMENT_PREFIX}",
        "",
    )
    delimited = F.regexp_replace(uncommented, _ONE_LINE_STATEMENT, "\n\n$0\n\n")
    return F.filter(
        F.split(delimited, _SENTENCE_END), lambda sentence: sentence.rlike(r"[\p{L}©]")
    )


def _normalise_sentence(sentence: Column) -> Column:
    expanded = F.regexp_replace(
        F.replace(sentence, F.lit("©"), F.lit(" copyright ")),
        r"(?<!\d)\.|\.(?!\d)",
        " ",
    )
    expanded = F.regexp_replace(expanded, r"(?<=\d)\+", " or later")
    normalised = F.trim(F.regexp_replace(expanded, r"[^\p{L}\p{N}.]+", " "))
    for pattern, replacement in NORMALISATION_RULES:
        normalised = F.regexp_replace(normalised, pattern, replacement)
    return normalised


def _identify_sentence(sentence: Column, patterns: Sequence[tuple[str, str]]) -> Column:
    return F.coalesce(
        *(
            F.when(sentence.rlike(rf"\b(?:{pattern})\b"), name)
            for name, pattern in patterns
        ),
        F.lit(UNKNOWN),
    )


def _expand_spdx_expression(sentence: Column) -> Column:
    """Split a normalised SPDX expression into licences and OR markers. Wrap any other sentence in an array."""
    replacement = F.when(sentence.contains(" and "), f"|{_SPDX_PREFIX}").otherwise(
        f"|{EITHER}|{_SPDX_PREFIX}"
    )
    parts = F.split(
        F.regexp_replace(sentence, F.lit(" (?:and|or) (?!later)"), replacement), r"\|"
    )
    return F.when(sentence.startswith(_SPDX_PREFIX), parts).otherwise(F.array(sentence))


def _identify_sentences(
    sentences: Column, patterns: Sequence[tuple[str, str]]
) -> Column:
    def preprocess(sentence: Column, index: Column) -> Column:
        follows_rights_reserved = F.get(sentences, index - 1).rlike(
            _RIGHTS_RESERVED_PATTERN
        )
        return F.when(
            sentence.rlike(_LEGAL_STEM_PATTERN), _normalise_sentence(sentence)
        ).when(follows_rights_reserved, PROSE)

    statements = F.flatten(
        F.transform(
            F.array_compact(F.transform(sentences, preprocess)), _expand_spdx_expression
        )
    )
    return F.transform(
        statements,
        lambda x: F.when(x.isin(PROSE, EITHER), x).otherwise(
            _identify_sentence(x, patterns)
        ),
    )


def _rule_to_regex(rule: LicenseRule) -> str:
    """Convert a rule to a regular expression over identifiers serialised as ``<a><b>``."""
    steps = (
        (step.rstrip("?").split("|"), "?" if step.endswith("?") else "")
        for step in rule.sentences.split()
    )
    return "".join(
        f"(?:<(?:{'|'.join(map(re.escape, names))})>){quantifier}"
        for names, quantifier in steps
    )


def _apply_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Serialise the identifiers and apply the rules in order, replacing each match with ``[licence]``."""
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    rewrite_rules = F.arrays_zip(
        F.lit([_rule_to_regex(rule) for rule in rules]).alias("pattern"),
        F.lit([f"[{rule.license}]" for rule in rules]).alias("verdict"),
    )
    rewritten = F.aggregate(
        rewrite_rules,
        sequence,
        lambda acc, rule: F.regexp_replace(acc, rule["pattern"], rule["verdict"]),
    )
    return F.when(F.size(identifiers) > 0, rewritten).otherwise("")


def _summarise_matches(rewritten: Column, rules: Sequence[LicenseRule]) -> Column:
    def extract_licenses(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(r"\[(.+?)\]"))

    rank_by_license = {
        rule.license: LICENSE_CATEGORIES.index(rule.terms) for rule in rules
    }
    permissiveness = F.map_from_arrays(
        F.lit(list(rank_by_license)), F.lit(list(rank_by_license.values()))
    )
    or_groups = F.regexp_extract_all(
        rewritten, F.lit(rf"\[[^]]++](?:<{EITHER}>\[[^]]++])*+"), 0
    )
    group_ranks = F.transform(
        or_groups,
        lambda group: F.array_max(
            F.transform(extract_licenses(group), lambda name: permissiveness[name])
        ),
    )
    n_unmatched = F.regexp_count(
        rewritten, F.lit(f"<(?!(?:copyright|{PROSE}|{EITHER})>)")
    )
    most_restrictive = F.get(F.lit(list(LICENSE_CATEGORIES)), F.array_min(group_ranks))
    return F.struct(
        F.array_distinct(extract_licenses(rewritten)).alias("licenses"),
        F.coalesce(
            most_restrictive, F.when(n_unmatched > 0, UNKNOWN), F.lit("none")
        ).alias("terms"),
        n_unmatched.cast("long").alias("n_unmatched"),
    )


def scan_licenses(
    docs: DataFrame,
    *,
    text_col: str = "text",
    sentences: Sequence[tuple[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
) -> DataFrame:
    """Scan each full text for licences and add these columns, replacing any with the same names.

    * ``sentence_ids``: identifiers of the licence-related sentences, in order; ``unknown`` if unrecognised.
    * ``licenses``: the distinct licences matched by the rules, in order of appearance.
    * ``terms``: the most restrictive category among them, or ``unknown`` or ``none`` if no licence matched. For an
      SPDX expression that uses only OR, the least restrictive licence counts.
    * ``n_unmatched``: the number of licence-related sentences no rule matched, excluding copyright lines. These need
      manual review, and include any sentence that names a licence but negates it, limits it or adds unrecognised text.

    A null or empty text has no sentences and gets the terms ``none``. Rows are processed independently, so
    duplicate rows get identical results and empty input gives empty output.
    """
    lower_text = F.lower(text_or_empty(text_col))
    sentences_col = unique_column_name(docs, "sentences")
    sequence_col = unique_column_name(docs, "sequence")
    rewritten = (
        docs.withColumn(
            sentences_col,
            evaluate_once(
                F.when(
                    lower_text.rlike(_LEGAL_STEM_PATTERN), _split_sentences(lower_text)
                ).otherwise(F.array())
            ),
        )
        .withColumn(
            "sentence_ids",
            evaluate_once(_identify_sentences(F.col(sentences_col), sentences)),
        )
        .withColumn(
            sequence_col, evaluate_once(_apply_rules(F.col("sentence_ids"), rules))
        )
        .withColumn("sentence_ids", F.array_remove("sentence_ids", PROSE))
    )
    return with_struct_fields(
        rewritten, _summarise_matches(F.col(sequence_col), rules)
    ).drop(sentences_col, sequence_col)
