"""Rule-based license detection, implemented as a single column expression with no shuffle."""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievehouse.llm.common.expressions import let
from sievehouse.llm.common.tables import text_or_empty
from sievehouse.llm.screening.license_rules import RULES, Rule

_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
_RULE_SCHEMA = "label: string, keywords: array<string>, pattern: string, confidence: double, pinned: boolean, priority: int"


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add or replace the ``licenses`` struct column with the licenses detected in the full ``text``.

    * ``n_words``: the word count, using non-alphanumeric ASCII characters as delimiters.
    * ``detections``: all matches, each with zero-based ``first_word`` and ``last_word``, its rule's ``priority``,
      ``label``, ``confidence`` and ``pinned``, and a ``suppressed`` flag. A match is suppressed if a longer match
      contains it, or if it overlaps a match from an earlier rule without strictly containing it.
    * ``labels``: the distinct, sorted labels of the matches that are pinned or not suppressed.
    * ``score``: the highest confidence among those matches, or 0 if there are none.

    Null or empty text has no words. Rows are scanned independently, including duplicates, and other columns are
    preserved. Empty input returns an empty DataFrame.
    """
    text = text_or_empty()

    def detect_licenses(words: Column) -> Column:
        matches = let(
            _filter_candidate_rules(words, rules),
            lambda candidates: _find_matches(text, candidates),
        )
        return let(
            let(matches, _with_suppression),
            lambda detections: _summarize_detections(words, detections),
        )

    # Unicode lowercasing is fast and sufficient for word counts and keyword prefiltering; matching lowercases only A-Z.
    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    return documents.withColumn("licenses", let(words, detect_licenses))


def _filter_candidate_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the rules whose keywords all appear in ``words``."""
    rule_records = [
        {
            **rule._asdict(),
            "pattern": f"(?<= )(?:{rule.pattern})(?= )",
            "priority": priority,
        }
        for priority, rule in enumerate(rules)
    ]
    rule_array = F.from_json(
        F.lit(json.dumps(rule_records)), f"array<struct<{_RULE_SCHEMA}>>"
    )
    keywords = F.split(
        F.lit(
            " ".join(sorted({keyword for rule in rules for keyword in rule.keywords}))
        ),
        " ",
    )

    def filter_by_keywords(matched: Column) -> Column:
        return F.filter(
            rule_array,
            lambda rule: F.forall(
                rule.keywords, lambda word: F.array_contains(matched, word)
            ),
        )

    return let(F.array_intersect(words, keywords), filter_by_keywords)


def _find_matches(text: Column, rules: Column) -> Column:
    """Return all matches of ``rules``, sorted by start position."""
    lower_text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    padded_text = F.concat_ws(
        " ",
        F.lit(""),
        F.regexp_extract_all(lower_text, F.lit(_WORD_PATTERN), 0),
        F.lit(""),
    )

    def match_all_rules(normalized: Column) -> Column:
        return F.sort_array(
            F.flatten(
                F.transform(rules, lambda rule: _find_rule_matches(normalized, rule))
            )
        )

    return let(F.when(F.size(rules) > 0, padded_text), match_all_rules)


def _find_rule_matches(normalized: Column, rule: Column) -> Column:
    # The normalized text has no ASCII punctuation, so angle brackets can mark the first and last word of each match.
    marked_text = F.trim(F.regexp_replace(normalized, rule.pattern, F.lit("<$0>")))
    marked_words = F.split(
        F.when(F.regexp_like(normalized, rule.pattern), marked_text).otherwise(""), " "
    )

    def build_match(first_word: Column, last_word: Column) -> Column:
        rule_fields = (
            rule[name].alias(name)
            for name in ("priority", "label", "confidence", "pinned")
        )
        return F.struct(
            first_word.alias("first_word"), last_word.alias("last_word"), *rule_fields
        )

    def find_markers(words: Column, marker: str) -> Column:
        return F.array_compact(
            F.transform(
                words, lambda word, idx: F.when(word.contains(marker), idx.cast("long"))
            )
        )

    return let(
        marked_words,
        lambda words: F.zip_with(
            find_markers(words, "<"), find_markers(words, ">"), build_match
        ),
    )


def _with_suppression(matches: Column) -> Column:
    def encloses(outer: Column, inner: Column) -> Column:
        covers = (outer.first_word <= inner.first_word) & (
            outer.last_word >= inner.last_word
        )
        return covers & (
            outer.last_word - outer.first_word > inner.last_word - inner.first_word
        )

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other.first_word <= match.last_word) & (
            other.last_word >= match.first_word
        )
        return overlaps & (
            encloses(other, match)
            | ((other.priority < match.priority) & ~encloses(match, other))
        )

    def flag_suppressed(match: Column, idx: Column, radius: Column) -> Column:
        neighbors = F.slice(
            matches, F.greatest(idx - radius, F.lit(0)) + 1, 2 * radius + 1
        )
        return match.withField(
            "suppressed", F.exists(neighbors, lambda other: suppresses(other, match))
        )

    # At most one match per rule starts at each word, which bounds the index distance between overlapping matches.
    max_match_length = F.array_max(
        F.transform(matches, lambda match: match.last_word - match.first_word + 1)
    )
    max_distance = (max_match_length * F.size(F.array_distinct(matches.priority))).cast(
        "int"
    )
    return let(
        max_distance,
        lambda radius: F.transform(
            matches, lambda match, idx: flag_suppressed(match, idx, radius)
        ),
    )


def _summarize_detections(words: Column, detections: Column) -> Column:
    reported_matches = F.filter(
        detections,
        lambda match: match.label.isNotNull() & (match.pinned | ~match.suppressed),
    )
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        detections.alias("detections"),
        F.sort_array(F.array_distinct(reported_matches.label)).alias("labels"),
        F.coalesce(F.array_max(reported_matches.confidence), F.lit(0.0)).alias("score"),
    )
