import random
import re

import hypothesis
import pytest
from hypothesis import strategies

from sievehouse.llm import queries
from sievehouse.llm.screening.license_rules import RULES
from sievehouse.llm.screening.licenses import scan_licenses
from tests.builders import get_physical_plan
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    read_document_texts,
    make_dirty_corpus,
)

_STOCK_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "GNU Lesser General Public License, version 3": ["lgpl-3"],
    "GNU General Public License; either version 2 of the License, or any later version": [
        "gpl-2-or-later"
    ],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2",
        "llvm-exception",
    ],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa-4"],
    "CC BY-NC-ND 4.0": ["cc-by-nc", "cc-by-nc-nd-4"],
    "This is not licensed under the GNU General Public License. All rights reserved.": [
        "all-rights-reserved"
    ],
    "Er kam mit dem Zug. The painter took artistic license.": [],
    "under the MİT license": [],
}


@pytest.fixture(scope="module")
def examples() -> list[list[str]]:
    """Generate example texts matching each rule's pattern."""

    def generate_examples(pattern: str) -> list[str]:
        texts = []

        @hypothesis.given(
            strategies.from_regex(pattern.replace("[^ ]+", "word"), fullmatch=True)
        )
        def collect_example(text: str) -> None:
            texts.append(text)

        collect_example()
        return texts

    return [generate_examples(rule.pattern) for rule in RULES]


def _match_rules_without_prefilter(
    text: str | None,
) -> list[tuple[int, int, int, bool]]:
    normalized = f" {' '.join(brute_force.tokenize_license_text(text))} "
    matches = [
        (
            set(
                range(
                    normalized.count(" ", 0, match.start()) - 1,
                    normalized.count(" ", 0, match.end()),
                )
            ),
            priority,
        )
        for priority, rule in enumerate(RULES)
        for match in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", normalized)
    ]

    def is_suppressed(span: set[int], priority: int) -> bool:
        return any(
            span < other
            or (span & other and other_priority < priority and not other < span)
            for other, other_priority in matches
        )

    return sorted(
        (min(span), max(span), priority, is_suppressed(span, priority))
        for span, priority in matches
    )


def test_every_rule_match_contains_rule_keywords(examples):
    for rule, texts in zip(RULES, examples):
        assert texts and all(
            set(rule.keywords) <= set(text.split()) for text in texts
        ), rule


def test_prefilter_and_suppression_match_brute_force(spark, examples):
    rng = random.Random(0)
    phrases = [text for texts in examples for text in texts]
    random_texts = (
        rng.choice([" ", ", ", "-"]).join(rng.choices(phrases, k=6)).title()
        for _ in range(200)
    )
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *(texts[-1] for texts in examples), *random_texts]
    )
    rows = (
        scan_licenses(make_dirty_corpus(documents(spark, texts)))
        .select("text", "licenses")
        .collect()
    )
    expected = {text: _match_rules_without_prefilter(text) for text in texts.values()}
    assert len(rows) == 3 * len(texts)
    for text, scan in rows:
        assert scan.n_words == len(brute_force.tokenize_license_text(text))
        assert [
            (*match[:3], match.suppressed) for match in scan.detections
        ] == expected[text], text


def test_labels_known_license_statements(spark):
    rows = (
        scan_licenses(documents(spark, assign_doc_ids(_STATEMENTS)))
        .select("text", "licenses")
        .collect()
    )
    assert {text: scan.labels for text, scan in rows} == _STATEMENTS
    assert all(
        0 < scan.score <= 1 if scan.labels else scan.score == 0 for _, scan in rows
    )


def test_handles_text_with_many_license_statements(spark):
    scanned_df = scan_licenses(
        documents(spark, {1: "CC BY-NC 4.0, under the MIT license. " * 20_000})
    )
    summary_df = scanned_df.selectExpr(
        "licenses.labels", "size(filter(licenses.detections, match -> match.pinned))"
    )
    assert_rows(summary_df, [(["cc-by-nc", "cc-by-nc-4", "mit"], 40_000)])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, {})).isEmpty()


def test_query_finds_all_stock_phrases_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    expected = []
    for doc_id, text in read_document_texts(sample_dir).items():
        words = brute_force.tokenize_license_text(text)
        matches = {
            start: label
            for label, phrase in _STOCK_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(matches, default=None),
                max(matches, default=None),
                labels,
            )
        )
    report_df = queries.license_report(spark, sample_dir)
    assert_rows(report_df.drop("labels", "score"), expected)
    assert not re.search(
        "Exchange|EvalPython|InArrow|from_json", get_physical_plan(report_df)
    )
