"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
from hashlib import sha256

from sievehouse.llm import queries
from sievehouse.llm.screening.personal_data import (
    redact_personal_data,
    with_personal_data_spans,
)
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    read_document_texts,
    make_dirty_corpus,
    with_conflicting_columns,
)

_BASE_PII_TYPES = ("email", "ip", "card", "phone")
_FRAGMENTS = [
    *"@@...-- +(),_%\néİ٣\U0001f600aZ01",
    *[
        "256",
        "007",
        "1.2",
        "10.0.0.1",
        "4111111111111111",
        "4111 1111",
        "+49",
        "555",
        "x@y.example",
        "Example.org",
    ],
]
_CONTEXTUAL_PII_CASES = {
    "Tel: (555) 010-0199.": [("local_phone", "(555) 010-0199")],
    "see https://ann:pw@host/a, or": [("url", "https://ann:pw@host/a")],
    "HTTP://shop.example/?page=1&session=abc.": [
        ("url", "HTTP://shop.example/?page=1&session=abc")
    ],
    "IBAN: GB82 WEST 1234 5698 7654 32 was paid": [
        ("iban", "GB82 WEST 1234 5698 7654 32")
    ],
    "Account no. 12-345678 is open": [("account", "12-345678")],
    "SSN 000-12-3456, passport no: X0000001": [
        ("identity", "000-12-3456"),
        ("identity", "X0000001"),
    ],
    'auth_token = "madeup0123456789"': [("secret", "madeup0123456789")],
    "see https://docs.example/guide?page=2": [],
    "IBAN GB83 WEST 1234 5698 7654 32": [],
    "the hotel 555 010 0199, account 12, password: required, a token of 2024abcd": [],
}


def test_base_pii_spans_match_brute_force_on_random_fragments(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(_FRAGMENTS, k=rng.randrange(30))) for _ in range(6000)
    ]
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, "\n".join(random_texts), *random_texts])
    rows = (
        with_personal_data_spans(make_dirty_corpus(documents(spark, texts)))
        .select("text", "spans")
        .collect()
    )
    assert len(rows) == 3 * len(texts)
    assert {span.kind for _, spans in rows for span in spans} == set(_BASE_PII_TYPES)
    for text, spans in rows:
        assert list(map(tuple, spans)) == brute_force.find_base_pii_spans(text), text


def test_context_keywords_and_url_schemes_yield_only_valid_spans(spark):
    rows = (
        with_personal_data_spans(
            documents(spark, assign_doc_ids(_CONTEXTUAL_PII_CASES))
        )
        .select("text", "spans")
        .collect()
    )
    assert {
        text: [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in rows
    } == _CONTEXTUAL_PII_CASES


def test_long_runs_of_anchors_yield_no_spans(spark):
    texts = [
        fragment * 100_000
        for fragment in ("9", "a@", "+", "token=", "http://", "ssn.a-")
    ] + ["1" * 9000 + ".1.1.1"]
    assert (
        with_personal_data_spans(documents(spark, assign_doc_ids(texts)))
        .filter("size(spans) > 0")
        .isEmpty()
    )


def test_redaction_masks_overlapping_spans_once_and_preserves_other_content(spark):
    texts = {
        1: "é a@b.example, +1 192.168.100.200!",
        2: "nothing  here\n",
        3: None,
        4: "",
    }
    corpus = with_conflicting_columns(documents(spark, texts))
    redacted_df = redact_personal_data(corpus)
    assert redacted_df.columns == corpus.columns
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [*(texts | {1: "é [EMAIL], [PHONE]!"}).items()],
    )


def test_empty_input_returns_no_rows(spark):
    assert with_personal_data_spans(
        redact_personal_data(documents(spark, {}))
    ).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, text in read_document_texts(sample_dir).items():
        spans = brute_force.find_base_pii_spans(text)
        digest = sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in _BASE_PII_TYPES),
                digest,
            )
        )
    assert_rows(queries.personal_data_report(spark, sample_dir).drop("spans"), expected)
