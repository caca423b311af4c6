"""PII detection and redaction: a single Aho-Corasick pass finds anchors, and parsers expand them into spans."""

import string
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.llm.common.tables import text_or_empty
from sievehouse.llm.screening import personal_data_parsers as parsers

# Maps each PII type to its parser and the anchors that trigger it. Order breaks ties between spans with the same start.
_DETECTORS = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ip_address, string.digits),
    "card": (parsers.card_number, string.digits),
    "phone": (parsers.international_phone, ["+"]),
    "local_phone": (
        parsers.local_phone,
        ["tel", "telephone", "phone", "phone number", "mobile", "fax"],
    ),
    "url": (
        parsers.private_url,
        [
            "http://",
            "https://",
            "ftp://",
            "sftp://",
            "ssh://",
            "mysql://",
            "postgres://",
        ],
    ),
    "iban": (parsers.iban, ["iban"]),
    "account": (
        parsers.account_number,
        ["account", "account no", "account number", "acct", "routing number"],
    ),
    "identity": (
        parsers.identity_number,
        ["ssn", "social security number", "passport", "passport no", "tax id"],
    ),
    "secret": (
        parsers.secret,
        [
            "token",
            "password",
            "passwd",
            "secret",
            "api key",
            "api_key",
            "apikey",
            "access_key",
        ],
    ),
}
PII_TYPES = tuple(_DETECTORS)


def with_personal_data_spans(documents: DataFrame) -> DataFrame:
    """Add or replace ``spans``: the ``kind``, ``start`` and exclusive ``end`` of each PII match in the full ``text``.

    Offsets are in code points. Spans are sorted by start, then by ``PII_TYPES`` order. Matching is leftmost and
    non-overlapping within each type, and a candidate that fails validation is not rescanned for a shorter match.
    Null or empty text has no spans. Rows are scanned independently, including duplicates, and other columns are
    preserved. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_anchor_automaton()
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        for texts in batches:
            yield pa.array(
                [_find_spans(text.as_py(), automaton) for text in texts],
                pa.list_(span_type),
            )

    return documents.withColumn("spans", detect_spans(text_or_empty()))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null. All rows and other
    columns are preserved.
    """

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_anchor_automaton()
        for texts in batches:
            yield pa.array(
                [_redact_or_none(text.as_py(), automaton) for text in texts],
                pa.string(),
            )

    return documents.withColumn("text", F.coalesce(redact(text_or_empty()), "text"))


def _build_anchor_automaton() -> ahocorasick.Automaton:
    detectors_by_anchor = defaultdict(list)
    for pii_type, (parser, anchors) in _DETECTORS.items():
        for anchor in anchors:
            detectors_by_anchor[anchor].append((pii_type, parser))
    automaton = ahocorasick.Automaton()
    for anchor, detectors in detectors_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), detectors))
    automaton.make_automaton()
    return automaton


def _find_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    # bytes.lower() only affects A-Z, so character offsets are preserved.
    lower_text = text.encode().lower().decode()
    spans = []
    min_starts = dict.fromkeys(PII_TYPES, 0)
    for last_idx, (length, detectors) in automaton.iter(lower_text):
        start, end = last_idx + 1 - length, last_idx + 1
        for pii_type, parser in detectors:
            if start >= min_starts[pii_type] and (
                candidate := parser(lower_text, start, end, min_starts[pii_type])
            ):
                min_starts[pii_type] = candidate.end
                if candidate.is_valid:
                    spans.append((pii_type, candidate.start, candidate.end))
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0])))


def _redact_or_none(text: str, automaton: ahocorasick.Automaton) -> str | None:
    parts, cursor = [], 0
    for pii_type, start, end in _find_spans(text, automaton):
        if start >= cursor:
            parts += [text[cursor:start], f"[{pii_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None
