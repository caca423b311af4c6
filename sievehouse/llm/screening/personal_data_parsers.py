"""Parsers that expand an anchor match into a candidate PII span and validate it.

Each parser takes the ASCII-lowercased text, the anchor's ``start`` and ``end`` offsets, and ``min_start``, the end of
its previous candidate. It returns the next candidate, valid or not, or None. Only text around the anchor is scanned.
"""

import string
from typing import NamedTuple

_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_lowercase)
_ALPHANUMERIC = _DIGITS | _LETTERS
_MAILBOX_CHARS = _ALPHANUMERIC | set("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC | set("-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_URL_CHARS = _ALPHANUMERIC | set("-._~:/?#@!$&*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC | set("-_+/=.!@#$%^&*~")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")
_MAX_CODE_LENGTH = 44

_PRIVATE_PARAMETERS = frozenset(
    [
        "access_token",
        "api_key",
        "apikey",
        "auth",
        "email",
        "password",
        "phone",
        "session",
        "sessionid",
        "token",
    ]
)


class Candidate(NamedTuple):
    start: int
    end: int
    is_valid: bool


def email(text: str, start: int, end: int, min_start: int) -> Candidate | None:
    """Parse an email address around an ``@``. Requires a local part and at least two domain labels."""
    span_start = start
    while span_start > min_start and text[span_start - 1] in _MAILBOX_CHARS:
        span_start -= 1
    labels, span_end = _scan_separated_runs(text, end, _HOST_LABEL_CHARS, ".")
    return (
        Candidate(span_start, span_end, True)
        if span_start < start and len(labels) > 1
        else None
    )


def ip_address(text: str, start: int, end: int, min_start: int) -> Candidate | None:
    """Parse an IPv4 address starting at the first digit of a number. Valid if no octet exceeds 255."""
    if start and text[start - 1] in _DIGITS:
        return None
    octets, span_end = _scan_separated_runs(text, start, _DIGITS, ".", at_most=4)
    if len(octets) < 4:
        return None
    return Candidate(
        start, span_end, all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets)
    )


def card_number(text: str, start: int, end: int, min_start: int) -> Candidate:
    """Parse digit groups separated by single spaces or hyphens. Valid with 12 to 19 digits that pass the Luhn check."""
    groups, span_end = _scan_separated_runs(text, start, _DIGITS, " -")
    digits = "".join(groups)
    return Candidate(start, span_end, 12 <= len(digits) <= 19 and _passes_luhn(digits))


def international_phone(
    text: str, start: int, end: int, min_start: int
) -> Candidate | None:
    """Parse a phone number that starts with ``+`` and a digit. Valid with 9 to 15 digits."""
    return (
        _parse_phone_digits(text, start, end)
        if text[end : end + 1] in _DIGITS
        else None
    )


def local_phone(text: str, start: int, end: int, min_start: int) -> Candidate | None:
    """Parse a phone number without a country code after a keyword or the ``tel:`` scheme."""
    pos = _find_value_after_keyword(text, start, end)
    return (
        _parse_phone_digits(text, pos, pos)
        if pos is not None and text[pos : pos + 1] in _PHONE_CHARS
        else None
    )


def private_url(text: str, start: int, end: int, min_start: int) -> Candidate:
    """Parse a URL starting at its scheme. Valid only if it contains user info or a sensitive query parameter."""
    url_body = text[end : _find_run_end(text, end, _URL_CHARS)].rstrip(".,;:!?")
    path, _, query = url_body.partition("?")
    parameters = (parameter.partition("=") for parameter in query.split("&"))
    has_sensitive_param = any(
        name in _PRIVATE_PARAMETERS and value for name, _, value in parameters
    )
    return Candidate(
        start, end + len(url_body), has_sensitive_param or "@" in path.partition("/")[0]
    )


def iban(text: str, start: int, end: int, min_start: int) -> Candidate | None:
    """Parse an IBAN after a keyword, consuming alphanumeric groups until 15 to 34 characters pass the mod-97 check."""
    if (span_start := _find_value_after_keyword(text, start, end)) is None:
        return None
    groups, _ = _scan_separated_runs(
        text[span_start : span_start + _MAX_CODE_LENGTH], 0, _ALPHANUMERIC, " "
    )
    for n_groups in range(1, len(groups) + 1):
        code = "".join(groups[:n_groups])
        if 15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97
                == 1
            ):
                return Candidate(
                    span_start, span_start + len(code) + n_groups - 1, True
                )
    return None


def account_number(text: str, start: int, end: int, min_start: int) -> Candidate | None:
    """Parse the digit groups of an account number after a keyword. Valid with 6 to 17 digits."""
    if (span_start := _find_value_after_keyword(text, start, end)) is None:
        return None
    groups, span_end = _scan_separated_runs(text, span_start, _DIGITS, " -")
    return (
        Candidate(span_start, span_end, 6 <= sum(map(len, groups)) <= 17)
        if groups
        else None
    )


def identity_number(
    text: str, start: int, end: int, min_start: int
) -> Candidate | None:
    """Parse an optionally hyphenated ID after a keyword: up to 16 alphanumeric characters, with at least 6 digits."""
    if (span_start := _find_value_after_keyword(text, start, end)) is None:
        return None
    groups, length = _scan_separated_runs(
        text[span_start : span_start + _MAX_CODE_LENGTH], 0, _ALPHANUMERIC, "-"
    )
    code = "".join(groups)
    return (
        Candidate(span_start, span_start + length, True)
        if len(code) <= 16 and _count_digits(code) >= 6
        else None
    )


def secret(text: str, start: int, end: int, min_start: int) -> Candidate | None:
    """Parse a secret assigned to a keyword. Valid with at least 8 characters, including both letters and digits."""
    span_start = _find_value_after_keyword(text, start, end)
    if span_start is None or not {"=", ":"} & set(text[end:span_start]):
        return None
    value = text[span_start : _find_run_end(text, span_start, _SECRET_CHARS)].rstrip(
        "."
    )
    has_letters_and_digits = not (
        _DIGITS.isdisjoint(value) or _LETTERS.isdisjoint(value)
    )
    return Candidate(
        span_start, span_start + len(value), len(value) >= 8 and has_letters_and_digits
    )


def _find_run_end(text: str, pos: int, allowed_chars: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed_chars:
        pos += 1
    return pos


def _scan_separated_runs(
    text: str,
    pos: int,
    allowed_chars: frozenset[str],
    separators: str,
    at_most: int | None = None,
) -> tuple[list[str], int]:
    """Return the runs of ``allowed_chars`` from ``pos``, delimited by single separators, and the final end offset."""
    runs, last_end = [], pos
    while (
        len(runs) != at_most and (end := _find_run_end(text, pos, allowed_chars)) > pos
    ):
        runs.append(text[pos:end])
        last_end, pos = end, end + 1
        if end == len(text) or text[end] not in separators:
            break
    return runs, last_end


def _find_value_after_keyword(text: str, start: int, end: int) -> int | None:
    """Return the offset of the value after a keyword, or None if the keyword is inside a word or has no separator."""
    value_start = _find_run_end(text, end, _KEYWORD_SEPARATORS)
    return (
        None
        if value_start == end or (start and text[start - 1].isalnum())
        else value_start
    )


def _parse_phone_digits(text: str, span_start: int, pos: int) -> Candidate:
    number = text[pos : _find_run_end(text, pos, _PHONE_CHARS)].rstrip(" ().-")
    return Candidate(span_start, pos + len(number), 9 <= _count_digits(number) <= 15)


def _count_digits(text: str) -> int:
    return sum(char in _DIGITS for char in text)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
