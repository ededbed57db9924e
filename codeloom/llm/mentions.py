"""Find spans of known or potential personal data (PII) in a text. Every scan runs in linear time."""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

Span = tuple[int, int]

MIN_IDENTIFIER_LENGTH = 5

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# An identifier contains a digit, or one of these punctuation characters followed by a word character.
_IDENTIFIER_HINT_PATTERN = re.compile(
    r"[0-9@_.\[(](?:(?<=[0-9])|(?<=@)(?=\w)|(?<=\w.)(?=\w))"
)
_IDENTIFIER_BODY_PATTERN = re.compile(r"[\w@%+./\[\]()-]*+")
_IDENTIFIER_STRIP_CHARACTERS = "%./[]()-"


def emails(text: str) -> Iterator[Span]:
    """Yield spans of email addresses. Matching starts at the "@" to avoid rescanning long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.end() if start < domain.start() else domain.start()
        if start < domain.start():
            yield start, domain.end()


def ip_addresses(text: str) -> Iterator[Span]:
    """Yield spans of IPv4 addresses: four dot-separated numbers, each at most 255."""
    for match in _IP_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield match.span()


def card_numbers(text: str) -> Iterator[Span]:
    """Yield spans of payment card numbers: 13 to 19 digits that pass the Luhn check."""
    for match in _CARD_PATTERN.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")[::-1]
        if 13 <= len(digits) <= 19:
            doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
            if (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0:
                yield match.span()


def phone_numbers(text: str) -> Iterator[Span]:
    """Yield spans of phone numbers: a plus sign followed by 9 to 15 digits."""
    return (
        match.span()
        for match in _PHONE_PATTERN.finditer(text)
        if 9 <= sum(map(str.isdigit, match[0])) <= 15
    )


RULES = {
    "email": emails,
    "ip": ip_addresses,
    "card": card_numbers,
    "phone": phone_numbers,
}
# Every rule match contains at least one of these characters.
RULE_CHARACTERS = "[0-9@]"


def rule_matches(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for every match, in rule order."""
    return [
        (kind, start, end) for kind, rule in RULES.items() for start, end in rule(text)
    ]


def find_mentions(text: str) -> list[tuple[str | None, int, int]]:
    """Return the rule matches, then the identifier-like tokens that do not overlap them (with kind ``None``)."""
    if "@" not in text and not _IDENTIFIER_HINT_PATTERN.search(text):
        return []
    matches = rule_matches(text)
    spans = sorted(match[1:] for match in matches)
    max_ends = [0, *accumulate((end for _, end in spans), max)]
    unmatched_spans = (
        span
        for span in _identifiers(text)
        if max_ends[bisect_left(spans, (span[1],))] <= span[0]
    )
    return matches + [(None, start, end) for start, end in unmatched_spans]


def _identifiers(text: str) -> Iterator[Span]:
    end = 0
    while hint := _IDENTIFIER_HINT_PATTERN.search(text, end):
        start = (
            hint.start()
            - _IDENTIFIER_BODY_PATTERN.match(text[end : hint.start()][::-1]).end()
        )
        end = _IDENTIFIER_BODY_PATTERN.match(text, hint.start()).end()
        token = text[start:end].lstrip(_IDENTIFIER_STRIP_CHARACTERS)
        length = len(token.rstrip(_IDENTIFIER_STRIP_CHARACTERS))
        if length >= MIN_IDENTIFIER_LENGTH:
            yield end - len(token), end - len(token) + length
