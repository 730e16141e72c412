"""Regex-based detection of PII with a fixed format: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Patterns for the four kinds. A match that fails at the start of a run of letters or digits would also fail
# later in that run, so lookbehinds skip those positions. This keeps matching linear without changing the results.
_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE = re.compile(_EMAIL_PATTERN)
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN}")
_IP_RE = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Prefilter: every IP address, card number and phone number lies within a match of this pattern.
_NUMERIC_RE = re.compile(r"[+0-9][ ().0-9+-]{6,}+")
_NON_DIGITS_RE = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass that kind's validation."""
    spans = list(_find_emails(text)) if "@" in text else []
    for candidate in _NUMERIC_RE.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_RE, _is_ip),
            ("card", _CARD_RE, _is_card),
            ("phone", _PHONE_RE, _is_phone),
        ):
            matches = pattern.finditer(text, *candidate.span())
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    pos = 0
    while match := _EMAIL_HERE.match(text, pos) or _NEXT_EMAIL.search(text, pos):
        yield Span("email", *match.span())
        pos = match.end()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = _NON_DIGITS_RE.sub("", match)
    weighted_digits = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGITS_RE.sub("", match)) <= 15
