"""Regex detection of fixed-format PII: email addresses, IPv4 addresses, card and international phone numbers."""

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The optional domain and the lookbehind only keep the search linear-time: they skip start positions that can't match.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A labeled text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind. Matches that fail validation aren't retried."""
    spans = (
        [
            Span("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        ]
        if "@" in text
        else []
    )
    if _DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, is_ip),
            ("card", _CARD_PATTERN, is_card),
            ("phone", _PHONE_PATTERN, is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card(match: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(match))]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def is_phone(match: str) -> bool:
    return 8 <= len(_DIGIT_PATTERN.findall(match)) <= 15
