"""Rule-based detection of PII in known formats, and of candidate identifiers of unknown kind.

Every search runs in time linear in the text length. Matches of one kind are leftmost and non-overlapping. A match
that fails validation is dropped without retrying its substrings.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

SEED_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Groups of digits such as (030) 123 4567, or one word with a digit or an at sign such as AB-1234 or @name.
_IDENTIFIER = re.compile(
    r"(?<![\w@./+-])(?=[^\s0-9@]{0,64}+[0-9@])(?:\(?[0-9]++(?:\)?[ .-]\(?[0-9]++)+(?![\w@])|[\w@+][\w@./+-]*\w)"
)
_MIN_IDENTIFIER_LENGTH = 5


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    kind: str | None


def find_seed_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers that pass the Luhn check, and international phone numbers."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidate_spans(text: str, seeds: list[Span]) -> list[Span]:
    """Find possible identifiers of unknown kind that do not overlap any of the `seeds`."""
    seed_mask = bytearray(len(text))
    for start, end, _ in seeds:
        seed_mask[start:end] = b"\1" * (end - start)
    candidates = (match.span() for match in _IDENTIFIER.finditer(text))
    return [
        Span(a, b, None)
        for a, b in candidates
        if b - a >= _MIN_IDENTIFIER_LENGTH and seed_mask.find(1, a, b) < 0
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Match the domain, then scan back for the local part; trying every start position is quadratic on long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span(start, domain.end(), "email")
        search_start = domain.end() if start < domain.start() else domain.start()


def _digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card(found: str) -> bool:
    digits = _digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_digits(found)) <= 15
