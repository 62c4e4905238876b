"""Pattern-based detection of personal identifiers (PII)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# An email address is a local part followed by a domain. Matching outward from the "@" avoids quadratic time on
# long words; the lookbehind in _IP does the same for long numbers.
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")


class Identifier(NamedTuple):
    """A detected identifier, with code point offsets (``end`` is exclusive) and its normalized ``value``."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Identifier]:
    """Return the identifiers in ``text``, ordered by ``IDENTIFIER_KINDS`` and then by start offset.

    Each kind is matched independently, left to right and without overlaps. A match that fails validation is
    dropped entirely: an IP address with an octet above 255, a card number without 13 to 19 digits or with an
    invalid Luhn check digit, or a phone number without 9 to 15 digits.
    """
    identifiers = list(_find_emails(text))
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            identifiers.append(Identifier("ip", *match.span(), ".".join(octets)))
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 19 and _passes_luhn(
            digits
        ):
            identifiers.append(Identifier("card", *match.span(), digits))
    for match in _PHONE.finditer(text):
        if 9 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 15:
            identifiers.append(Identifier("phone", *match.span(), digits))
    return identifiers


def _find_emails(text: str) -> Iterator[Identifier]:
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        local_part = _LOCAL_PART.match(text[search_start : domain.start()][::-1])
        search_start = domain.end() if local_part else domain.start()
        if local_part:
            start = domain.start() - local_part.end()
            yield Identifier(
                "email", start, domain.end(), text[start : domain.end()].lower()
            )


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
