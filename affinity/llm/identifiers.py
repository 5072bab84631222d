"""Detect direct identifiers (PII) in UTF-8 text: email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

EMAIL_LOCAL_PART_BYTES = (string.ascii_letters + string.digits + "._%+-").encode()
DOMAIN_PATTERN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind anchors matches to the start of a digit run, which avoids quadratic time on long runs.
IP_PATTERN = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
NON_DIGITS = bytes(byte for byte in range(256) if not bytes([byte]).isdigit())


def find_identifiers(text: bytes) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield (index in :data:`IDENTIFIER_KINDS`, start byte, end byte, normalised value), ordered by kind and start.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped, not retried.
    """
    min_start = 0
    for domain in DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_BYTES)
        )
        if start < domain.start():
            yield 0, start, domain.end(), text[start : domain.end()].lower()
        min_start = domain.end() if start < domain.start() else domain.start()
    if not _extract_digits(text):
        return
    for match in IP_PATTERN.finditer(text):
        octets = [octet.lstrip(b"0").zfill(3) for octet in match[0].split(b".")]
        if all(len(octet) == 3 and octet <= b"255" for octet in octets):
            yield 1, *match.span(), b".".join(octets)
    for match in CARD_PATTERN.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield 2, *match.span(), digits
    for match in PHONE_PATTERN.finditer(text):
        if 8 <= len(digits := _extract_digits(match[0])) <= 15:
            yield 3, *match.span(), digits


def _extract_digits(text: bytes) -> bytes:
    return text.translate(None, NON_DIGITS)


def _passes_luhn(digits: bytes) -> bool:
    values = [digit - ord("0") for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(2 * value - 9 * (value > 4) for value in values[1::2])
    ) % 10 == 0
