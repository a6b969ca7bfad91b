"""Detect structured PII using regular expressions and validation rules."""

import re
from collections.abc import Iterator

# (kind, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]

# Character runs that cannot start a match are scanned only once, which keeps each search linear.
# The email pattern achieves this by consuming the run without matching its capture group.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"([0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3})"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
PATTERN_KINDS = tuple(PATTERNS)

# A text can only match a pattern if it contains at least one of these characters.
_PREFILTER_CHARS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
}


def find_pattern_spans(text: str, checksums: bool = True) -> Iterator[Span]:
    """Yield each kind's leftmost matches that pass validation. Rejected ones are not rescanned."""
    for kind, pattern in PATTERNS.items():
        if any(character in text for character in _PREFILTER_CHARS[kind]):
            for match in pattern.finditer(text):
                if match[1] and _is_valid_match(kind, match[0], checksums):
                    yield kind, *match.span()


def _is_valid_match(kind: str, matched_text: str, checksums: bool) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in matched_text.split("."))
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    digits = [int(character) for character in matched_text if character.isdigit()]
    if kind == "phone":
        return 10 <= len(digits) <= 15
    return 14 <= len(digits) <= 19 and (not checksums or _is_luhn_valid(digits))


def _is_luhn_valid(digits: list[int]) -> bool:
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + doubled_sum) % 10 == 0
