"""Detect fixed-format PII with regexes and validators, without a model."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

Span = tuple[str, int, int]

_EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, matching the domain first and scanning backwards to ensure linear time."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield start, domain.end()
        min_start = domain.end() if has_local_part else domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    reversed_digits = match.replace(" ", "").replace("-", "")[::-1]
    if not 16 <= len(reversed_digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed_digits)
        )
        % 10
        == 0
    )


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


_VALIDATED_PATTERNS = {
    "ip": (_IP_PATTERN, _is_ip),
    "card": (_CARD_PATTERN, _is_card),
    "phone": (_PHONE_PATTERN, _is_phone),
}
PATTERN_PII_TYPES = ("email", *_VALIDATED_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each PII type's leftmost non-overlapping matches, dropping any that fail validation."""
    spans = [("email", *span) for span in _find_email_spans(text)]
    for pii_type, (pattern, is_valid) in _VALIDATED_PATTERNS.items():
        spans += [
            (pii_type, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans
