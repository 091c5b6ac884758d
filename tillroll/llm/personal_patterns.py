"""Regexes and validators for fixed-format PII: emails, IPv4 addresses, card numbers and international phone numbers."""

from collections.abc import Iterator

import regex

_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or "0") <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# Regex and validator by kind. The lookbehinds don't affect matches; they avoid retrying at each position of a long run.
PATTERNS = {
    "email": (
        regex.compile(
            rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PREFILTER_PATTERN = "[0-9@]"


def find_validated_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each kind's leftmost non-overlapping matches that pass validation."""
    for kind, (pattern, is_valid) in PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
