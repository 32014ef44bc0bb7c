"""Regex patterns for fixed-format PII, with format and checksum validation."""

from collections.abc import Iterator

import regex

# The lookbehind guards and possessive quantifiers do not change what matches. They only prevent the
# search from restarting inside a run that already failed to match, which would take quadratic time.
PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Every match contains one of these characters, so texts without any can skip the regex search.
PREFILTER_CHARS = {"email": "@", "ip": "0123456789", "card": "0123456789", "phone": "+"}


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each pattern's valid, leftmost non-overlapping matches."""
    for kind, pattern in PATTERNS.items():
        if any(char in text for char in PREFILTER_CHARS[kind]):
            matches = pattern.finditer(text)
            yield from (
                (kind, *match.span()) for match in matches if is_valid(kind, match[0])
            )


def is_valid(kind: str, value: str) -> bool:
    """Return whether ``value`` is plausible for its kind; names and secrets are not validated."""
    digit_groups = regex.findall("[0-9]+", value)
    digits = "".join(digit_groups)
    if kind == "ip":
        return len(digit_groups) == 4 and all(
            float(octet) <= 255 for octet in digit_groups
        )
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    if kind == "email":
        return "@" in value[1:] or "[at]" in value[1:]
    if kind == "address":
        return bool(digit_groups) and not value.islower()
    if kind == "bank_account":
        return _is_iban(value.replace(" ", ""))
    return kind != "phone" or 8 <= len(digits) <= 15


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""
    return sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )


def _is_iban(value: str) -> bool:
    if not regex.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", value):
        return False
    return int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97 == 1
