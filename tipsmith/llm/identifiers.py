"""Detection of direct identifiers (PII) in a text. Every search is linear in the text's length."""

import re
from collections.abc import Iterator, Sequence
from string import ascii_letters, digits
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Mention kind for caller-supplied protected names.
NAME_KIND = "name"

EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches begin only at the start of a digit run, which avoids retrying at every later digit.
IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Mention(NamedTuple):
    """An identifier's span in code points (end exclusive) and its normalized value."""

    kind: str
    start: int
    end: int
    value: str


def find_mentions(text: str, names: Sequence[str] = ()) -> list[Mention]:
    """Return all mentions of identifiers and ``names``, ordered by start, then by kind order.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation, such as a
    card's Luhn check, is dropped entirely. Names match whole words, case-insensitively.
    """
    mentions = [
        Mention("email", start, end, text[start:end].lower())
        for start, end in _find_email_spans(text)
    ]
    for match in IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            mentions.append(Mention("ip", *match.span(), ".".join(octets)))
    for match in CARD_PATTERN.finditer(text):
        if 12 <= len(
            number := NON_DIGIT_PATTERN.sub("", match[0])
        ) <= 19 and passes_luhn(number):
            mentions.append(Mention("card", *match.span(), number))
    for match in PHONE_PATTERN.finditer(text):
        if 9 <= len(number := NON_DIGIT_PATTERN.sub("", match[0])) <= 15:
            mentions.append(Mention("phone", *match.span(), number))
    if names:
        names_pattern = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
        matches = re.finditer(rf"(?i)(?<!\w)(?:{names_pattern})(?!\w)", text)
        mentions += [
            Mention(NAME_KIND, *match.span(), match[0].lower()) for match in matches
        ]
    return sorted(mentions, key=lambda mention: mention.start)


def passes_luhn(number: str) -> bool:
    weighted_digits = (
        int(digit) << (i % 2) for i, digit in enumerate(reversed(number))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning back from each ``@`` to avoid trying every start position."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1
