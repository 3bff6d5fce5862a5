"""Locate PII spans with strict patterns and generate candidate spans with loose ones."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")

# Only try an email match at the start of a run of address characters or the end of the previous
# match. This gives the same matches as trying every position but avoids quadratic time on long
# runs. The IP pattern has a similar guard.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every strict or candidate span contains a match. The syntax is valid in both Python and Arrow.
PREFILTER_PATTERN = r"[0-9@]|[\[({](?i:at)[\])}]"

_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?)"
_ANY_AT = re.compile(r"@|[\[({]at[\])}]", re.I)
_LOOSE_EMAIL = re.compile(
    rf"(?<![\w.%+'-])[\w.%+'-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)+", re.I
)
_LOOSE_IP = re.compile(r"[0-9](?<!\w.)[0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}){3}\b")
_COLON_GROUPS = re.compile(
    r"(?<![\w:])(?=[a-f:]{0,40}[0-9])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}\b", re.I
)
_DIGIT_GROUP = re.compile(r"[+(0-9][0-9]*+(?<=[0-9])")
_GROUP_GAP = re.compile(r"\)?[ ./-]?")
_MAX_GROUPS = 7
_DIGITS = re.compile(r"[0-9]+")

# Cue words that typically precede each kind of PII, or a non-PII number ("other").
CUES = {
    "email": ("mail", "contact", "write", "courriel", "correo", "kontakt"),
    "ip": ("ip", "host", "server", "client", "address", "login"),
    "card": ("card", "visa", "amex", "pay", "karte", "carte", "tarjeta"),
    "phone": ("tel", "tél", "phone", "call", "fax", "mobil", "móvil", "cell"),
    "other": (
        "isbn",
        "version",
        "order",
        "invoice",
        "serial",
        "total",
        "date",
        "ref",
        "item",
    ),
}


class Span(NamedTuple):
    """A text span given by code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return each strict pattern's leftmost non-overlapping matches that pass validation."""
    checks = (
        ("email", _EMAIL if "@" in text else None, bool),
        ("ip", _IP, _has_valid_octets),
        (
            "card",
            _CARD,
            lambda value: 13 <= len(_extract_digits(value)) <= 19
            and passes_luhn(value),
        ),
        ("phone", _PHONE, lambda value: 9 <= len(_extract_digits(value)) <= 15),
    )
    return [
        Span(kind, *match.span())
        for kind, pattern, is_valid in checks
        if pattern
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. They may overlap, and their count is linear in the text length."""
    if _ANY_AT.search(text):
        yield from (
            Span("email", *match.span()) for match in _LOOSE_EMAIL.finditer(text)
        )
    if ":" in text:
        yield from (Span("ip", *match.span()) for match in _COLON_GROUPS.finditer(text))
    yield from (Span("ip", *match.span()) for match in _LOOSE_IP.finditer(text))

    # Adjacent numbers have ambiguous boundaries, so try each window of consecutive digit groups.
    window: list[re.Match] = []
    for group in _DIGIT_GROUP.finditer(text):
        is_adjacent = (
            window
            and group[0][0] != "+"
            and _GROUP_GAP.fullmatch(text, window[-1].end(), group.start())
        )
        window = [*window[1 - _MAX_GROUPS :], group] if is_adjacent else [group]
        n_digits = 0
        for first_group in reversed(window):
            n_digits += len(first_group[0].lstrip("+("))
            if 7 <= n_digits <= 15:
                yield Span("phone", first_group.start(), group.end())
            if 13 <= n_digits <= 19:
                yield Span("card", first_group.start(), group.end())


def passes_luhn(number: str) -> bool:
    """Return whether the digits in ``number`` pass the Luhn checksum."""
    digits = list(map(int, reversed(_extract_digits(number))))
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _has_valid_octets(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in _DIGITS.findall(address)]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
