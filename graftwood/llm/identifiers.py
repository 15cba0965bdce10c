"""Detect personal identifiers (PII) by format, and find candidate strings that only resemble identifiers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

# Kinds confirmed by format validation, then secrets in assignments, then identifiers inferred from other evidence.
VALIDATED_KINDS = ("email", "ip", "card", "phone")
SECRET, IDENTIFIER = "secret", "identifier"
KINDS = (*VALIDATED_KINDS, SECRET, IDENTIFIER)
# Every detected or candidate identifier contains one of these characters.
IDENTIFYING_CHARACTER = "[0-9@_]"

Span = tuple[int, int, str]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
# The patterns are anchored or possessive, so each runs in linear time on any input.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PLAIN_CARD = re.compile(r"(?<![0-9])[0-9]{14,19}(?![0-9])")
_LEADING_PHONE = re.compile(r"\+(?:[0-9][ ().-]{0,2}){9,14}?[0-9](?= [0-9.]{7})")
_ASSIGNED = re.compile(
    r"""[=:][ \t]{0,8}["']?((?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+)"""
)
_SECRET_NAME = re.compile(
    r"""(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)["' \t]*\Z""",
    re.IGNORECASE,
)
_CANDIDATE = re.compile(
    r"(?<![\w@.+/-])(?:\+|\((?=[0-9]))?(?=[A-Za-z./+-]*+[0-9@_])[A-Za-z0-9]++"
    r"(?:[._@/+-][A-Za-z0-9]++|(?<=[0-9])[ ().-]{1,2}[0-9][A-Za-z0-9]*+)*+"
)
_IDENTIFYING = re.compile(IDENTIFYING_CHARACTER)
_QUANTITY = re.compile(r"[0-9 ()./+-]++[A-Za-z]{0,2}")
_NOT_DIGIT = re.compile("[^0-9]")


def find_identifier_spans(text: str) -> list[Span]:
    """Return (start, end, kind) for each identifier detected by format alone. Spans of different kinds may overlap."""
    spans = [*_find_emails(text), *_find_secrets(text)]
    spans += [
        (*match.span(), "ip")
        for match in _IP.finditer(text)
        if all(map(_is_octet, match[0].split(".")))
    ]
    # Adjacent numbers can match as one and fail validation, even though a substring is valid.
    for match in _CARD.finditer(text):
        if _is_card(match[0]):
            spans.append((*match.span(), "card"))
        else:
            submatches = _PLAIN_CARD.finditer(text, *match.span())
            spans += [
                (*submatch.span(), IDENTIFIER)
                for submatch in submatches
                if _is_card(submatch[0])
            ]
    for match in _PHONE.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            spans.append((*match.span(), "phone"))
        elif submatch := _LEADING_PHONE.match(text, *match.span()):
            spans.append((*submatch.span(), IDENTIFIER))
    return spans


def find_candidate_spans(
    text: str, known_spans: list[Span]
) -> Iterator[tuple[int, int]]:
    """Yield spans outside ``known_spans`` that contain a digit, ``@`` or underscore, excluding common quantities."""
    is_known = bytearray(len(text))
    for start, end, _ in known_spans:
        is_known[start:end] = b"\1" * (end - start)
    for match in _CANDIDATE.finditer(text):
        if _IDENTIFYING.search(match[0]) and not _is_quantity(match[0]):
            if is_known.find(1, *match.span()) < 0:
                yield match.span()


def _find_emails(text: str) -> Iterator[Span]:
    """Match each email domain, then scan backwards over the local part, stopping at the previous address."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end(), "email"
            min_start = domain.end()
        else:
            min_start = domain.start()


def _find_secrets(text: str) -> Iterator[Span]:
    for match in _ASSIGNED.finditer(text):
        if _SECRET_NAME.search(text, max(match.start() - 20, 0), match.start()):
            yield *match.span(1), SECRET


def _extract_digits(number: str) -> str:
    return _NOT_DIGIT.sub("", number)


def _is_quantity(token: str) -> bool:
    """Return whether the token is a short number whose meaning depends on context, e.g. 42, 2.0, 1999, 3rd or 5pm."""
    return bool(_QUANTITY.fullmatch(token)) and (
        len(token) < 6 or len(_extract_digits(token)) < 4
    )


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def _is_card(number: str) -> bool:
    """Return whether the number has 14 to 19 digits and passes the Luhn check."""
    if len(number) < 14 or not 14 <= len(digits := _extract_digits(number)) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
