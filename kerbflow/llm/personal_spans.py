"""Find base and candidate personal data spans in a text. All searches run in linear time."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_FROM_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Text that does not match this pattern cannot contain a span of any kind.
PREFILTER_PATTERN = (
    r"(?i)[0-9@]|:[a-f]*:|[ \[({]at[ \])}]+[^\s.]+(?:\.\S| dot | ?[\[({])"
)
_DOT = r"(?:\.| ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot )"
_AT = r"(?:@ ?|[\[({] ?at ?[\])}] ?| at )"
_AT_DOMAIN = re.compile(
    rf"{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,6}}", re.IGNORECASE
)
_LOCAL_PART = re.compile(rf"(?<![\w%+-])[\w%+-]+(?:{_DOT}[\w%+-]+)* ?\Z", re.IGNORECASE)
_DOTTED_QUAD = re.compile(
    rf"[0-9](?<![0-9]{{2}})[0-9]{{0,2}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])",
    re.IGNORECASE,
)
_HEX_GROUPS = re.compile(r":(?:[0-9a-fA-F]{0,4}:){1,7}[0-9a-fA-F]{0,4}")
_FIRST_HEX_GROUP = re.compile(r"[0-9a-fA-F]{0,4}\Z")
_NUMBER_RUN = re.compile(r"[0-9]+(?:[ ./()\u00a0–-]{1,3}[0-9]+)*")
_DIGITS = re.compile(r"[0-9]+")
_MAX_LOCAL_PART_LENGTH = 64
_DIGIT_COUNTS = {CARD: range(13, 20), PHONE: range(7, 16)}
_MAX_DIGITS = _DIGIT_COUNTS[CARD][-1]


class Span(NamedTuple):
    """An index into ``KINDS`` and a range of code point offsets. Spans sort by kind, then by position."""

    kind: int
    start: int
    end: int


def find_digit_groups(text: str) -> list[str]:
    return _DIGITS.findall(text)


def find_number_runs(text: str) -> list[tuple[int, int]]:
    """Return ``(start, end)`` for each run of digit groups long enough to contain a card or phone number."""
    return [
        run.span()
        for run in _NUMBER_RUN.finditer(text)
        if len(run[0]) >= _DIGIT_COUNTS[PHONE].start
    ]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def are_octets(groups: list[str]) -> bool:
    return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)


def is_ipv6(text: str) -> bool:
    try:
        return ":" in text and bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


def find_base_spans(text: str) -> list[Span]:
    """Return spans identified by format alone: the leftmost matches of each kind that pass validation."""
    spans = [Span(EMAIL, *match.span()) for match in _find_emails(text)]
    spans += [
        Span(IP, *match.span())
        for match in _IP.finditer(text)
        if are_octets(find_digit_groups(match[0]))
    ]
    for match in _CARD.finditer(text):
        digits = "".join(find_digit_groups(match[0]))
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(Span(CARD, *match.span()))
    phone_matches = (
        match
        for match in _PHONE.finditer(text)
        if 9 <= len("".join(find_digit_groups(match[0]))) <= 15
    )
    return spans + [Span(PHONE, *match.span()) for match in phone_matches]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate spans, including obfuscated and local formats. They may overlap, and most are false positives."""
    for match in _AT_DOMAIN.finditer(text):
        if local_part := _LOCAL_PART.search(
            text, max(0, match.start() - _MAX_LOCAL_PART_LENGTH), match.start()
        ):
            yield Span(EMAIL, local_part.start(), match.end())
    for match in _DOTTED_QUAD.finditer(text):
        yield Span(IP, *match.span())
    for match in _HEX_GROUPS.finditer(text):
        yield Span(
            IP,
            _FIRST_HEX_GROUP.search(
                text, max(0, match.start() - 4), match.start()
            ).start(),
            match.end(),
        )
    for run in find_number_runs(text):
        yield from _find_number_spans(
            text, [group.span() for group in _DIGITS.finditer(text, *run)]
        )


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield the same matches as ``_EMAIL.finditer``, avoiding its quadratic rescanning of long words."""
    cursor = 0
    while (at_sign_index := text.find("@", cursor)) >= 0:
        match = _EMAIL.match(text, cursor) or _EMAIL_FROM_START.search(
            text, max(cursor, text.rfind(" ", cursor, at_sign_index))
        )
        if not match:
            return
        yield match
        cursor = match.end()


def _find_number_spans(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield a span for each sequence of consecutive digit groups whose digit count fits a card or phone number."""
    for index, (group_start, _) in enumerate(groups):
        group_start -= text.endswith("+", 0, group_start)
        window = groups[index : index + _MAX_DIGITS]
        for (_, end), digit_count in zip(
            window, accumulate(end - start for start, end in window)
        ):
            if digit_count > _MAX_DIGITS:
                break
            start = group_start - (
                text.endswith("(", 0, group_start) and ")" in text[group_start:end]
            )
            yield from (
                Span(kind, start, end)
                for kind, valid_counts in _DIGIT_COUNTS.items()
                if digit_count in valid_counts
            )
