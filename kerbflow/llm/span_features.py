"""Feature extraction for the span classifier: a candidate span's format and surrounding context."""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache
from math import gcd

from kerbflow.llm.boosting import NUM_BINS
from kerbflow.llm.personal_spans import (
    CARD,
    EMAIL,
    IP,
    PHONE,
    Span,
    are_octets,
    find_digit_groups,
    is_ipv6,
    passes_luhn,
)

# English, French, German and Spanish cue words for each kind of PII. Negative cues indicate a non-PII number.
CUES = {
    EMAIL: "email mail contact write courriel correo kontakt".split(),
    IP: "ip host server address client login adresse servidor".split(),
    CARD: "card visa mastercard amex credit debit carte karte kreditkarte tarjeta".split(),
    PHONE: "phone telephone tel call mobile cell fax dial téléphone portable telefon handy teléfono móvil".split(),
}
NEGATIVE_CUES = """order invoice isbn sku ref reference serial tracking version build release total price amount id
    ticket part model patent section page commande facture bestellung rechnung pedido factura""".split()
TOP_LEVEL_DOMAINS = "com org net edu gov info io co uk de fr es eu".split()

_CONTEXT_CHARS = 48
_WORD = re.compile(r"[^\W\d_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d([./-])[01]?\d\1[0-3]?\d(?!\d)|(?<!\d)[0-3]?\d([./-])[0-3]?\d\2(?:19|20)\d\d"
)
_YEAR = re.compile(r"(?:1[89]|20)\d\d")
_NUMBER_BEFORE = re.compile(r"\d[ .,:/()-]{1,3}\Z")
_NUMBER_AFTER = re.compile(r"[ .,:/()-]{1,3}\d")
_GROUP_BEFORE = re.compile(r"(\d+)(\W{1,3})\Z")
_GROUP_AFTER = re.compile(r"(\W{1,3})(\d+)")
_SEPARATOR = re.compile(r"(?<=\d)\D+(?=\d)")
# A card issuer prefix, with the digits either contiguous or in a standard card grouping.
_CARD_LAYOUT = re.compile(
    r"(?=[3-6]|2[2-7])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4} \d{6} \d{4,5})"
)
_FORMAT_MARKERS = (" ", ".", "-", "/", "(", "[", ":", "@", " at ", "dot")


def extract_span_features(
    text: str, span: Span, number_runs: list[tuple[int, int]]
) -> bytes:
    """Return a span's features, each a byte below ``NUM_BINS``. ``number_runs`` comes from ``find_number_runs``.

    Cue words before a run apply to every number in it, regardless of the run's length.
    """
    kind, start, end = span
    run_start, run_end = (
        number_runs[bisect_left(number_runs, (end,)) - 1]
        if kind in (CARD, PHONE)
        else (start, end)
    )
    lead_end = min(start, run_start)
    lead = text[max(0, lead_end - _CONTEXT_CHARS) : lead_end]
    before = text[max(0, start - _CONTEXT_CHARS) : start]
    # Check whether values of this length, with one- or three-character separators, would fill the run exactly.
    margin_gcd = gcd(start - lead_end, run_end - end)
    is_in_step = (
        margin_gcd % (end - start + 1) == 0 or margin_gcd % (end - start + 3) == 0
    )
    return _encode_features(
        kind,
        lead.lower(),
        before,
        text[start:end].lower(),
        text[end : end + _CONTEXT_CHARS],
        is_in_step,
    )


@lru_cache(maxsize=4096)
def _encode_features(
    kind: int, lead: str, before: str, found: str, after: str, is_in_step: bool
) -> bytes:
    groups = find_digit_groups(found) or [""]
    digits = "".join(groups)
    lengths = [len(group) for group in groups]
    preceding_words = _WORD.findall(lead)[::-1]
    span_words = _WORD.findall(found) or [""]
    group_before, gap_before = (
        match.groups() if (match := _GROUP_BEFORE.search(before)) else ("", "")
    )
    gap_after, group_after = (
        match.groups() if (match := _GROUP_AFTER.match(after)) else ("", "")
    )
    separators = _SEPARATOR.findall(found)
    # The adjacent values, assuming the span is part of a list of equal-length values.
    prev_value = gap_before and before[: -len(gap_before)][-len(found) :]
    next_value = gap_after and after[len(gap_after) :][: len(found)]
    first_chars = prev_value[:1] + next_value[:1]
    features = [
        kind,
        len(found),
        len(digits),
        len(groups),
        lengths[0],
        lengths[-1],
        min(lengths),
        max(lengths),
        int(digits[:1] or 10),
        found.startswith("+"),
        passes_luhn(digits),
        are_octets(groups),
        is_ipv6(found),
        bool(_DATE.search(found)),
        all(_YEAR.fullmatch(group) for group in groups),
        span_words[-1] in TOP_LEVEL_DOMAINS,
        *(found.count(marker) for marker in _FORMAT_MARKERS),
        _classify_char(before[-1:]),
        _classify_char(after[:1]),
        bool(_NUMBER_BEFORE.search(before[-4:])),
        bool(_NUMBER_AFTER.match(after)),
        len(group_before),
        len(group_after),
        _classify_gap(gap_before, separators),
        _classify_gap(gap_after, separators),
        len(set(separators)),
        _is_card(found),
        _is_card(found) and _is_card(prev_value) + _is_card(next_value),
        is_in_step,
        first_chars.count(found[0]),
        len(first_chars) - first_chars.count(found[0]),
        _distance_to_cue(CUES[kind], preceding_words),
        _distance_to_cue(NEGATIVE_CUES, preceding_words),
    ]
    return bytes([min(feature, NUM_BINS - 1) for feature in features])


def _is_card(text: str) -> bool:
    groups = find_digit_groups(text)
    return bool(_CARD_LAYOUT.fullmatch(" ".join(groups))) and passes_luhn(
        "".join(groups)
    )


def _classify_gap(gap: str, separators: list[str]) -> int:
    """Classify the gap between a span and an adjacent number.

    Return 0 if there is none, 1 if it differs from the span's own separators, 2 if it matches one of them,
    and 3 if it is an unspaced dot, slash or hyphen.
    """
    return 0 if not gap else 3 if gap in "./-" else 2 if gap in separators else 1


def _classify_char(char: str) -> int:
    """Return 0 for empty or whitespace, 1 for sentence punctuation, 2 for other symbols and 3 for alphanumerics."""
    return (
        0
        if not char.strip()
        else 1 if char in ".,;:!?()\"'" else 3 if char.isalnum() else 2
    )


def _distance_to_cue(cues: list[str], preceding_words: list[str]) -> int:
    return next(
        (distance for distance, word in enumerate(preceding_words[:4]) if word in cues),
        4,
    )
