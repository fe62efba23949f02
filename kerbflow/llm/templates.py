"""Convert texts to templates by replacing numbers, units, pronouns and names with typed placeholders."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kerbflow.llm.batches import search_sorted, lengths_to_offsets
from kerbflow.llm.hashing import mix64, hash_spans

WORD, NUMBER, UNIT, PRONOUN, NAME = range(5)
_PLACEHOLDERS = mix64(np.arange(5, dtype=np.uint64))

# English words that, like digits, are treated as parameters of a question template.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
_UNIT_WORDS = """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch
    ft foot yard mile mg g kg milligram gram kilogram ton tonne oz ounce lb pound ml milliliter millilitre
    liter litre cup pint quart gallon sec second min minute hr hour day week month year mph kph kmh knot cent
    dollar euro yen rupee usd eur gbp percent degree celsius fahrenheit kelvin joule watt kw kwh volt ampere""".split()
_SINGULARS = {f"{word}s": word for word in _UNIT_WORDS} | {
    "inches": "inch",
    "feet": "foot",
}
_PRONOUN_WORDS = "he she him her his hers himself herself".split()

# Character classes. A token is a run of characters of one class, or a single symbol or ideograph.
_GAP, _LETTER, _DIGIT, _SIGN, _IDEOGRAPH = range(5)
_KIND_OF_CLASS = np.array([WORD, WORD, NUMBER, UNIT, WORD], np.uint8)


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch of texts: hashes of the lowercased tokens, token kinds and per-text offsets."""

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    def without_names(self) -> Tokens:
        """Reclassify names as ordinary words, since name detection does not survive a change of case."""
        return Tokens(self.values, self.kinds * (self.kinds != NAME), self.offsets)

    def template(self) -> np.ndarray:
        template = self.values.copy()
        slots = np.flatnonzero(self.kinds != WORD)
        template[slots] = _PLACEHOLDERS[self.kinds[slots]]
        return template


class Canonicaliser:
    """Splits texts into typed tokens. Token values ignore whitespace, punctuation and case.

    A number is a digit sequence with optional internal dots and commas, or a number word. A unit is a currency,
    percent or degree symbol, or a singular or plural unit word. A name is any other word that is capitalised but
    not all uppercase, regardless of its position, so a passage has the same template in every context.
    """

    def __init__(self) -> None:
        chars = [chr(code_unit) for code_unit in range(1 << 16)]
        self._classes = np.array([_classify_char(char) for char in chars], np.uint8)
        self._lowered = np.array([ord(char.lower()[0]) for char in chars], "<u2")

        lexicon = dict.fromkeys(_NUMBER_WORDS, NUMBER) | dict.fromkeys(
            _PRONOUN_WORDS, PRONOUN
        )
        lexicon |= dict.fromkeys([*_UNIT_WORDS, *_SINGULARS], UNIT)
        code_units, offsets = _encode_utf16(list(lexicon))
        hashes = hash_spans(
            code_units.view(np.uint8), 2 * offsets[:-1], 2 * offsets[1:] - 2
        )
        hash_by_word = dict(zip(lexicon, hashes))
        order = np.argsort(hashes)
        self._listed = hashes[order]
        self._listed_kinds = np.array(list(lexicon.values()), np.uint8)[order]
        self._listed_values = np.array(
            [hash_by_word[_SINGULARS.get(word, word)] for word in lexicon]
        )[order]
        self._maybe_listed = np.isin(np.arange(1 << 16), hashes.astype(np.uint16))

    def tokens(self, texts: pa.Array) -> Tokens:
        code_units, offsets = _encode_utf16(texts.to_pylist())
        lookup_indices = code_units.astype(np.intp)
        classes = self._classes[lookup_indices]
        lowered = self._lowered[lookup_indices]
        between_digits = (
            np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
        )
        classes[
            between_digits[np.isin(code_units[between_digits], [ord("."), ord(",")])]
        ] = _DIGIT

        boundaries = np.flatnonzero(
            (np.diff(classes, prepend=np.uint8(_GAP)) != 0) | (classes >= _SIGN)
        )
        start_indices = np.flatnonzero(classes[boundaries] != _GAP)
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        values = hash_spans(lowered.view(np.uint8), 2 * starts, 2 * ends)

        kinds = _KIND_OF_CLASS[classes[starts]]
        is_upper = code_units != lowered
        kinds[is_upper[starts] & ~is_upper[starts + 1]] = NAME
        candidates = np.flatnonzero(self._maybe_listed[values.astype(np.uint16)])
        in_lexicon, entries = search_sorted(self._listed, values[candidates])
        matches = candidates[in_lexicon]
        entries = entries[in_lexicon]
        kinds[matches], values[matches] = (
            self._listed_kinds[entries],
            self._listed_values[entries],
        )
        return Tokens(values, kinds, np.searchsorted(starts, offsets))


def _encode_utf16(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each text and return the concatenated UTF-16 code units and per-text offsets."""
    encoded = [f"{text} ".encode("utf-16-le") for text in texts]
    return np.frombuffer(b"".join(encoded), "<u2"), lengths_to_offsets(
        [len(text) // 2 for text in encoded]
    )


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if category[0] in "LM":
        return _IDEOGRAPH if "\u3040" <= char <= "\u9fff" else _LETTER
    if category == "Sc" or char in "%°":
        return _SIGN
    return _DIGIT if category == "Nd" else _GAP
