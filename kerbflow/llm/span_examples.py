"""Labelled examples for the span classifier: synthetic PII and hard negatives inserted into real text.

Corpora have no PII annotations, and real PII should not be retained for training anyway. In a format
template, ``#`` is any digit, ``N`` a digit from 2 to 9, ``O`` an octet, ``H`` a hexadecimal group, ``Y``,
``M`` and ``D`` a year, month and day, ``W`` a word and ``T`` a top-level domain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_lowercase

from kerbflow.llm.personal_spans import (
    CARD,
    EMAIL,
    IP,
    PHONE,
    Span,
    find_digit_groups,
    passes_luhn,
)
from kerbflow.llm.span_features import NEGATIVE_CUES, CUES, TOP_LEVEL_DOMAINS

# Formats that count as PII even without a cue word.
_UNAMBIGUOUS_FORMATS = {
    EMAIL: "W [at] W [dot] T|W.W [at] W.T|W(at)W.T|W##(at)W(dot)T|W at W dot T|W dot W at W dot T|W @ W.T|W{at}W.W.T",
    IP: "O[.]O[.]O[.]O|O.O.O[.]O|O(.)O(.)O(.)O|O dot O dot O dot O"
    "|2001:H:H:H:H:H:H:H|2a0#:H::H:H|fe80::H:H:H:H|2001:H::#",
    CARD: "4###.####.####.####|5###.####.####.####|4### - #### - #### - ####|5###/####/####/####|37##.######.#####"
    "|4### #### #### ####|5###-####-####-####|4###############|5###############",
    PHONE: "(N##) N##-####|N##-N##-####|N##.N##.####|1-N##-N##-####|(N##) N## ####|0N ## ## ## ##|0N.##.##.##.##"
    "|0N# #### ####|0N### ######|0N#/########|(+N#) N## ### ###|00N# N## #######|+N#/N##/#######",
}
# Formats that count as PII only when preceded by a cue word.
_AMBIGUOUS_FORMATS = {
    EMAIL: "W at W.T",
    IP: "H::H",
    CARD: "4###############|5###############|N###############|4### #### #### ####|5###-####-####-####",
    PHONE: "N#########|0##########|N##-####|N## ### ###|N## N## ####|N## ## ## ##",
}
_HARD_NEGATIVE_FORMATS = (
    "Y-M-D|D.M.Y|M/D/Y|Y-M-D M:D:D|D.M.Y M.D|Y-Y|Y - Y|Y Y Y Y|M:D:D|N ### ###|N#.###.###|N ### ### ###|$N######"
    "|N####.##|0.########|N#.######|978-#-###-#####-#|#-###-#####-#|N.#.####.###|N.#.#.N##|N##.N##.N##.N##|1#########"
    "|1############|N######|N###########|N#################|## ## ## ##|N# N# N# N# N# N# N# N#|N N N N N N N N"
    "|#####-####|W-########|W/########/W|N### (Y)|N##-N## (Y)|W at W.W|W @ N.##|W@N.#.#|W::W|##:##:##:##:##:##"
)
_CARD_ADJACENT_FORMATS = "M/##|###|Y|N#######|N#####################"
_LIST_ITEM_FORMATS = {
    CARD: _UNAMBIGUOUS_FORMATS[CARD]
    + "|37#############|37## ###### #####|6011############|6011 #### #### ####|4############",
    PHONE: _UNAMBIGUOUS_FORMATS[PHONE],
}
_LIST_SEPARATORS = (" ", " ", " ", " ", " / ", " - ", ". ", "/", ", ", "\n")
_TABLE_CELL_FORMATS = (
    "N|##|N#|N##|####|Y|N#.##|N.###|#####|N######|N#######|Y-M-D|D.M.Y|N N# N##|N## N#"
)
_CUE_CONNECTORS = (
    " ",
    " ",
    ": ",
    " no. ",
    " number ",
    " number is ",
    " me on ",
    " is ",
)
_ENDINGS = (" ", " ", " ", ". ", ", ", "\n", "! ", "; ")


def generate_labelled_examples(
    context_texts: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, Span | None]]:
    """Yield ``count`` short texts, each with its single PII span, or ``None`` for a negative example."""
    rng = Random(seed)
    for _ in range(count):
        words = (
            re.findall(r"[^\W\d_]+", rng.choice(context_texts)) if context_texts else []
        )
        kind = rng.choice([EMAIL, IP, CARD, PHONE, PHONE])
        draw = rng.random()
        if draw < 0.35:
            formats = _UNAMBIGUOUS_FORMATS[kind]
            cues = rng.choice([CUES[kind], None])
        elif draw < 0.5:
            formats = _AMBIGUOUS_FORMATS[kind]
            cues = CUES[kind]
        elif draw < 0.55:
            formats = _UNAMBIGUOUS_FORMATS[PHONE]
            cues = NEGATIVE_CUES
            kind = None
        else:
            formats = _AMBIGUOUS_FORMATS[kind] if draw < 0.7 else _HARD_NEGATIVE_FORMATS
            cues = rng.choice([NEGATIVE_CUES, None, None])
            kind = None

        value = _fill_template(rng.choice(formats.split("|")), rng)
        suffix = rng.choice(_ENDINGS)
        insert_at = rng.randint(0, len(words))
        prefix = "".join(f"{word} " for word in words[:insert_at])
        prefix += rng.choice(cues) + rng.choice(_CUE_CONNECTORS) if cues else ""
        if formats == _UNAMBIGUOUS_FORMATS[CARD]:
            # An adjacent number prevents the strict pattern from matching a valid card number.
            value = _with_check_digit(value)
            adjacent = _fill_template(
                rng.choice(_CARD_ADJACENT_FORMATS.split("|")), rng
            )
            prefix, suffix = rng.choice(
                [
                    (prefix, suffix),
                    (prefix, f" {adjacent} "),
                    (f"{prefix}{adjacent} ", suffix),
                ]
            )
        span = (
            None if kind is None else Span(kind, len(prefix), len(prefix) + len(value))
        )
        yield f"{prefix}{value}{suffix}{' '.join(words[insert_at:])}", span


def generate_labelled_runs(
    context_texts: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` short texts containing a run of numbers, each with its card or phone number spans."""
    rng = Random(f"runs {seed}")
    for _ in range(count):
        words = (
            re.findall(r"[^\W\d_]+", rng.choice(context_texts)) if context_texts else []
        )
        insert_at, separator, spans = (
            rng.randint(0, len(words)),
            rng.choice(_LIST_SEPARATORS),
            [],
        )
        cues, values = _generate_number_run(rng)
        text = "".join(f"{word} " for word in words[:insert_at])
        text += rng.choice(cues) + rng.choice(_CUE_CONNECTORS) if cues else ""
        for kind, value in values:
            if kind is not None:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + separator
        yield f"{text.removesuffix(separator)}{rng.choice(_ENDINGS)}{' '.join(words[insert_at:])}", spans


def _generate_number_run(
    rng: Random,
) -> tuple[list[str] | None, list[tuple[int | None, str]]]:
    """Return optional cue words and the (kind, value) pairs of a run. The kind is ``None`` for non-PII values."""

    def sample_values(formats: str, count: int) -> list[str]:
        templates = rng.choices(formats.split("|"), k=rng.choice([1, 1, count]))
        return [_fill_template(rng.choice(templates), rng) for _ in range(count)]

    def sample_unambiguous(count: int) -> list[tuple[int, str]]:
        return [
            (kind, _with_check_digit(value) if kind == CARD else value)
            for value in sample_values(_LIST_ITEM_FORMATS[kind], count)
        ]

    kind = rng.choice([CARD, PHONE])
    draw = rng.random()
    length = rng.randint(3, 5)
    if draw < 0.4:
        return rng.choice([CUES[kind], None]), sample_unambiguous(length)
    if draw < 0.65:
        before, after = (
            (
                None,
                *sample_values(_CARD_ADJACENT_FORMATS + "|N####|N#####|N#########", 1),
            )
            for _ in range(2)
        )
        return rng.choice([NEGATIVE_CUES, None]), [
            before,
            *sample_unambiguous(1),
            after,
        ]
    if draw < 0.75:
        return CUES[kind], [
            (kind, value) for value in sample_values(_AMBIGUOUS_FORMATS[kind], length)
        ]
    negatives = (
        sample_values(_AMBIGUOUS_FORMATS[PHONE], length)
        if draw < 0.82
        else sample_values(_TABLE_CELL_FORMATS, 2 * length)
    )
    return rng.choice([NEGATIVE_CUES, None, None]), [
        (None, value) for value in negatives
    ]


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randint(2, 9),
        "O": lambda: rng.randrange(256),
        "H": lambda: f"{rng.randrange(1 << 16):x}",
        "Y": lambda: rng.randint(1900, 2040),
        "M": lambda: f"{rng.randint(1, 12):02d}",
        "D": lambda: f"{rng.randint(1, 28):02d}",
        "W": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))),
        "T": lambda: rng.choice(TOP_LEVEL_DOMAINS),
    }
    return "".join(
        str(generators[char]()) if char in generators else char for char in template
    )


def _with_check_digit(card: str) -> str:
    return next(
        card[:-1] + digit
        for digit in "0123456789"
        if passes_luhn("".join(find_digit_groups(card[:-1])) + digit)
    )
