"""Generate labelled training examples by inserting synthetic personal data into unlabelled texts.

Each surrogate value appears once with a context cue, such as a title, and is repeated without one.
Decoys are negative examples with the same format and frequency, but never appear with a cue. Only
the skip edges can distinguish the two. All pattern matches are labelled as well.
"""

from __future__ import annotations

import re
import string
from random import Random
from typing import NamedTuple

from methylgrid.llm.personal_data.patterns import Span, luhn_checksum, match_patterns

# Context cues for each kind, in English, German, French and Spanish.
_CUE_TEMPLATES = {
    "name": (
        *("Dr. {}", "Mr. {}", "Mrs. {}", "Ms. {}", "Prof. {}", "Dear {},", "Name: {}"),
        *(
            "my name is {}",
            "signed by {}",
            "Herr {}",
            "Frau {}",
            "Monsieur {}",
            "Madame {}",
        ),
        *("Señor {}", "Señora {}"),
    ),
    "phone": (
        "call {}",
        "phone {}",
        "Phone: {}",
        "Tel. {}",
        "Tel: {}",
        "fax {}",
        "mobile {}",
    ),
    "card": ("card {}", "card number {}", "Visa {}", "Mastercard {}"),
    "email": ("{}",),
    "ip": ("{}",),
}
_KINDS = ("name", "name", "name", "name", "phone", "phone", "card", "email", "ip")
_DECOY_KINDS = ("name", "name", "name", "phone", "card")
_NEUTRAL_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    "{},",
    "{}.",
    "is {}",
    "by {}",
    "in {}",
    "number {}",
)
_PHONE_FORMATS = (
    "###-####",
    "###-###-####",
    "(###) ###-####",
    "###.###.####",
    "0### #######",
)
_MAX_REPEATS = 4
# Fraction of texts that also get a run of capitalised words that is not a name.
_HEADING_PROBABILITY = 0.2


class LabelledExample(NamedTuple):
    """A text and the spans of all personal data in it."""

    text: str
    spans: list[Span]


def insert_surrogates(text: str, rng: Random) -> LabelledExample:
    """Insert two synthetic personal data values and several decoys between the words of ``text``."""
    mentions = []
    for kind in rng.choices(_KINDS, k=2):
        value = _generate_surrogate(kind, rng)
        mentions.append((rng.choice(_CUE_TEMPLATES[kind]), value, kind))
        mentions += _generate_repeat_mentions(value, kind, kind, rng)
    for kind in rng.choices(_DECOY_KINDS, k=4):
        value = _generate_surrogate(kind, rng)
        # A decoy that matches a pattern counts as personal data, and so do its repeat mentions.
        label = kind if match_patterns(value) else None
        mentions.append((rng.choice(_NEUTRAL_TEMPLATES), value, label))
        mentions += _generate_repeat_mentions(value, kind, label, rng)
    if rng.random() < _HEADING_PROBABILITY:
        heading = " ".join(_generate_surrogate("name", rng) for _ in range(3))
        mentions.append(("{}", heading, None))

    parts = [("{}", word, None) for word in text.split()]
    for mention in mentions:
        parts.insert(rng.randint(0, len(parts)), mention)
    augmented_text, spans = "", []
    for template, value, label in parts:
        start = len(augmented_text) + template.index("{}")
        augmented_text += template.format(value) + " "
        if label:
            spans.append(Span(label, start, start + len(value)))
    return LabelledExample(augmented_text, spans + match_patterns(augmented_text))


def _generate_repeat_mentions(
    value: str, kind: str, label: str | None, rng: Random
) -> list[tuple[str, str, str | None]]:
    """Generate repeat mentions of ``value``, using only the last token of a name or phone number."""
    short_form = value.split()[-1] if kind in ("name", "phone") else value
    # Lowercase every third mention so the CRF also learns to use skip edges to lowercase words.
    n_repeats = rng.randint(0, _MAX_REPEATS)
    variants = [
        short_form.lower() if i % 3 == 2 else short_form for i in range(n_repeats)
    ]
    return [(rng.choice(_NEUTRAL_TEMPLATES), variant, label) for variant in variants]


def _generate_surrogate(kind: str, rng: Random) -> str:
    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))

    def fill_digits(template: str) -> str:
        return re.sub("#", lambda _: rng.choice(string.digits), template)

    if kind == "name":
        return " ".join(random_word().title() for _ in range(rng.randint(1, 2)))
    if kind == "phone":
        return fill_digits(rng.choice(("", "", "+# ")) + rng.choice(_PHONE_FORMATS))
    if kind == "email":
        return f"{random_word()}{rng.choice(('@', '@', '[at]', '(at)'))}{random_word()}.example"
    if kind == "ip":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    card_number = fill_digits("#" * 15)
    card_number += rng.choice(
        (str(-luhn_checksum(f"{card_number}0") % 10), fill_digits("#"))
    )
    return rng.choice(("", "", "-", " ")).join(re.findall("....", card_number))
