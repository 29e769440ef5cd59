"""Synthetic training examples for the PII model: random values embedded in corpus text.

No table has PII labels, and real values should not leak into a model. Values are therefore
generated in common formats, along with similar-looking non-PII values as hard negatives.
"""

import random
import re
from collections.abc import Sequence

from tallyboard.llm.segments import Entity, luhn_sum

# Template placeholders: # is a digit, % a nonzero digit, & a hex digit, ! a Luhn check digit, <o> an
# octet (0-255), <x> an invalid octet (256-999), <w> a word and <d> a top-level domain.
PII_TEMPLATES = {
    "email": (
        "<w>@<w>.<d>",
        "<w>.<w>@<w>.<d>",
        "<w>.##@<w>#.<w>.<d>",
        "<w>_<w>##@<w>-<w>.<d>",
        "<w>+<w>@<w>.<w>.<d>",
        "<w> @ <w>.<d>",
        "<w>(at)<w>.<d>",
        "<w>[at]<w>[dot]<d>",
        "<w> [at] <w> [dot] <d>",
        "<w>.<w> [at] <w> [dot] <d>",
        "<w> (at) <w> (dot) <d>",
        "<w> at <w> dot <d>",
    ),
    "ip": (
        "<o>.<o>.<o>.<o>",
        "<o>.<o>.#.#",
        "<o>[.]<o>[.]<o>[.]<o>",
        "&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
        "&&&&:&&&::&&&&:&&&:&&&&",
    ),
    "card": (
        "%##############!",
        "%### #### #### ###!",
        "%###-####-####-###!",
        "3### ###### ####!",
        # A mistyped number fails the Luhn check but still exposes most of the card number.
        "################",
        "%### #### #### ####",
        "%###-####-####-####",
    ),
    "phone": (
        "+% (###) ###-####",
        "+%# ## #### ####",
        "+%-%##-###-####",
        "+%##########",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "1-%##-###-####",
        "0%# #### ####",
        "0% ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
}

NON_PII_TEMPLATES = (
    *(
        "#" * length
        for length in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 20, 24)
    ),
    *("&" * length for length in (7, 32, 40)),
    "#.#",
    "#.##.#",
    "<o>.<o>.<o>",
    "<x>.<o>.<o>.<o>",
    "<o>.<o>.<x>.<o>",
    "<o>.<o>.<o>.<x>",
    "%##.##",
    "%,###,###",
    "%##.###.###",
    "%## ### ###",
    "%#.######",
    "20##-##-##",
    "##-##-20##",
    "##/##/20##",
    "##.##.20##",
    "20##-##-## ##:##:##",
    "19##-20##",
    "%##-%##",
    "(20##)",
    "[%#]",
    "+%#",
    "%# %# %# %# %#",
    "19## 19## 20##",
    "978-#-###-#####-#",
    "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    "@<w>",
    "<w> @ <w>",
    "<w>@#.#.#",
    "<w> at <w>",
    "at <w>.<d>",
    "<w> dot <w>",
    "<w>#.<w>.<d>",
)

DOMAIN_SUFFIXES = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "co.uk")

# Punctuation and markup that may surround a value.
CONTEXT_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    "{}.",
    "{},",
    "{}!!",
    "({})",
    '"{}"',
    "<{}>",
    "{} |",
    "**{}**",
)

_PLACEHOLDER_PATTERN = re.compile(r"<[oxwd]>|[#%&]")


def generate_examples(
    phrases: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Entity]]]:
    """Generate short texts with entities, labelled by 1-based position in :data:`PII_TEMPLATES`.

    Only alphabetic words from ``phrases`` are used, which excludes any PII values they contain.
    """
    rng = random.Random(seed)
    alpha_words = (
        [word for word in phrase.split() if word.rstrip(".,").isalpha()]
        for phrase in phrases
    )
    contexts = [words for words in alpha_words if words] or [["text"]]
    return [_generate_example(rng.choice(contexts), rng) for _ in range(count)]


def fill_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    """Generate a random value from a template."""
    choices = {
        "#": "0123456789",
        "%": "123456789",
        "&": "0123456789abcdef",
        "<o>": range(256),
        "<x>": range(256, 1000),
        "<w>": words,
        "<d>": DOMAIN_SUFFIXES,
    }
    value = _PLACEHOLDER_PATTERN.sub(
        lambda match: str(rng.choice(choices[match[0]])).rstrip(".,"), template
    )
    digits = re.sub("[^0-9]", "", value)
    return value.replace("!", str(-luhn_sum(f"{digits}0") % 10))


def _generate_example(words: list[str], rng: random.Random) -> tuple[str, list[Entity]]:
    def sample_context(max_words: int) -> str:
        offset = rng.randrange(len(words))
        return "".join(
            f"{word} " for word in words[offset : offset + rng.randint(0, max_words)]
        )

    positives = [
        (label, template)
        for label, templates in enumerate(PII_TEMPLATES.values(), 1)
        for template in templates
    ]
    text, entities = sample_context(6), []
    for _ in range(rng.randint(1, 2)):
        negative = 0, rng.choice(NON_PII_TEMPLATES)
        label, template = rng.choice(positives) if rng.random() < 0.5 else negative
        value = fill_template(template, words, rng)
        context_template = rng.choice(CONTEXT_TEMPLATES)
        if label:
            start = len(text) + context_template.index("{")
            entities.append((start, start + len(value), label))
        text += f"{context_template.format(value)} {sample_context(3)}"
    return text, entities
