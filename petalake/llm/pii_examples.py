"""Synthetic training sentences for the default PII model.

All names, numbers and keys are randomly generated, so the model never contains real personal data. Entities are
mixed with pseudo-words and hard negatives that resemble PII: prices, versions, titles and checksums.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator

from petalake.llm.pii_patterns import is_card_number

# A text and its entities as (kind, start, exclusive end), with offsets in code points.
Example = tuple[str, list[tuple[str, int, int]]]

# Template syntax: # is a digit, % a hex digit, ^ an uppercase letter, & an uppercase letter or digit, and * any letter
# or digit. Braces reference a key of _CHOICES, or generate a pseudo-word with {word} or {Word}.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_CHOICES = {
    "given": "Ahmed Alice Anna Carlos David Elena Emma Fatima Hans James Jane John Juan Laura Marie Mary Michael "
    "Olga Peter Pierre Priya Robert Sarah Sophie Thomas Wei",
    "month": "January February March April May June July August September October November December",
    "road": "Avenue Ave Boulevard Drive Lane Rd Road St Street Way",
    "via": "avenue avenida boulevard calle rue Calle",
    "tld": "com de edu es fr net org",
    "small": "a an and are as at be by for from he in is it of on only that the this to was with "
    "das der die für in mit und von zu de des du et la le les pour qui un con el en los para por que y",
}
_CARD_TEMPLATES = (
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
)
_ENTITY_TEMPLATES = {
    "address": (
        "## {Word} {road}",
        "### {Word} {road}",
        "#### {Word} {Word} {road}",
        "# {Word} {road}",
        "## {via} {Word}",
        "## {via} de la {Word}",
        "PO Box ####",
    ),
    "birth_date": (
        "##/##/19##",
        "19##-0#-1#",
        "##.0#.19##",
        "{month} ##, 19##",
        "## {month} 19##",
        "# {month} 200#",
    ),
    "card": _CARD_TEMPLATES,
    "email": (
        "{word}@{word}.{tld}",
        "{word}.{word}@{word}.{tld}",
        "{word}_##@{word}.{word}.{tld}",
        "{word}.##@{word}#.{word}.{tld}",
        "{word} [at] {word} [dot] {tld}",
        "{word}(at){word}(dot){tld}",
        "{word} (at) {word} (dot) {tld}",
    ),
    "iban": (
        "^^## #### #### #### #### ##",
        "^^## ^^^^ #### #### #### ##",
        "^^## #### #### #### #### #### ###",
    ),
    "ip": (
        "2001:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2001:db8:%%%%::%%%#",
        "fe80::%%%%:%%%%:%%%%:%%%#",
    ),
    "national_id": ("###-##-####",),
    "person": (
        "{given} {Word}",
        "{given} {Word}",
        "{given} ^. {Word}",
        "{given} van der {Word}",
        "{given} {Word}-{Word}",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## ### #######",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
    "secret": ("AKIA" + "&" * 16, "ghp_" + "*" * 36, "sk_live_" + "*" * 24),
}
# Templates that count as PII only when preceded by a cue.
_CUED_TEMPLATES = {
    "person": ("{Word}", "{Word} {Word}", "{given}"),
    "phone": ("###-####", "##########"),
    "secret": (
        "%" * 40,
        "%" * 32,
        "%" * 18,
        "%" * 12,
        "*" * 10,
        "*" * 24,
        "{word}##",
        "{Word}####",
    ),
}
_CUES = {
    "address": ("lives at ", "Address: ", "send it to "),
    "birth_date": ("born ", "born on ", "date of birth: ", "DOB: ", "geboren am "),
    "card": ("card ", "Visa ", ""),
    "email": ("Email: ", "write to ", "contact "),
    "iban": ("IBAN ", "IBAN: ", "account "),
    "ip": ("from ", "host "),
    "national_id": ("SSN ", "SSN: ", "social security number "),
    "person": (
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Mr ",
        "Prof. ",
        "my name is ",
        "Name: ",
        "Herr ",
        "Madame ",
        "Señor ",
    ),
    "phone": ("Phone: ", "Tel. ", "call ", "fax ", "mobile: "),
    "secret": tuple(
        name + separator
        for name in ("password", "passwd", "token", "secret", "api_key")
        for separator in ("=", " = ", ": ", '="', ' = "', ': "')
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "###",
    "19##",
    "#####",
    "##.##",
    "#,###",
    "$##.##",
    "#.#.#",
    "##:##",
    "19##-20##",
    "(19##)",
    "##-###",
    "on ##/##/20##",
    "20##-0#-1#",
    "{month} ##, 19##",
    "on ## {month} 19##",
    "page ###",
    "## {word}",
    "#. {Word}",
    "version #.#",
    "{Word} {Word}, Version #.#",
    "^^^ {Word} {Word} {Word}, version #",
    "^^ ^^-^^ #.#",
    "the ^^^ {Word}",
    "{Word}",
    "{Word} {Word}",
    "the {Word} {Word}",
    "{Word} {Word} {Word} {Word}",
    "{Word} | {Word} | {word}",
    "{Word}: {word}",
    "{word} = ##",
    '{word} = "{word}"',
    "({word})",
    "[#]",
    "{word}_{word}",
    "{Word}!! {Word}$$$",
    "commit " + "%" * 40,
    "checksum " + "%" * 32,
    "order ########",
    "ISBN 978-#-###-#####-#",
    "{word}{word}{word}",
    "{Word}{word}{word}",
    "^" * 21,
    "{Word}. {Word}. ^. {Word}",
    '"{Word}"',
    '"{Word} {Word}"',
    '"##{word}"',
    "(C) 20## {Word} {Word} {Word}",
    "date 19##-0#-1#",
    "{Word} {small} {Word} {Word}",
    # Card numbers with an invalid check digit, and IPv4-like strings, which are left to the range-checked pattern.
    *_CARD_TEMPLATES * 4,
    "###.##.###.##",
    "##.###.#.###",
    "###.###.###.###",
)
_SYLLABLES = [
    onset + vowel + coda
    for onset in (
        "",
        "b",
        "ch",
        "d",
        "f",
        "g",
        "h",
        "l",
        "m",
        "p",
        "qu",
        "r",
        "s",
        "st",
        "th",
        "v",
    )
    for vowel in ("a", "e", "e", "i", "o", "u", "ou", "é", "ü")
    for coda in ("", "", "n", "r", "s", "t")
]


def generate_examples(num_examples: int, seed: int = 0) -> Iterator[Example]:
    """Yield ``num_examples`` short texts with entities, hard negatives or both. Deterministic for a given seed."""
    rng = random.Random(seed)
    for _ in range(num_examples):
        noisy = rng.random() < 0.08
        text = _generate_filler_text(rng, noisy, capital=True)
        entities = []
        for _ in range(rng.randint(1, 2)):
            if rng.random() < 0.55:
                text += _generate_value(
                    rng.choice(_HARD_NEGATIVE_TEMPLATES), rng, is_card=False
                )
            else:
                kind = rng.choice([*_ENTITY_TEMPLATES, *_CUED_TEMPLATES, "secret"])
                cue = (
                    rng.choice(_CUES[kind])
                    if kind == "birth_date" or rng.random() < 0.55
                    else ""
                )
                templates = _ENTITY_TEMPLATES[kind] + (
                    _CUED_TEMPLATES.get(kind, ()) if cue else ()
                )
                value = _generate_value(
                    rng.choice(templates), rng, is_card=kind == "card"
                )
                entities.append((kind, len(text + cue), len(text + cue + value)))
                text += cue + value + '"' * cue.endswith('"')
            separator = rng.choice([" ", " ", " ", ", ", ". "])
            text += separator + _generate_filler_text(
                rng, noisy, capital=separator == ". "
            )
        yield text.rstrip(), entities


def augment_with_case_variants(examples: Iterable[Example]) -> Iterator[Example]:
    """Yield each example, plus variants with names and addresses uppercased or, after a cue, lowercased.

    Some texts without entities also get an uppercase variant, so the model does not learn that all caps implies a name.
    """
    for example_idx, (text, entities) in enumerate(examples):
        yield text, entities
        if not entities and example_idx % 4 == 0:
            yield text.upper(), entities
        for kind, start, end in entities:
            if kind in ("person", "address"):
                prefix = text[:start]
                value = text[start:end]
                suffix = text[end:]
                yield prefix + value.upper() + suffix, entities
                if prefix.endswith(_CUES[kind]) and " " in value:
                    yield prefix + value.lower() + suffix, entities


def _generate_filler_text(rng: random.Random, noisy: bool, capital: bool) -> str:
    """Generate up to five filler words. If ``noisy``, append a run of one symbol to each."""
    text = ""
    for _ in range(rng.randint(0, 5)):
        word = _fill_template(rng.choice(["{small}", "{word}"]), rng)
        word += noisy * rng.choice("!#$%&*?~") * rng.randint(1, 3)
        text += (word.capitalize() if capital else word) + rng.choice(
            [" "] * 6 + [", ", ". "]
        )
        capital = text.endswith(". ")
    return text


def _generate_value(template: str, rng: random.Random, is_card: bool) -> str:
    """Generate a value from ``template`` that is a valid card number if and only if ``is_card`` is true."""
    while is_card_number(value := _fill_template(template, rng)) != is_card:
        continue
    return value


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1] is None:
            return rng.choice(_ALPHABETS[match[0]])
        if match[1] in _CHOICES:
            return rng.choice(_CHOICES[match[1]].split())
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        return word.capitalize() if match[1] == "Word" else word

    return re.sub(r"\{(\w+)\}|[#%^&*]", fill_placeholder, template)
