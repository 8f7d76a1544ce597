"""Synthetic training data for the PII detector, for corpora without annotations.

Fake values of every PII type, along with similar-looking hard negatives, are injected into snippets of
the corpus. None of the values come from a real person.
"""

import ipaddress
import random
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substr, xxhash64

from footfall.llm.batches import sanitize_text
from footfall.llm.pii_candidates import (
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    iban_remainder,
    is_card,
)
from footfall.operators.bounded import (
    bounded_sample,
    uniform_hash,
    create_local_dataframe,
)

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)
SNIPPET_CHARS = 120

# Template placeholders: # digit, % digit 2-9, ^ uppercase letter, & hex digit, ~ word, ! integer 0-255.
PII_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~##@~.org",
        "~é~@~.fr",
        "~@~ü~.de",
        "~ at ~ dot com",
        "~.~ [at] ~ [dot] org",
        "~(at)~.net",
        "~ @ ~.com",
        "~ AT ~ DOT edu",
        "~[at]~[.]com",
    ),
    "ip": (
        "!.!.!.!",
        "![.]![.]![.]!",
        "!.!.![.]!",
        "2&&&:&&&:&&&&:&&:&&&&:&&&&:&&&:&&&&",
        "2&&&:&&&:0:0:0:0:&&:&&&&",
        "2&&&:&&&&:&&&:0:0:0:0:&",
        "fe80:0:0:0:&&&&:&&&&:&&&&:&&&&",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "6011 #### #### ####",
    ),
    "phone": (
        "+1 (%##) %##-####",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "+%# ### #######",
        "0%## ### ####",
        "0% ## ## ## ##",
        "0%#/########",
        "+%#/###/#######",
    ),
    "ssn": ("1##-%#-%###", "5##-%#-%###", "0%#-%#-%###"),
    "iban": (
        "DE00####################",
        "GB00 ^^^^ #### #### #### ##",
        "FR00 #### #### #### #### #### ###",
    ),
}

# These formats count as PII only when preceded by a context keyword.
KEYWORD_REQUIRED_TEMPLATES = {
    "phone": ("%#########", "%##-####", "%## %## ####", "0##########"),
    "ssn": ("1##%#%###", "4## %# %###"),
}

CARD_EXPIRY = ("", "", "0#/2# ", "1# 2# ", "### ")

HARD_NEGATIVE_TEMPLATES = (
    "#######",
    "########",
    "#########",
    "##########",
    "###########",
    "############",
    "#############",
    "%##-####",
    "9###############",
    "1### #### #### ####",
    "4### #### #### ####",
    "### ## ####",
    "### ### ####",
    "## ### ###",
    "20##-0#-1#",
    "20##-0#-2# 1#:##:##",
    "1#.0#.20##",
    "0#/2#/19##",
    "19##-20##",
    "19## 19## 20## 20##",
    "(19##) ###-###",
    "#.###.###",
    "###.######",
    "##.#######",
    "### ### ###",
    "# ### ### ###",
    "## ## # ### ## #",
    "#####-####",
    "978-#-###-#####-#",
    "#-###-#####-#",
    "##.#.#####.####",
    "&&:&&:&&:&&:&&:&&",
    "&&&&&&&&-####-####-####-&&&&&&&&&&&&",
    "^^##^^^^####^^##",
    "^^################",
    "~ at ~.com",
    "~ at ~.~",
    "&&&::&&&",
    "####-####",
    "######/##",
)

# Opening and closing delimiters placed around a value.
DELIMITER_PAIRS = [("", " ")] * 6 + [
    ("", ". "),
    ("", ", "),
    ("", "\n"),
    ("(", ") "),
    ('"', '" '),
]


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` short texts with injected PII annotated in ``spans``, as input for ``fit_detector``.

    Snippets come from a sample of ``count`` documents. Digits and at signs are stripped so that no
    real PII is left unlabelled. Empty input produces values with no surrounding corpus text.
    """
    start = (
        pmod(
            xxhash64(lit(seed), "text"),
            greatest(length("text") - SNIPPET_CHARS, lit(1)),
        )
        + 1
    )
    doc_snippets = docs.select(
        "doc_id", substr(sanitize_text(), start, lit(SNIPPET_CHARS)).alias("snippet")
    )
    sample = bounded_sample(doc_snippets, count, uniform_hash(lit(seed), "doc_id"))
    snippets = sorted(
        re.sub("[0-9@]", "", row.snippet) for row in sample.collect()
    ) or [""]
    rng = random.Random(seed)
    return create_local_dataframe(
        docs.sparkSession,
        [_inject_values(rng, rng.choice(snippets)) for _ in range(count)],
        ANNOTATED_SCHEMA,
    )


def _inject_values(
    rng: random.Random, snippet: str
) -> tuple[str, list[tuple[str, int, int]]]:
    """Insert one value, or occasionally two adjacent values, into the snippet. Return the text and its PII spans."""
    words = snippet.split(" ")
    insert_index = rng.randint(0, len(words))
    text = " ".join([*words[:insert_index], ""])
    spans = []
    for _ in range(rng.choice((1, 1, 1, 2))):
        pii_type, keyword, value = (
            _generate_pii_value(rng)
            if rng.random() < 0.45
            else _generate_negative_value(rng)
        )
        opening, closing = rng.choice(DELIMITER_PAIRS)
        text += (
            keyword and keyword + rng.choice((" ", ": ", " is ", " me on ", " number "))
        ) + opening
        spans += [(pii_type, len(text), len(text) + len(value))] if pii_type else []
        text += (
            value
            + closing
            + (
                _fill_template(rng, rng.choice(CARD_EXPIRY))
                if pii_type == "card"
                else ""
            )
        )
    return text + " ".join(words[insert_index:]), spans


def _generate_pii_value(rng: random.Random) -> tuple[str, str, str]:
    templates = KEYWORD_REQUIRED_TEMPLATES if rng.random() < 0.15 else PII_TEMPLATES
    pii_type, template = rng.choice(
        [
            (pii_type, template)
            for pii_type in templates
            for template in templates[pii_type]
        ]
    )
    value = _fill_template(rng, template)
    if pii_type == "card":
        value = next(
            value[:-1] + check_digit
            for check_digit in digits
            if is_card(value[:-1] + check_digit)
        )
    elif pii_type == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    elif pii_type == "ip" and ":" in value:
        value = ipaddress.IPv6Address(value).compressed
    return (
        pii_type,
        (
            rng.choice(CONTEXT_KEYWORDS[pii_type])
            if templates is KEYWORD_REQUIRED_TEMPLATES or rng.random() < 0.4
            else ""
        ),
        value,
    )


def _generate_negative_value(rng: random.Random) -> tuple[None, str, str]:
    keyword = rng.choice(NEGATIVE_KEYWORDS) if rng.random() < 0.4 else ""
    template = rng.choice(HARD_NEGATIVE_TEMPLATES)
    while is_card(value := _fill_template(rng, template)):
        continue
    return None, keyword, value


def _fill_template(rng: random.Random, template: str) -> str:
    choices = {
        "#": digits,
        "%": digits[2:],
        "^": ascii_uppercase,
        "&": digits + "abcdef",
        "!": range(256),
    }

    def expand_placeholder(character: str) -> str:
        if character == "~":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        return str(rng.choice(choices.get(character, character)))

    return "".join(map(expand_placeholder, template))
