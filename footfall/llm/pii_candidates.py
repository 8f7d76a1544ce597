"""Candidate span generation and feature extraction for PII detection."""

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban")

# Keywords before a span that suggest its PII type, and negative keywords that suggest it is not PII.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client", "server", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "tarjeta", "carte"),
    "phone": (
        "phone",
        "call",
        "tel",
        "mobile",
        "fax",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "cuenta", "compte"),
}
NEGATIVE_KEYWORDS = (
    "order",
    "invoice",
    "version",
    "isbn",
    "serial",
    "sku",
    "tracking",
    "build",
    "ticket",
    "total",
    "time",
)
CONTEXT_CHARS = 32

_NOT_DIGIT = regex.compile("[^0-9]")
_LETTERS = regex.compile(r"\p{L}+")
_GROUP = regex.compile(r"\w+")
_NUMBER_BEFORE = regex.compile(r"[0-9][ ().:/-]{0,2}\Z")
_NUMBER_AFTER = regex.compile(r"[ ().:/-]{0,2}[0-9]")
_DATE = regex.compile(
    r"\b(?:(?:19|20)[0-9]{2}[./-][01][0-9][./-]|[0-3][0-9][./-][0-3][0-9][./-](?:19|20)[0-9]{2})"
)


class Span(NamedTuple):
    """A character range ``[start, end)`` in a text. ``certain`` spans are identifiable as PII by format alone."""

    kind: str
    start: int
    end: int
    certain: bool = False


def extract_digits(value: str) -> str:
    return _NOT_DIGIT.sub("", value)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def is_card(value: str) -> bool:
    return 14 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


def _has_valid_octets(value: str) -> bool:
    return all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in _NOT_DIGIT.split(value)
    )


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _is_ssn(value: str) -> bool:
    digits = extract_digits(value)
    return (
        "000" < digits[:3] < "900"
        and digits[:3] != "666"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from ``pattern``. ``hint`` is a cheaper prefilter regex that every match implies.

    A ``certain`` generator takes the leftmost non-overlapping matches and drops those that fail
    ``valid``. Other generators emit overlapping matches from every start offset and use validity only as a feature.
    """

    kind: str
    hint: str
    pattern: str
    valid: Callable[[str], bool] = bool
    certain: bool = False


_MANY_DIGITS = r"[0-9](?:[^0-9A-Za-z]{0,3}[0-9]){6}"
_AT = r"(?: ?[\[({<](?i:at|@)[\])}>] ?| (?i:at) | ?[@＠] ?)"
_DOT = r"(?: ?[\[({<](?i:dot|\.)[\])}>] ?| (?i:dot) |\.)"
_EMAIL_NAME_PART = r"[\w%+-]{1,64}+"
_SEPARATOR = r"[ ./\xa0‐-–-]"

# After a failed match, (*SKIP) resumes past the characters already consumed, which keeps the search linear.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=True,
    ),
    CandidateGenerator(
        "ip",
        r"\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        certain=True,
    ),
    CandidateGenerator(
        "card", _MANY_DIGITS, r"[0-9](?:[ -]?[0-9])++", is_card, certain=True
    ),
    CandidateGenerator(
        "phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, certain=True
    ),
    CandidateGenerator(
        "email",
        r"(?i)[@＠]|[\[({<](?:at|dot|\.)[\])}>]| dot ",
        rf"(?<![\w%+-]){_EMAIL_NAME_PART}(?:{_DOT}{_EMAIL_NAME_PART}){{0,3}}{_AT}(?:[\w-]{{1,63}}+{_DOT}){{1,4}}\pL{{2,24}}\b",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9] ?[\[({<]|[0-9] (?i:dot)",
        rf"\b[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}\b",
        _has_valid_octets,
    ),
    CandidateGenerator(
        "ip",
        "(?i):[0-9a-f]{0,4}:",
        r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])",
        _is_ipv6,
    ),
    CandidateGenerator(
        "card",
        _MANY_DIGITS,
        rf"\b[0-9]{{4}}({_SEPARATOR}?)(?:[0-9]{{4}}\1){{2}}[0-9]{{4}}\b",
        is_card,
    ),
    CandidateGenerator(
        "card",
        _MANY_DIGITS,
        rf"\b[0-9]{{4}}({_SEPARATOR}?)[0-9]{{6}}\1[0-9]{{4,5}}\b",
        is_card,
    ),
    CandidateGenerator(
        "phone",
        _MANY_DIGITS,
        rf"(?<!\w)[+(]?[0-9](?:\)?{_SEPARATOR}?\(?[0-9]){{6,14}}\b",
        _is_phone,
    ),
    CandidateGenerator(
        "phone",
        _MANY_DIGITS,
        rf"(?<!\w)(?:\+1{_SEPARATOR}?)?\(?[0-9]{{3}}\)?{_SEPARATOR}[0-9]{{3}}{_SEPARATOR}[0-9]{{4}}\b",
    ),
    CandidateGenerator(
        "ssn", _MANY_DIGITS, r"\b[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}\b", _is_ssn
    ),
    CandidateGenerator(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        lambda value: iban_remainder(value) == 1,
    ),
)


def generate_candidates(texts: pa.Array) -> Iterator[tuple[int, Span, list[float]]]:
    """Yield the text index, span and features of every candidate from every generator."""
    hints = {generator.hint for generator in CANDIDATE_GENERATORS}
    text_ids_by_hint = {
        hint: np.flatnonzero(pc.match_substring_regex(texts, hint)).tolist()
        for hint in hints
    }
    for generator in CANDIDATE_GENERATORS:
        pattern = regex.compile(generator.pattern)
        for text_id in text_ids_by_hint[generator.hint]:
            text = texts[text_id].as_py()
            for match in pattern.finditer(text, overlapped=not generator.certain):
                if (is_valid := generator.valid(match[0])) or not generator.certain:
                    span = Span(generator.kind, *match.span(), generator.certain)
                    generator_one_hot = [
                        generator is other for other in CANDIDATE_GENERATORS
                    ]
                    yield text_id, span, [
                        *generator_one_hot,
                        is_valid,
                        *_format_features(match[0]),
                        *_context_features(text, span),
                    ]


def _format_features(value: str) -> list[float]:
    digits = extract_digits(value)
    group_lengths = list(map(len, _GROUP.findall(value))) or [0]
    return [
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or -1),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *map(value.count, " .-/+[@"),
        value.count("(") - value.count(")"),
        value.lower().count("dot"),
        bool(_DATE.search(value)),
    ]


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    preceding_words = set(_LETTERS.findall(before.lower())[-4:])
    return [
        not preceding_words.isdisjoint(CONTEXT_KEYWORDS[span.kind]),
        not preceding_words.isdisjoint(NEGATIVE_KEYWORDS),
        bool(_NUMBER_BEFORE.search(before)),
        bool(_NUMBER_AFTER.match(after)),
        before[-1:] in ("", " ", "\t", "\n"),
        after[:1] in ("", " ", "\t", "\n"),
        before.endswith(tuple("#$€£/_.+-")),
        after[:1] in tuple("./_:-") and after[1:2].isalnum(),
    ]
