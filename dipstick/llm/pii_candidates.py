"""Deterministic PII recognizers, high-recall candidate recognizers and candidate feature extraction."""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class Span(NamedTuple):
    """A text span from ``start`` (inclusive) to ``end`` (exclusive), measured in code points."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return re.sub("[^0-9]", "", value)


def is_card_number(value: str) -> bool:
    """Return whether ``value`` has 13 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the ISO 7064 mod-97 remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_ipv4(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _compile_fullmatch(pattern: str) -> Callable[[str], object]:
    return re.compile(pattern).fullmatch


@dataclass(frozen=True)
class PatternRecognizer:
    """Regex recognizer for one PII kind. ``pattern`` must behave the same in Python and in the RE2 prefilter.

    ``well_formed`` validates a match, or its ``span`` group if present. ``cues`` lists context keywords.
    ``not_after`` is a character class that cannot precede a match unless it starts where the previous one
    ended. This lookbehind avoids restarting the search at every character of a long run.
    """

    kind: str
    pattern: str
    well_formed: Callable[[str], object] = bool
    cues: str = ""
    not_after: str = ""
    overlapping: bool = False
    shortest: int = 1

    @cached_property
    def _searches(self) -> tuple[re.Pattern, re.Pattern]:
        lookbehind = f"(?<!{self.not_after})" if self.not_after else ""
        return re.compile(self.pattern, re.ASCII), re.compile(
            f"{lookbehind}(?:{self.pattern})", re.ASCII
        )

    def spans(self, text: str) -> Iterator[Span]:
        """Yield matching spans from left to right, including overlapping matches if ``overlapping`` is set."""
        base_regex, lookbehind_regex = self._searches
        position = 0
        while match := base_regex.match(text, position) or lookbehind_regex.search(
            text, position
        ):
            start, end = match.span("span" if "span" in base_regex.groupindex else 0)
            if end - start >= self.shortest:
                yield Span(self.kind, start, end)
            position = match.start() + 1 if self.overlapping else match.end()


# Well-formed matches from these recognizers are always treated as PII.
DETERMINISTIC_RECOGNIZERS = (
    PatternRecognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        not_after="[A-Za-z0-9._%+-]",
    ),
    PatternRecognizer("ip", r"[0-9]+(?:\.[0-9]+){3}", _is_ipv4, not_after="[0-9]"),
    PatternRecognizer("card", r"[0-9](?:[\x20-]?[0-9])+", is_card_number, shortest=13),
    PatternRecognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
)

_SECRET_KEYWORDS = "apikey auth bearer clave contraseña key passe passwd password passwort pwd secret token"
_HAS_LETTER_AND_DIGIT = _compile_fullmatch(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z]).*")

# Matches from these recognizers are only candidates, to be scored by the boosted trees.
CANDIDATE_RECOGNIZERS = (
    PatternRecognizer(
        "mailbox",
        r"(?i:\b[\w.+-]{1,40}(?: ?[\[(]at[\])] ?[\w.-]{0,40}\w| at [\w-]{1,40} dot \w+)"
        r"(?:(?: ?[\[(]dot[\])] ?| dot )\w+)*)",
        _compile_fullmatch(r"(?i).*(\.|dot\W+)(com|de|edu|es|fr|gov|io|net|org|uk)"),
        "contact correo courriel email mail write",
    ),
    PatternRecognizer(
        "host",
        r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b",
        _is_ipv6,
        "address client host ip login",
    ),
    PatternRecognizer(
        "pan",
        r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ ./-][0-9]{4}){3})\b",
        is_card_number,
        "amex card carte karte mastercard tarjeta visa",
        overlapping=True,
    ),
    PatternRecognizer(
        "telephone",
        r"(?:\+|\(|\b)[0-9]{1,5}(?:[ ()./-]{1,2}[0-9]{2,8}){1,4}\b|\b[0-9]{9,11}\b",
        _compile_fullmatch(
            r"(\+?1[ .-])?\(?[2-9][0-9]{2}(\) |[.-])[0-9]{3}[.-][0-9]{4}|0[1-9]([ ./-]?[0-9]){8,9}"
        ),
        "call fax handy mobile móvil phone tel telefon teléfono téléphone",
        overlapping=True,
        shortest=8,
    ),
    PatternRecognizer(
        "ssn",
        r"\b[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b",
        _compile_fullmatch(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
        "security social ssn taxpayer",
    ),
    PatternRecognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        lambda value: iban_remainder(value) == 1,
        "account bank compte cuenta iban konto",
    ),
    PatternRecognizer(
        "birthdate",
        r"\b(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][12][0-9]{3}|[12][0-9]{3}-[0-9]{2}-[0-9]{2})\b",
        cues="birth birthday born dob geboren nacimiento naissance",
    ),
    PatternRecognizer(
        "secret",
        r"\w[\x22']? ?[=:] ?[\x22']?(?P<span>[^\x00-\x20\x22',;]{6,})",
        _HAS_LETTER_AND_DIGIT,
        _SECRET_KEYWORDS,
    ),
    PatternRecognizer(
        "secret",
        r"\b[A-Za-z+/_-]{0,40}[0-9][\w+/-]*={0,2}|\b[A-Z]{20}\b",
        # Documented prefixes of common access key formats.
        _compile_fullmatch(r"(AKIA|ASIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-).*"),
        _SECRET_KEYWORDS,
        shortest=16,
    ),
)

PII_KINDS = tuple(
    dict.fromkeys(
        recognizer.kind
        for recognizer in DETERMINISTIC_RECOGNIZERS + CANDIDATE_RECOGNIZERS
    )
)

# Context keywords suggesting that the number or code that follows is not PII.
NON_PII_KEYWORDS = """
    build checksum commit hash invoice isbn order page part published released serial sha total tracking version
""".split()

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 5
_LETTERS = re.compile(r"[^\W\d_]+")
_NUMBER_BEFORE = re.compile(r"(?:[0-9][ ()./-]{0,2}|[(+])\Z")
_NUMBER_AFTER = re.compile(r"[ ./-]?[0-9]")


def candidate_features(
    text: str, span: Span, recognizer: PatternRecognizer
) -> list[float]:
    """Build a span's feature vector from its recognizer (one-hot encoded), format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    char_counts = Counter(value)
    context_words = _LETTERS.findall(left_context.lower())[: -_CONTEXT_WORDS - 1 : -1]

    def char_fraction(predicate: Callable[[str], bool]) -> float:
        return sum(
            count for character, count in char_counts.items() if predicate(character)
        ) / len(value)

    def keyword_distance(keywords: list[str]) -> int:
        return next(
            (index for index, word in enumerate(context_words) if word in keywords),
            _CONTEXT_WORDS,
        )

    return [
        *(recognizer is other for other in CANDIDATE_RECOGNIZERS),
        bool(recognizer.well_formed(value)),
        len(value),
        len(extract_digits(value)),
        char_fraction(str.isupper),
        char_fraction(str.islower),
        char_fraction(str.isalnum),
        -sum(count * math.log2(count / len(value)) for count in char_counts.values())
        / len(value),
        keyword_distance(recognizer.cues.split()),
        keyword_distance(NON_PII_KEYWORDS),
        bool(_NUMBER_BEFORE.search(left_context)),
        bool(_NUMBER_AFTER.match(text, span.end)),
    ]
