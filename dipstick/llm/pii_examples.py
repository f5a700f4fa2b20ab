"""Synthetic annotated sentences for training the PII detector when no real annotations exist.

All names, numbers and keys are randomly generated and do not come from real people.
"""

import random
import string
from collections.abc import Iterator

from dipstick.llm.pii_candidates import (
    CANDIDATE_RECOGNIZERS,
    NON_PII_KEYWORDS,
    Span,
    iban_remainder,
    is_card_number,
)

Example = tuple[str, list[Span]]

_FILLER_WORDS = """
    about after and as at by for from here in is it my note of on our please see so the then this to was we
""".split()
_KEYWORDS_BY_KIND = {
    recognizer.kind: recognizer.cues.split() for recognizer in CANDIDATE_RECOGNIZERS
}


def generate_synthetic_examples(count: int = 3000, seed: int = 0) -> Iterator[Example]:
    """Yield annotated texts with two values each. About half the values are PII; the rest are hard negatives."""
    generator = _ExampleGenerator(seed)
    for _ in range(count):
        text, spans = "", []
        for _ in range(2):
            kind, prefix, value = (
                generator.personal()
                if generator.random() < 0.5
                else generator.harmless()
            )
            text += generator.filler() + prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + (
                '" '
                if prefix.endswith('"')
                else generator.choice([" ", " ", ", ", "\n"])
            )
        yield text + generator.filler(), spans


class _ExampleGenerator(random.Random):
    def filler(self) -> str:
        return "".join(
            f"{self.choice([self.choice(_FILLER_WORDS), self.word()])} "
            for _ in range(self.randrange(9))
        )

    def word(self) -> str:
        return self.drawn(string.ascii_lowercase, 3, 11)

    def drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def number(self, *templates: str) -> str:
        """Fill a random template, replacing each ``#`` with any digit and each ``%`` with a digit from 2 to 8."""
        alphabets = {"#": string.digits, "%": "2345678"}
        return "".join(
            self.choice(alphabets.get(char, char)) for char in self.choice(templates)
        )

    def card(self, valid: bool) -> str:
        templates = [
            "%###############",
            "%##############",
            "%###.####.####.####",
            "%### #### #### ####",
        ]
        while is_card_number(value := self.number(*templates)) != valid:
            pass
        return value

    def iban(self) -> str:
        country = self.choice(["DE", "ES", "FR", "NL"])
        account = self.number(" ####" * 4 + " ##", " ####" * 5, "#" * 18)
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"

    def date(self) -> str:
        return self.number("1#/0%/19##", "%.%.19##", "19##-0%-1#", "0%-1#-200#")

    def hexadecimal(self) -> str:
        return self.drawn("0123456789abcdef", 16, 64)

    def personal(self) -> tuple[str, str, str]:
        """Return a PII sample as ``(kind, prefix, value)``. Ambiguous values always get a context keyword."""
        key_chars = string.ascii_letters + string.digits
        at, dot = self.choice(
            [(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "."), (" AT ", " DOT ")]
        )
        kind, needs_keyword, generate_value = self.choice(
            [
                (
                    "mailbox",
                    False,
                    lambda: f"{self.word()}{at}{self.word()}{dot}{self.choice(['com', 'org', 'de'])}",
                ),
                (
                    "host",
                    False,
                    lambda: self.number(
                        "2001:db8::%#a#", "2001:db8:%a:#f#:%:e#:##:%b#", "fe80::%c#:##d"
                    ),
                ),
                ("pan", False, lambda: self.card(valid=True)),
                (
                    "telephone",
                    False,
                    lambda: self.number(
                        "(%##) 555-####", "%##-555-####", "+1 (%##) 555-####"
                    ),
                ),
                (
                    "telephone",
                    False,
                    lambda: self.number(
                        "0% ## ## ## ##", "0%# #######", "%##.555.####"
                    ),
                ),
                (
                    "telephone",
                    True,
                    lambda: self.number("555-####", "%##555####", "%## ### ###"),
                ),
                ("ssn", False, lambda: self.number("1##-%#-###%")),
                ("ssn", True, lambda: self.number("%########", "%## ## ####")),
                ("iban", False, self.iban),
                ("birthdate", True, self.date),
                (
                    "secret",
                    False,
                    lambda: "AKIA"
                    + self.drawn(string.ascii_uppercase + "234567", 16, 16),
                ),
                (
                    "secret",
                    False,
                    lambda: self.number("ghp_#", "sk-#", "xoxb-#")
                    + self.drawn(key_chars, 20, 40),
                ),
                ("secret", True, self.hexadecimal),
                (
                    "secret",
                    True,
                    lambda: self.drawn(key_chars + "!#$", 5, 24)
                    + self.number("#", "##!"),
                ),
                ("secret", True, lambda: self.word() + self.number("###", "19##")),
            ]
        )
        if not needs_keyword and self.random() < 0.6:
            return kind, "", generate_value()
        separators = (
            ["=", " = ", ": ", ' = "', '="']
            if kind == "secret"
            else [" ", ": ", " is ", " number "]
        )
        return (
            kind,
            self.choice(_KEYWORDS_BY_KIND[kind]) + self.choice(separators),
            generate_value(),
        )

    def harmless(self) -> tuple[None, str, str]:
        """Return a hard negative, a value that only resembles PII, as ``(None, prefix, value)``."""
        if self.random() < 0.1:
            return (
                None,
                self.choice(_KEYWORDS_BY_KIND["secret"]) + ": ",
                self.choice([self.word(), "[SECRET]", "********"]),
            )
        generate_value = self.choice(
            [
                self.date,
                self.hexadecimal,
                self.word,
                lambda: self.card(valid=False),
                lambda: self.number(
                    "19##-20##",
                    "%## ### ###",
                    "%#.######",
                    "%########",
                    "%#########",
                    "%##-####",
                ),
                lambda: self.number(
                    "978-#-##-######-#",
                    "1#:%#:%#",
                    "%.##.####",
                    "## ## ## ## ## ##",
                    "%## ## ####",
                ),
                lambda: self.number(
                    "AB## #### #### ####",
                    "XY################",
                    "% ### ###",
                    "%#.## %#.## %#.##",
                ),
                lambda: f"{self.word()}{self.choice('-_/')}{self.word()}{self.number('-20##', '_v#', '/##')}",
                lambda: self.drawn(string.ascii_uppercase, 20, 20),
                lambda: f"{self.word()} at the dot {self.word()}",
            ]
        )
        keyword = self.choice([self.choice(NON_PII_KEYWORDS), self.word(), ""])
        return (
            None,
            keyword and keyword + self.choice([" ", ": ", "=", ' = "']),
            generate_value(),
        )
