"""Synthetic labelled sentences for bootstrapping a PII model until real labels are available.

All values come from a seeded random generator. The examples cover three cases: well-formed values are PII unless
the context indicates otherwise, loosely formatted values are PII only after a context keyword, and hard negatives
are never PII.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.reshape import create_small_df

NUM_EXAMPLES = 6000
LABELLED_SCHEMA = "text STRING, truth ARRAY<STRUCT<start: INT, end: INT, kind: STRING>>"

# In a template, # is a random digit. See ``_ExampleGenerator.part`` and ``.value`` for the placeholders in braces.
_WELL_FORMED_TEMPLATES = {
    "email": (
        "{w}.##@{w}.example",
        "{w} [at] {w} [dot] org",
        "{w}(at){w}.net",
        "{w}.{w} at {w} dot com",
    ),
    "ip": ("{o}.{o}.{o}.{o}", "2001:db8::{h}:{h}", "2001:db8:{h}:{h}:{h}:{h}:{h}:{h}"),
    "card": (
        "4##############{L}",
        "5### #### #### ###{L}",
        "4###-####-####-###{L}",
        "37## ###### ####{L}",
    ),
    "phone": (
        "+1 (###) 555-####",
        "+4# ### #######",
        "(###) 555-####",
        "###-555-####",
        "06 ## ## ## ##",
    ),
    "ssn": ("1##-1#-1###", "4##-7#-2###"),
    "iban": (
        "DE{C} #### #### #### #### ##",
        "ES{C}####################",
        "GB{C} BANK #### #### #### ##",
    ),
    "address": ("1## {W} Street", "2# {W} {W} Avenue", "4### {W} Rd"),
}
_LOOSE_FORMAT_TEMPLATES = {
    "card": ("4##############{X}", "5### #### #### ###{X}"),
    "phone": (
        "###555####",
        "555-####",
        "0## #######",
        "### ### ###",
        "0###/######",
        "### 555 ####",
    ),
    "ssn": ("2########", "3## ## ####"),
    "iban": ("DE00 #### #### #### #### ##",),
    "birthdate": ("{d}/{m}/19##", "{d}.{m}.19##", "200#-{m}-{d}"),
}
_HARD_NEGATIVE_TEMPLATES = (
    "##",
    "19##",
    "#####",
    "19##-20##",
    "## ## ##",
    "#.##.#",
    "###.##",
    "#.#########",
    "9##.###.#.##",
    "1#:3#:4#",
    "{h}:{h}:{h}",
    "+#.##",
    "+## ###",
    "9##-00-####",
    "978-#-###-#####-{X}",
    "16##########{X}",
    "A###-555-####-##",
    "{w} at {w}.{W} dot {w}",
    "2# {W} {W}",
    "AB00 CDEF GHIJ",
)
_PII_PREFIXES = {
    "email": ("Email:", "write to", "contact me under"),
    "ip": ("client", "logged in from", "IP"),
    "card": ("card number", "paid by Visa", "Kreditkarte:", "tarjeta"),
    "phone": ("call me on", "Tel.", "mobile:", "my phone number is", "Telefon"),
    "ssn": ("SSN:", "social security number", "tax id"),
    "iban": ("IBAN", "transfer it to", "Konto:"),
    "birthdate": ("born on", "DOB:", "date of birth", "geboren am"),
    "address": ("lives at", "home address:", "ship to"),
}
_NON_PII_PREFIXES = (
    "order",
    "invoice no.",
    "version",
    "serial number",
    "tracking:",
    "SKU",
    "part",
    "published",
    "ticket #",
)
_UNITS = ("USD", "bytes", "km", "views")
# Non-PII identifiers, such as order numbers, often share the formats of these kinds.
_AMBIGUOUS_KINDS = ("phone", "ssn")


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = NUM_EXAMPLES, seed: int = 42
) -> DataFrame:
    """Return ``num_examples`` rows of ``text`` and its ground-truth PII spans, ``truth``."""
    generator = _ExampleGenerator(seed)
    return create_small_df(
        spark, [generator.example() for _ in range(num_examples)], LABELLED_SCHEMA
    )


class _ExampleGenerator(random.Random):
    def example(self) -> tuple[str, list[dict]]:
        kind, prefix, template, suffix = self.case()
        before = f"{self.filler()} {prefix}".rstrip() + self.choice("   \n")
        value = self.value(template)
        text = f"{before}{value}{suffix or self.choice(['', '', ',', '.'])} {self.filler()}"
        return text, (
            [{"start": len(before), "end": len(before) + len(value), "kind": kind}]
            if kind
            else []
        )

    def case(self) -> tuple[str | None, str, str, str]:
        """Sample ``(kind, prefix, template, suffix)``. ``kind`` is None for negative examples."""
        draw = self.random()
        templates = _WELL_FORMED_TEMPLATES if draw < 0.35 else _LOOSE_FORMAT_TEMPLATES
        kind = self.choice(list(templates))
        if draw < 0.55:
            return (
                kind,
                "" if draw < 0.2 else self.choice(_PII_PREFIXES[kind]),
                self.choice(templates[kind]),
                "",
            )
        if draw < 0.62:
            return (
                None,
                self.choice(_NON_PII_PREFIXES),
                self.choice(_WELL_FORMED_TEMPLATES[self.choice(_AMBIGUOUS_KINDS)]),
                "",
            )
        if draw < 0.68:
            return (
                None,
                self.choice(_PII_PREFIXES[kind]),
                self.choice(["##", "19##", "#####", "#.##.#"]),
                "",
            )
        template = self.choice(
            templates[kind] if draw < 0.84 else _HARD_NEGATIVE_TEMPLATES
        )
        suffix = self.choice(
            ["", "", f" {self.choice(_UNITS)}", f" {self.value(template)}"]
        )
        return None, self.choice(["", self.choice(_NON_PII_PREFIXES)]), template, suffix

    def filler(self) -> str:
        return " ".join(self.part("w") for _ in range(self.randint(1, 6)))

    def value(self, template: str) -> str:
        """Render a template. {L} is a valid Luhn check digit, {X} an invalid one, and {C} the IBAN check digits."""
        value = re.sub(
            r"#|\{([wWohdm])\}", lambda match: self.part(match[1] or "#"), template
        )
        if "{C}" in value:
            country, account = value.replace(" ", "").split("{C}")
            number = int(
                "".join(str(int(char, 36)) for char in f"{account}{country}00")
            )
            return value.format(C=f"{98 - number % 97:02}")
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn = (
            -sum(digits[1::2] + [sum(divmod(2 * digit, 10)) for digit in digits[::2]])
            % 10
        )
        return value.format(L=luhn, X=(luhn + self.randint(1, 9)) % 10)

    def part(self, placeholder: str) -> str:
        """Generate a digit (#), word (w), capitalised word (W), octet (o), hex group (h), day (d) or month (m)."""
        if placeholder in "wW":
            word = "".join(self.choices(string.ascii_lowercase, k=self.randint(4, 9)))
            return word.capitalize() if placeholder == "W" else word
        low, high, format_spec = {
            "#": (0, 9, "d"),
            "o": (1, 254, "d"),
            "h": (0, 0xFFFF, "x"),
            "d": (1, 28, "02"),
            "m": (1, 12, "02"),
        }[placeholder]
        return format(self.randint(low, high), format_spec)
