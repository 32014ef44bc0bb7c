"""Synthetic labelled sentences, generated from templates, for bootstrapping the PII tagger.

All values are randomly generated. The tagger sees only word shapes and cue words, so random letters
stand in for prose and names. Add rows from your own corpus to extend its coverage.
"""

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from packlens.session import create_local_dataframe

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Context words that signal PII, or indicate that a number is not PII.
CUE_WORDS = (
    *(
        "mr",
        "mrs",
        "ms",
        "prof",
        "herr",
        "frau",
        "mme",
        "señor",
        "señora",
        "name",
        "name:",
    ),
    *("dr", "miss", "patient"),
    *("phone", "tel", "mobile", "fax", "call", "ssn", "iban"),
    *("token", "secret", "password", "api_key", "bearer"),
    *("street", "avenue", "road", "lane", "boulevard", "st", "ave", "rd", "blvd"),
    *("version", "isbn", "order", "commit", "sha256"),
)

# Each of these template placeholders expands to one random character. ``w`` and ``W`` expand to a
# lowercase and a capitalised word respectively. All other characters are literals.
PLACEHOLDERS = {
    "9": string.digits,
    "H": "0123456789abcdef",
    "U": string.ascii_uppercase,
    "V": string.ascii_uppercase + string.digits,
    "Z": string.ascii_letters + string.digits,
    "~": "()[]{}._-:/*+=<>'\",",
}

# Each entry is (kind, prefixes, value templates). The kind is None for non-PII look-alikes.
PII_TEMPLATES = (
    ("email", ("",), ("w@w.w", "w.w@w.w.w", "w.99@w9.w.w", "W_W@w-w.w", "w[at]w.w")),
    ("ip", ("",), ("999.999.9.99", "99.9.999.9", "9.99.99.999", "999.99.999.999")),
    ("card", ("",), ("9" * 16, "9999 9999 9999 9999", "9999-9999-9999-9999")),
    ("phone", ("",), ("+9 (999) 999-9999", "+99 99 9999 9999", "+99999999999")),
    (
        "phone",
        ("", "call ", "phone is ", "call me at "),
        ("(999) 999-9999", "999-999-9999", "999.999.9999"),
    ),
    (
        "phone",
        ("Tel. ", "phone: ", "mobile ", "Fax: "),
        ("9999 999999", "999/99999999", "9" * 10),
    ),
    ("phone", ("", "on ", "call "), ("999 9999 9999", "9-999-999-9999")),
    (
        "phone",
        ("Tel. ", "phone: ", "Mobile "),
        ("999 99999999", "99999 999999", "9999 999 999"),
    ),
    ("national_id", ("", "SSN ", "ssn: ", "SSN is "), ("999-99-9999",)),
    (
        "bank_account",
        ("", "IBAN ", "IBAN is "),
        ("UU" + "9" * 20, "UU99 9999 9999 9999 9999 99"),
    ),
    (
        "bank_account",
        ("", "IBAN "),
        ("UU99UUUU" + "9" * 14, "UU99 UUUU 9999 9999 9999 99"),
    ),
    (
        "secret",
        ('token = "', "secret: ", "api_key = '", "Bearer "),
        ("H" * 40, "H" * 32, "Z" * 24),
    ),
    (
        "secret",
        ("password: ", "password = ", "password is "),
        ("W99", "w9w9", "ZZZZ9ZZZZZZZ"),
    ),
    ("secret", ("",), ("AKIA" + "V" * 16, "ghp_" + "Z" * 36, "sk-" + "Z" * 32)),
    ("name", ("Mr. ", "Mrs. ", "Ms ", "Prof. ", "name: ", "my name is "), ("W", "W W")),
    (
        "name",
        ("Dr. ", "Dr ", "Miss ", "Mr ", "Mrs "),
        ("W", "W W", "W-W", "U'W", "W W-W"),
    ),
    ("name", ("Patient ", "patient "), ("W W",)),
    ("name", ("Herr ", "Frau ", "Mme ", "señor ", "señora "), ("W", "W W")),
    (
        "address",
        ("",),
        ("99 W Street", "9 W Avenue", "999 W Road", "99 W Lane", "9999 W Boulevard"),
    ),
    ("address", ("",), ("99 W St", "999 W Ave", "9 W Rd", "9999 W Blvd")),
    (None, ("", "version ", "Version "), ("9", "9.9", "9.99.9", "v9.9")),
    (None, ("", "ISBN ", "order "), ("999-9-99-999999-9", "9" * 8, "9" * 10, "#99999")),
    (None, ("", "commit ", "sha256 "), ("H" * 7, "H" * 40, "H" * 64)),
    (
        None,
        ("",),
        ("9999-99-99", "99.99.9999", "99/99/9999", "99:99", "9999-9999", "(9999)"),
    ),
    (
        None,
        ("",),
        (
            "9",
            "99",
            "999",
            "9999",
            "99%",
            "$99.99",
            "9,999,999",
            "999 999",
            "99 W 9999",
        ),
    ),
    (
        None,
        ("",),
        ("W W", "W W W W", "UUU W W W", "UU UU-UU 9.9", "99 W W", "w = w", "w-w"),
    ),
    (
        None,
        ("",),
        ("W Street", "W Avenue", "W Road", "W Lane", "W Boulevard", "w street"),
    ),
    (
        None,
        ("",),
        ("W St", "W st", "w st", "St. W", "W Ave", "W Rd", "W Blvd", "99 w st"),
    ),
)

# Word templates for non-PII text: prose, headings, source code, noise and numeric rows.
NON_PII_WORD_TEMPLATES = (
    ("w", "w", "w", "w", "w,", "w.", "W", "W."),
    ("W", "W", "W,", "W:", "w", "UUUU", "U" * 12, "U" * 20 + "!!", "9."),
    (
        "=",
        "=",
        "w",
        "w_w",
        "w.w",
        "w.w(w)",
        "w.w.w_w()",
        '"w"',
        "W",
        "9",
        "99",
        "w9",
        "w(w9)",
    ),
    (
        "=",
        "~~",
        "w",
        "w~w~w",
        "~w~9~",
        "w~w9~w~w~w~w",
        "~w~",
        "U9",
        "9~",
        "w~w~w~w~w~99~",
    ),
    (
        "w",
        "WW",
        "w.WW",
        "W.w",
        "W~w~",
        "UUUU9.UUUU9",
        "UUU-99",
        "99-W-9999",
        "w://w.w/w/W-9.9",
    ),
    (
        "UUUU!!",
        "UU.!!",
        "w###",
        "W.$$$",
        "w,%%%",
        "W&&&",
        "w.***",
        "|",
        "U",
        "wwww",
        '"W".',
    ),
    ("9", "99", "999", "9999", "99999", "999999"),
    ("9,", "99,", "999,", "9", "-9", "9.99", "w", "[9,", "99)"),
)


def generate_synthetic_examples(
    spark: SparkSession, per_entry: int = 40, seed: int = 0
) -> DataFrame:
    """Generate sentences (``text``) labelled with their PII ``spans``.

    Produces ``per_entry`` sentences for each entry in ``PII_TEMPLATES``, some with two adjacent
    values, and many negative examples, including ones that use cue words in a non-PII sense.
    """
    return create_local_dataframe(
        spark, _generate_sentences(per_entry, random.Random(seed)), EXAMPLES_SCHEMA
    )


def _generate_sentences(per_entry: int, rng: random.Random) -> list[tuple[str, list]]:
    def generate_word() -> str:
        return "".join(
            rng.choices(string.ascii_lowercase, k=int(rng.triangular(1, 18, 2)))
        )

    def render_templates(templates: Sequence[str], count: int) -> list[str]:
        return [
            "".join(map(expand_placeholder, template))
            for template in rng.choices(templates, k=count)
        ]

    def generate_prose(max_words: int) -> list[str]:
        return render_templates(NON_PII_WORD_TEMPLATES[0], rng.randint(0, max_words))

    def expand_placeholder(char: str) -> str:
        if char in "wW":
            return generate_word() if char == "w" else generate_word().title() + "a"
        return rng.choice(PLACEHOLDERS.get(char, char))

    def build_example(*entries: tuple) -> tuple[str, list]:
        parts, spans = generate_prose(3), []
        for kind, prefixes, templates in entries:
            prefix, (value,) = rng.choice(prefixes), render_templates(templates, 1)
            start = len(" ".join([*parts, prefix]))
            spans += [(kind, start, start + len(value))] if kind else []
            closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
            parts.append(
                prefix
                + value
                + closing_quote
                + rng.choice(["", "", "", ",", ".", "*", "#"])
            )
        return (
            " ".join(
                parts + [generate_word(), *generate_prose(2)][: rng.randint(0, 3)]
            ),
            spans,
        )

    styles = [
        templates + extra
        for templates in NON_PII_WORD_TEMPLATES
        for extra in ((), ("w", "W") * 5)
    ]
    negatives = [
        render_templates(templates, rng.randint(1, 10))
        for templates in styles * 2 * per_entry
    ]
    for cue in CUE_WORDS * (per_entry // 2):
        negatives.append(
            [
                *generate_prose(2),
                cue + rng.choice(["", "", ",", "."]),
                generate_word(),
                *generate_prose(3),
            ]
        )
    return [
        *(build_example(entry) for entry in PII_TEMPLATES * per_entry),
        *(build_example(*rng.sample(PII_TEMPLATES, 2)) for _ in range(8 * per_entry)),
        *((" ".join(sentence), []) for sentence in negatives),
    ]
