"""Default labelled training data for the PII tagger.

All values are synthetic and come from a seeded random generator; none is real personal data.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Value formats by kind. Placeholders: # is a digit, ^ an uppercase letter, ~ a word and % a capitalised word.
VALUE_FORMATS = {
    "name": ["% %", "% %", "% %", "% ^. %", "% %-%", "%"],
    "address": [
        *(
            f"{number} % {road}"
            for number in ("#", "##", "###", "####")
            for road in ("Street", "Road", "Avenue")
        ),
        *(
            "## % Lane",
            "### % Drive",
            "### % St",
            "#### % Ave",
            "## % % Boulevard",
            "## rue %",
            "% Straße ##",
        ),
    ],
    "telephone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "+# (###) ###-####",
    ],
    "mailbox": [
        "~ [at] ~ [dot] com",
        "~ (at) ~ (dot) org",
        "~.~ [at] ~.net",
        "~ at ~ dot com",
        "~.##@~#.~.com",
    ],
    "birthdate": ["##/##/19##", "19##-##-##", "##.##.19##", "# % 19##", "% ##, 19##"],
    "ssn": ["###-##-####"],
    "iban": [
        "^^## #### #### #### #### ##",
        "^^## ^^^^ #### #### #### ##",
        "^^" + "#" * 20,
    ],
}

# Context templates for each kind of value. A bare {} means the value is identifiable by its shape alone.
CONTEXTS = {
    "name": [
        *(
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Prof. {}",
            "Mr {}",
            "Herr {}",
            "Frau {}",
            "Madame {}",
            "Señor {}",
        ),
        *(
            "my name is {}",
            "Name: {}",
            "Dear {},",
            "Regards, {}",
            "Sincerely, {}",
            "signed by {}",
            "contact {}",
        ),
    ],
    "address": ["{}", "{}", "lives at {}", "Address: {}", "send it to {}"],
    "telephone": ["{}", "{}", "call {}", "Tel: {}", "phone {}"],
    "mailbox": ["{}", "write to {}", "email: {}"],
    "birthdate": ["born on {}", "born {}", "DOB: {}", "date of birth: {}"],
    "ssn": ["{}", "SSN {}", "social security number {}"],
    "iban": ["{}", "IBAN {}", "IBAN: {}", "account {}"],
    "secret": [
        "password={}",
        "password: {}",
        'token = "{}"',
        "token={}",
        "api_key={}",
        "secret: '{}'",
        "Bearer {}",
    ],
}

# Formats that resemble PII but should not be tagged.
HARD_NEGATIVE_FORMATS = [
    *(
        "% %",
        "% % % %",
        "% % % % % %",
        "the % % % %, version #.",
        "% ~ the ^^^ %.",
        "%, % #.#.",
        "^^ ^^-^^ #.#.",
    ),
    *(
        "20##-##-##",
        "##/##/20##",
        "% ##, 20##",
        "##:##",
        "#.#.##",
        "####",
        "$###.##",
        "##.###.##.###",
        "#" * 16,
    ),
    *(
        "pages ###-###",
        "## %",
        "### ~",
        "order ########",
        "ISBN ###-#-##-######-#",
        "~=#",
        "~ at ~",
        "at % %",
        "~.~",
    ),
    *(
        "the password ~",
        "a token of ~",
        "the name of %",
        "the street is ~",
        "on the road",
        "www.~.com",
    ),
    *("by % %", "is % %", "^ ^ ^ ^ ^ ^", " ".join("^" * 25)),
]
_COMMON_WORDS = "the of and to a in is it at on by for with was de la le les et un des der die und mit el y en".split()
_SYLLABLES = [
    onset + vowel
    for onset in ("", *"bdhklmnrstv", "ch", "th", "ñ")
    for vowel in (*"aeiouéü", "an", "er")
]


def generate_examples(
    spark: SparkSession, num_rows: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic lines of ``text`` with labelled ``spans``; about half contain a PII value."""
    rng = random.Random(seed)
    table = pa.Table.from_pylist([_generate_line(rng) for _ in range(num_rows)])
    return spark.createDataFrame(table)


def _generate_line(rng: random.Random) -> dict:
    style = rng.choice(
        ["plain"] * 10 + ["shouting", "listed", "decorated", "headline", "stuttering"]
    )
    before = _generate_filler(rng, style)
    after = _generate_filler(rng, style)
    if rng.random() < 0.45:
        return {
            "text": f"{before} {_generate_value(rng, rng.choice(HARD_NEGATIVE_FORMATS))} {after}".strip(),
            "spans": [],
        }

    kind = rng.choice([*CONTEXTS, "name", "name", "address", "secret"])
    left_context, right_context = rng.choice(CONTEXTS[kind]).split("{}")
    if kind != "secret":
        value = _generate_value(rng, rng.choice(VALUE_FORMATS[kind]))
    elif rng.random() < 0.3:
        left_context = ""
        value = "".join(rng.choices(string.ascii_uppercase + string.digits, k=20))
        right_context = ""
    else:
        alphabet = rng.choice(
            ["0123456789abcdef", string.ascii_letters + string.digits]
        )
        value = "".join(rng.choices(alphabet, k=rng.randint(8, 40)))
    prefix = f"{before} {left_context}".lstrip()
    text = f"{prefix}{value}{right_context}{rng.choice(['', '', '.', ','])} {after}".rstrip()
    return {
        "text": text,
        "spans": [
            {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
        ],
    }


def _generate_filler(rng: random.Random, style: str) -> str:
    filler = []
    for _ in range(rng.randint(0, 9)):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.4 else _word(rng)
        word = word.capitalize() if filler and filler[-1].endswith(".") else word
        filler.append(word + rng.choice(["", "", "", "", "", ",", "."]))
    if style == "shouting":
        return " ".join(word.upper() + "!" * rng.randint(0, 3) for word in filler)
    if style == "headline":
        return " ".join(word.capitalize() for word in filler * 2)
    if style == "stuttering":
        return " ".join(
            " ".join([rng.choice([word, word.title()])] * rng.randint(2, 20))
            for word in filler[:2]
        )
    if style == "decorated":
        return " ".join(
            word + rng.choice(string.punctuation) * rng.randint(1, 3) for word in filler
        )
    return (" | " if style == "listed" else " ").join(filler)


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 3, 4, 5, 8])))


def _generate_value(rng: random.Random, value_format: str) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "~": lambda: _word(rng),
        "%": lambda: _word(rng).capitalize(),
    }
    return "".join(
        generators[char]() if char in generators else char for char in value_format
    )
