"""Synthetic training sentences for the PII detector, used in the absence of labelled documents.

All names, addresses, numbers and credentials are fake.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from gradeloom.execution import create_local_df

SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

_SECRET_PREFIXES = (
    'api key|token is|Bearer|api_key = "|secret: \'|ACCESS_TOKEN=|"credential": "'
)
_HEX_DIGEST_TEMPLATES = (
    f"{'~' * 32}|{'~' * 40}|{'~' * 64}|~~~~~~~~-~~~~-~~~~-~~~~-{'~' * 12}"
)

# Each entry is (PII kind or None for a hard negative, context prefixes, value templates).
# Placeholders: # is a digit, N a digit from 2 to 9, % a number from 0 to 255, ~ a hex digit,
# * a word, ^ a letter or digit, ! the Luhn check digit, and ? an invalid check digit.
_EXAMPLE_TEMPLATES = (
    ("email", "|email|write to|contact", "*@*.com|*.##@*#.*.org|* @ *.com|*(at)*.net"),
    (
        "email",
        "|email|write to|contact",
        "* [at] * [dot] com|* at * dot org|*(at)*(dot)net",
    ),
    ("ip", "||host|ip|login from", "%.%.%.%|%.%.%.%|%[.]%[.]%[.]%"),
    (
        "ip",
        "|host|ip",
        "2001:db8::~~~~|fe80::~~:~~~~:~~~|2001:db8:~~~~:~~:~~~:~~~~:~~~~:~~~~",
    ),
    (
        "card",
        "|card|visa|paid with",
        "4##############!|5### #### #### ###!|4###-####-####-###!",
    ),
    ("card", "|card|amex", "37############!|37## ###### ####!|4###.####.####.###!"),
    ("card", "card|card no.|mastercard", "################|#### #### #### ####"),
    (
        "phone",
        "||call|tel.|fax",
        "+1 (N##) N##-####|(N##) N##-####|N##-N##-####|N##.N##.####",
    ),
    (
        "phone",
        "|call|phone",
        "+44 ## #### ####|+49 ### #######|0# ## ## ## ##|0### ### ####",
    ),
    ("phone", "call|phone:|mobile|tel", "##########|###-####|0###/######|###-###-####"),
    ("ssn", "|ssn|social security number", "###-##-####"),
    ("ssn", "ssn|SSN:|social security no.", "#########|### ## ####"),
    ("iban", "|iban|account", "DE## #### #### #### #### ##|GB##WEST##############"),
    (
        "secret",
        f"||||{_SECRET_PREFIXES}",
        f"AKIA{'^' * 16}|ghp_{'^' * 36}|sk-{'^' * 48}",
    ),
    (
        "secret",
        f"||||{_SECRET_PREFIXES}",
        f"xoxb-######-{'^' * 24}|eyJ{'^' * 30}.{'^' * 40}.{'^' * 43}",
    ),
    (
        "secret",
        _SECRET_PREFIXES,
        f"{'^' * 20}|{'^' * 32}|{'^' * 18}/{'^' * 21}|{_HEX_DIGEST_TEMPLATES}",
    ),
    ("secret", "password:|password = \"|PWD=|passwd: '", f"{'^' * 12}|*##$*|*_*####"),
    (None, '||commit|sha256|checksum:|id = "|etag=', _HEX_DIGEST_TEMPLATES),
    (None, '|see|name = "|note:|mode=', "*_*_*_*#|*/*/20##/*/*|*-*-*-20##-*|*##*|**"),
    (None, 'key:|sort key = "|token:|the secret:|password:', "**|*_*|*-*"),
    (None, "|see|hosted|available", "* at *.com|* at *.*.org"),
    (None, "version|build|section", "%.%.%.%.%|1.2.9##.#|10.0.1####.###"),
    (None, "|at|until", "1#:3#:4#|~~:~~:~~:~~:~~:~~|%.9##.%.%|%.%.%.%.%"),
    (
        None,
        "order|invoice|tracking|serial",
        "################|#### #### #### ####|##########",
    ),
    (
        None,
        "order|part|serial|pages|ref",
        "N##-N##-####|###-##-####|###-####|AB##############",
    ),
    (
        None,
        "||number",
        "4##############?|5### #### #### ###?|####-####-####-###?|##############?",
    ),
    (
        None,
        "||see|from",
        "1##-###-####|0##-###-####|N##-1##-####|N##.0##.####|1## ### ####",
    ),
    (
        None,
        "|isbn|timestamp",
        "978##########|978-#-####-####-#|17###########|17########",
    ),
    (None, "|on|since", "20##-0#-1#|1#.0#.19##|0#/2#/20##|19##-20##|19## 19## 20##"),
    (
        None,
        "|about|total",
        "######|#########|##########|####.##|## ### ###|0.################",
    ),
)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _random_value(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "%": lambda: str(rng.randrange(256)),
        "~": lambda: rng.choice("0123456789abcdef"),
        "^": lambda: rng.choice(string.ascii_letters + string.digits),
        "*": lambda: _random_word(rng),
    }
    value = re.sub("[#N%~^*]", lambda match: generators[match[0]](), template)
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    checksum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    invalid_check_digit = (rng.randint(1, 9) - checksum) % 10
    return value.replace("!", str(-checksum % 10)).replace(
        "?", str(invalid_check_digit)
    )


def example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    """Generate a sentence with one or two values, and its ``(kind, start, end)`` PII spans."""
    text, spans = "", []
    for _ in range(rng.randint(1, 2)):
        kind, prefixes, templates = rng.choice(_EXAMPLE_TEMPLATES)
        filler = [_random_word(rng) for _ in range(rng.choice([0, 2, 6, 6, 6, 6]))]
        prefix = rng.choice(prefixes.split("|"))
        quote = prefix[-1] if prefix.endswith(('"', "'")) else ""
        omit_space = not prefix or quote or prefix.endswith("=")
        text += "".join(f"{word} " for word in filler) + (
            prefix if omit_space else f"{prefix} "
        )
        value = _random_value(rng.choice(templates.split("|")), rng)
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        suffix = rng.choice([" ", " ", ". ", ", ", "\n", " " if kind else " units "])
        text += value + quote + suffix
    return text + _random_word(rng), spans


def generate_examples(
    spark: SparkSession, count: int = 5_000, seed: int = 42
) -> DataFrame:
    """Generate ``count`` labelled sentences in the schema ``fit_detector`` expects."""
    rng = random.Random(seed)
    return create_local_df(spark, (example(rng) for _ in range(count)), SCHEMA)
