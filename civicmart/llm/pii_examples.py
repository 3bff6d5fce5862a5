"""Generate training data from an unlabelled corpus by injecting synthetic PII and hard negatives.

All values are random. Email addresses use reserved example domains.
"""

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.execution import hash_sample, sanitise_text, with_kernel_columns
from civicmart.llm.pii_spans import PREFILTER_PATTERN, CUES, Span, passes_luhn

# Template placeholders: # is a digit, N a digit from 2 to 9, X a hexadecimal group, O an octet,
# W a word, D a domain, Y a year, M a number from 1 to 12, and C the Luhn check digit.
FORMATS = {
    "email": (
        "W.W@D",
        "W##@W.D",
        "Wé.W@D",
        "W'W@D",
        "W [at] D",
        "W(at)W(dot)D",
        "W.W @ D",
        "W{at}D",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "2###:X:X:X:X:X:X:X",
        "2###:X::X:X",
        "fe80::X:X:X:X",
    ),
    "card": (
        "4##############C",
        "N##############C",
        "4### #### #### ###C",
        "5###-####-####-###C",
        "5###.####.####.###C",
        "37## ###### ####C",
    ),
    "phone": (
        "+1 (###) N##-####",
        "+1-N##-N##-####",
        "+N# ## #### ####",
        "+N# # ## ## ## ##",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N# #### ####",
        "0N##/#######",
    ),
    "other": (
        "Y-M-M",
        "M/M/Y",
        "M.M.Y",
        "Y-M-M M:M:M",
        "Y-Y",
        "Y Y Y Y",
        "(Y) ###-###",
        "978-#-##-######-#",
        "#-###-#####-#",
        "#.##.#.####",
        "#.#.#.#.##",
        "9##.O.O.###",
        "N ### ### ###",
        "N##.###.###",
        "#.##########",
        "N#.###### N#.######",
        "## ## ## ## ## ## ## ##",
        "# ### ## #### # ##### ###",
        "#######",
        "##########",
        "1############",
        "####################",
        "#####-####",
        "W-########W",
        "W@#.##.#",
        "M:M:M:M",
    ),
}
_PLACEHOLDER_GENERATORS = {
    "#": lambda rng: rng.choice(string.digits),
    "N": lambda rng: rng.choice(string.digits[2:]),
    "X": lambda rng: f"{rng.randrange(1 << 16):x}",
    "O": lambda rng: str(rng.randrange(256)),
    "W": lambda rng: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
    "D": lambda rng: rng.choice(("example.com", "example.org", "example.net")),
    "Y": lambda rng: str(rng.randint(1900, 2039)),
    "M": lambda rng: f"{rng.randint(1, 12):02}",
}
_WORDS_BETWEEN = (0, 1, 3, 8, 8, 8)


def generate_synthetic_examples(
    docs: DataFrame,
    *,
    n_examples: int = 500,
    per_example: int = 12,
    text_column: str = "text",
) -> DataFrame:
    """Generate exactly ``n_examples`` rows of ``text`` with labelled PII ``spans``.

    Context words come from a hash sample of ``n_examples`` documents, or are generated if there are
    too few documents. Words that could themselves be PII are excluded.
    """

    def kernel(texts: pa.Array) -> zip:
        return zip(
            *(_generate_example(text, per_example) for text in texts.to_pylist())
        )

    sampled = hash_sample(
        docs.select(sanitise_text(text_column).alias("text")), "text", n_examples
    )
    padding = docs.sparkSession.range(n_examples, numPartitions=1).selectExpr(
        "string(id)", "true"
    )
    padded = (
        sampled.withColumn("spare", F.lit(False)).union(padding).sort("spare", "text")
    )
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return with_kernel_columns(
        padded.limit(n_examples).select("text"), F.col("text"), schema, kernel
    )


def _generate_example(source: str, n_values: int) -> tuple[str, list[Span]]:
    rng = Random(source)
    words = [
        word for word in source.split() if not re.search(PREFILTER_PATTERN, word)
    ] or [_fill_template("W", rng)]
    text, spans = "", []
    for _ in range(n_values):
        kind = rng.choice([*FORMATS, "phone", "other", "other", "other"])
        prefix_words = rng.choices(words, k=rng.choice(_WORDS_BETWEEN))
        if rng.random() < 0.3:
            prefix_words.append(rng.choice(CUES[kind]) + rng.choice(("", ":", ".")))
        text += "".join(f"{word} " for word in prefix_words)
        value = _fill_template(rng.choice(FORMATS[kind]), rng)
        if kind != "other":
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice((" ", " ", " ", ", ", ". ", "\n"))
    return text, spans


def _fill_template(template: str, rng: Random) -> str:
    value = "".join(
        _PLACEHOLDER_GENERATORS[char](rng) if char in _PLACEHOLDER_GENERATORS else char
        for char in template
    )
    if template.endswith("C"):
        return next(
            filter(passes_luhn, (value[:-1] + digit for digit in string.digits))
        )
    return value
