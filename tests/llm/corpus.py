"""Small synthetic corpora for tests."""

import random

from tests.helpers import frame

DOCUMENT_SCHEMA = "doc_id long, text string"

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = "row unit size copies fingerprint root words lines place shard score spans leaks n_tokens document".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "İstanbul ΟΔΟΣ Straße e\u0301 \u0301x ＦＵＬＬ 漢字 🟠🟠 a\x00b",
    "no\xa0break\u2028line\x85next\x1cfile\u200bzero",
    "it's we'RE 1234 ½ <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> </w>",
    "\n\ntrailing newlines\n\n",
]


def prose(seed: int, length: int = 80) -> str:
    """Generate sentences of random pseudowords mixed with common stop words."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()

    def generate_word() -> str:
        stop_word = rng.choice("the of and to with that in for".split())
        return (
            stop_word
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )

    return " ".join(generate_word() + "." * (i % 12 == 11) for i in range(length))


def documents(spark, texts):
    """Create a multi-partition DataFrame of the texts, with sequential IDs starting at 0."""
    return frame(spark, DOCUMENT_SCHEMA, enumerate(texts)).repartition(3)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*",
        *[f"'extra' AS {name}" for name in CONFLICTING_COLUMNS],
        "1 AS `dotted.name`",
    )
