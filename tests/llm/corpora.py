"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "word",
    "  Leading and   trailing \n\n",
    "no break   and line 　 wide \x85 next \x1c file",
    "Ünïcödé İß 漢字かな 👩‍👩‍👧 é ՘a \U00011de01",
    "nul \x00 and\x00 \x7f controls",
    "it's we'll I'M 'tis 1,234.5e6",
    "before <|endoftext|> after<|endoftext|><|endoftext|>  <|endoftext|> <|endoftext",
    "x" * 70_000,
    "ab " * 30_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unique with high probability."""
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def generate_overlapping_texts(seed: int, count: int, longest: int = 60) -> list[str]:
    """Generate texts that mix unique words, repetitive runs and spans copied from earlier text."""
    rng, texts = random.Random(seed), [[]]
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(5)):
            size = rng.randrange(longest)
            source = rng.choice([*texts, words])
            start = rng.randrange(len(source) + 1)
            repetitive_words = rng.choices(["a", "A", "é"], [9, 1, 1], k=size)
            candidates = [generate_random_words(rng, size), repetitive_words]
            words = words + rng.choice(
                [*candidates, *[source[start : start + size]] * 2]
            )
        texts.append(words)
    separators = [" "] * 8 + ["\n", " \t"]
    return [
        "".join(word + rng.choice(separators) for word in words) for words in texts[1:]
    ]
