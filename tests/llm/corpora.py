"""Synthetic texts and helpers for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tests.builders import make_df

SYLLABLES = ("ta", "ne", "ri", "so", "lu", "ke", "mi")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "12 + 3",
    "a",
    "\0",
    "naïve 東京 🙂",
    "x" * 300_000,
    "long text " * 100_000,
]


def make_vocabulary(
    count: int, syllables: Sequence[str] = SYLLABLES, seed: int = 0
) -> list[str]:
    """Generate a sorted list of distinct words of two to six syllables."""
    rng, words = random.Random(seed), set()
    while len(words) < count:
        words.add("".join(rng.choices(syllables, k=rng.randint(2, 6))))
    return sorted(words)


def make_random_text(
    rng: random.Random, vocabulary: Sequence[str], num_words: int
) -> str:
    """Generate a text of random words, grouped into eight-word sentences."""
    words = rng.choices(vocabulary, k=num_words)
    return " ".join(
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, num_words, 8)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return make_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).repartition(3)


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[Row]:
    """Collect the rows and sort them by ID."""
    return sorted(df.collect(), key=lambda row: row[id_column])
