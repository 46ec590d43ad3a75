"""Derive category labels from seed words for corpora that only have a binary toxicity label."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Typical English words for each abuse category. Only used to categorize documents that are already labelled toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "degradation": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
    "obscenity": ("asshole", "bastard", "bitch", "crap", "fuck", "fucking", "shit"),
    "threat": ("kill", "murder", "shoot", "stab", "strangle"),
}
FALLBACK_CATEGORY = "other_abuse"


def label_by_seed_words(
    is_toxic: Column, words: Column, seed_hashes: Sequence[Sequence[int]]
) -> Column:
    """Return an array with one label per category, set to 1 if a toxic document contains one of its seed words.

    A final fallback label marks toxic documents with no seed word. The array is empty if there are no seed categories.
    """
    seed_matches = [
        F.arrays_overlap(words, F.lit(list(hashes)).cast("array<long>"))
        for hashes in seed_hashes
    ]
    category_flags = (
        [*seed_matches, ~F.array_max(F.array(*seed_matches))] if seed_matches else []
    )
    return F.array(*(is_toxic * flag.cast("int") for flag in category_flags)).cast(
        "array<int>"
    )
