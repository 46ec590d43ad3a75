"""Near-duplicate detection by ProbMinHash over weighted word shingles."""

from rulescreen.llm.near_duplicates.classes import (
    drop_near_duplicates,
    near_duplicate_classes,
)
from rulescreen.llm.near_duplicates.similarity import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicate_classes"]
