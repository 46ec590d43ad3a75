"""Language identification using error-correcting output codes over byte n-grams."""

from rulescreen.llm.language.identifier import (
    UNDETERMINED,
    LanguageModel,
    identify_language,
    train_language_model,
)

__all__ = ["UNDETERMINED", "LanguageModel", "identify_language", "train_language_model"]
