"""Document quality classifier using gradient-boosted trees on document-level text statistics."""

from rulescreen.llm.quality.boosting import Boosting, Forest
from rulescreen.llm.quality.classifier import score_quality, train_quality_classifier

__all__ = ["Boosting", "Forest", "score_quality", "train_quality_classifier"]
