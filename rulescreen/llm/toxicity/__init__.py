"""Multi-label toxicity classification using a chain of sparse logistic regression models."""

from rulescreen.llm.toxicity.chain import Chain
from rulescreen.llm.toxicity.classifier import score_toxicity, train_toxicity_chain
from rulescreen.llm.toxicity.seeds import SEED_WORDS

__all__ = ["SEED_WORDS", "Chain", "score_toxicity", "train_toxicity_chain"]
