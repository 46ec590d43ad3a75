"""An interpolated modified Kneser-Ney n-gram model, trained with Spark and memory-mapped by scoring tasks."""

from rulescreen.llm.ngrams.counting import train_ngram_model
from rulescreen.llm.ngrams.model import NgramModel, load_ngram_model
from rulescreen.llm.ngrams.scoring import score_perplexity

__all__ = ["NgramModel", "load_ngram_model", "score_perplexity", "train_ngram_model"]
