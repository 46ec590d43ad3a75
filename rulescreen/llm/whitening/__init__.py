"""PCA whitening of embeddings using an incremental eigendecomposition."""

from rulescreen.llm.whitening.fitting import fit_whitening
from rulescreen.llm.whitening.transform import (
    Whitening,
    identity_error,
    usable_vectors,
    whiten,
)

__all__ = ["Whitening", "fit_whitening", "identity_error", "usable_vectors", "whiten"]
