"""Score texts against the memory-mapped tables, without a shuffle."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rulescreen.llm.arrays import offsets_to_row_indices, reduce_rows
from rulescreen.llm.ngrams.model import NgramModel, ngram_table
from rulescreen.llm.ngrams.tokens import Tokens
from rulescreen.llm.tasks import sanitize_utf8, with_computed_columns

# Large blocks reduce repeated lookups of the same n-gram and make table reads more sequential.
_BLOCK_BYTES = 3 << 20
_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_log10 double, log10_probability double, perplexity double"


def score_perplexity(
    documents: DataFrame, model: NgramModel, text_column: str = "text"
) -> DataFrame:
    """Add each full text's ``log10_probability`` under the model, and its per-token ``perplexity``.

    ``n_tokens`` includes the end token, the only token in a null or empty text. ``n_known`` counts the tokens seen in
    training. Out-of-vocabulary words share one extra vocabulary entry, so scores are finite. ``unigram_log10`` is a
    baseline score from a unigram model with add-one smoothing over the same training texts.

    Duplicate rows get identical results, empty input gives empty output, and existing columns with these names are replaced.
    """
    return with_computed_columns(
        documents,
        [sanitize_utf8(text_column)],
        partial(_score_block, model),
        _SCORES_SCHEMA,
        _BLOCK_BYTES,
    )


def _score_block(model: NgramModel, texts: pa.Array) -> tuple[np.ndarray, ...]:
    tokens = Tokens.of(texts, model.tables, model.order)
    unigram_probabilities = (tokens.counts + 1.0) / (
        model.train_tokens + model.distinct_tokens + 1
    )
    token_metrics = (
        tokens.counts > 0,
        np.log10(unigram_probabilities),
        np.log10(_token_probabilities(model, tokens)),
    )
    num_known, unigram_log10, ngram_log10 = (
        reduce_rows(np.add, values, tokens.offsets) for values in token_metrics
    )
    return (
        np.diff(tokens.offsets),
        num_known,
        unigram_log10,
        ngram_log10,
        10 ** (-ngram_log10 / np.diff(tokens.offsets)),
    )


def _token_probabilities(model: NgramModel, tokens: Tokens) -> np.ndarray:
    """Compute token probabilities by interpolating from the uniform distribution up to the highest order.

    An unseen context falls back to the lower-order estimate. A token's context is the (n-1)-gram that ends one position
    earlier, so one lookup per order returns both its counts and the next order's context statistics.
    """
    end_positions = np.insert(
        tokens.places, tokens.offsets[:-1], tokens.places[tokens.offsets[:-1]] - 1
    )
    token_indices = (
        np.arange(len(tokens.places)) + offsets_to_row_indices(tokens.offsets) + 1
    )
    probabilities = np.full(len(token_indices), 1 / (model.distinct_tokens + 1))
    context_stats = np.array(model.empty_context)[:, None]
    for size, discounts in enumerate(map(np.array, model.discounts), 1):
        values = model.tables.lookup(
            ngram_table(size), tokens.ngrams(end_positions, size)
        )
        counts, (totals, n1, n2, n3_plus) = values[0].take(token_indices), context_stats
        backoff_mass = discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
        mass = (
            counts
            - discounts.take(np.minimum(counts, 3))
            + backoff_mass * probabilities
        )
        np.divide(mass, totals, out=probabilities, where=totals > 0)
        context_stats = values[1:].take(token_indices - 1, axis=1)
    return probabilities
