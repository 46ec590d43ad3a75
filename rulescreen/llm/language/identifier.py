"""Train the language identifier on labelled documents and apply it to a corpus."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.sql import aliased_exprs
from rulescreen.llm.language.bits import (
    NUM_BUCKETS,
    predict_bit_scores,
    fit_bit_classifiers,
    ngram_buckets,
)
from rulescreen.llm.language.codes import (
    build_codewords,
    decoding_weights,
    weighted_losses,
)
from rulescreen.llm.sampling import bounded_sample
from rulescreen.llm.tasks import sanitize_utf8, with_computed_columns
from rulescreen.llm.texts import matrix_to_list_array, iter_text_blocks
from rulescreen.session import as_table

UNDETERMINED = "und"
_COUNTING_TASKS_PER_LANGUAGE = 8
# Inverse softmax temperature: controls how fast a language's score falls as its decoding loss rises.
_SOFTMAX_SCALE = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted languages, their codewords, per-bit n-gram weights and decoding weights (``trust``)."""

    languages: list[str]
    code: np.ndarray
    ngram_weights: np.ndarray
    trust: np.ndarray


def train_language_model(
    documents: DataFrame,
    language_column: str = "lang",
    max_rows_per_language: int = 4_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Train on the full text of at most ``max_rows_per_language`` documents per language.

    Rows with a null language, a null id or no letters are ignored, and duplicate rows count once. N-gram counts and
    per-bit accuracy are computed in Spark, so only the nonzero counts and a language-by-bit matrix are collected to
    the driver. Any number of languages is supported.
    """
    labelled_df = documents.select(
        F.col(id_column).alias("id"),
        F.col(language_column).cast("string").alias("language"),
        sanitize_utf8(text_column).alias("text"),
    ).dropna(subset=["id", "language"])
    sampled_ids_df = bounded_sample(
        labelled_df.drop("text"), max_rows_per_language, per="language"
    )
    texts_df = (
        labelled_df.join(sampled_ids_df, ["id", "language"])
        .groupBy("id", "language")
        .agg(*aliased_exprs(text="max(text)"))
    )
    sample_df = as_table(texts_df.where(F.col("text").rlike(r"\p{L}")))

    languages = sorted(
        row.language for row in sample_df.select("language").distinct().collect()
    )
    language_position = F.array_position(
        F.lit(languages).cast("array<string>"), F.col("language")
    )
    indexed_df = sample_df.withColumn("language", language_position - 1)
    codewords = build_codewords(len(languages))
    ngram_weights = fit_bit_classifiers(*_collect_ngram_counts(indexed_df), codewords)
    return LanguageModel(
        languages,
        codewords,
        ngram_weights,
        decoding_weights(_compute_bit_accuracy(indexed_df, codewords, ngram_weights)),
    )


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    min_lead: float = 0.2,
    max_loss: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``language`` of the nearest codeword, its ``language_score`` from 0 to 1, and ``is_ambiguous``.

    Scores sum to 1 across languages, and ties are broken alphabetically. A text is ambiguous if the margin between
    the top two scores is below ``min_lead``, or if the lowest loss exceeds ``max_loss``, as with a language unseen in
    training. For reference, a typical text has a loss of 0.47 and an uninformative one has a loss of 1.

    Null texts and texts without letters are labelled ``und`` with score 0 and marked ambiguous, as is every text if
    the model has no languages. Duplicate rows get identical results, empty input gives empty output, and existing
    columns with these names are overwritten.
    """
    schema = "language string, language_score double, is_ambiguous boolean"
    return with_computed_columns(
        documents,
        [sanitize_utf8(text_column)],
        partial(_identify_block, model, min_lead, max_loss),
        schema,
    )


def _collect_ngram_counts(sample_df: DataFrame) -> list[np.ndarray]:
    """Collect the nonzero n-gram counts as parallel arrays of language, bucket and count."""
    salted_df = sample_df.select(
        "language",
        "text",
        *aliased_exprs(salt=f"pmod(hash(id), {_COUNTING_TASKS_PER_LANGUAGE})"),
    )
    partial_counts_df = salted_df.groupBy("language", "salt").applyInArrow(
        _count_group, "language long, bucket long, n long"
    )
    counts = partial_counts_df.groupBy("language", "bucket").sum("n").toArrow()
    sorted_counts = counts.sort_by([("language", "ascending"), ("bucket", "ascending")])
    return [column.to_numpy() for column in sorted_counts.columns]


def _count_group(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for block in iter_text_blocks(batches):
        counts += np.bincount(
            ngram_buckets(block["text"])[0].ravel(), minlength=NUM_BUCKETS
        )
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "language": pa.repeat(key[0], len(nonzero_buckets)),
            "bucket": nonzero_buckets,
            "n": counts[nonzero_buckets],
        }
    )


def _compute_bit_accuracy(
    sample_df: DataFrame, codewords: np.ndarray, ngram_weights: np.ndarray
) -> np.ndarray:
    """Compute the Laplace-smoothed accuracy of each bit classifier on each language."""
    predict = partial(_predict_bits, ngram_weights)
    predictions_df = with_computed_columns(
        sample_df, [F.col("text")], predict, "outputs array<double>"
    )
    by_bit = predictions_df.select(
        "language", F.posexplode("outputs").alias("bit", "output")
    ).groupBy("language", "bit")
    positive_rates = _collect_matrix(
        by_bit.agg(F.expr("(count_if(output > 0) + 1) / (count(*) + 2)")),
        codewords.shape,
    )
    return np.where(codewords > 0, positive_rates, 1 - positive_rates)


def _predict_bits(ngram_weights: np.ndarray, texts: pa.Array) -> tuple[pa.Array]:
    return (matrix_to_list_array(predict_bit_scores(ngram_weights, texts)),)


def _collect_matrix(entries_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    rows, columns, values = (
        column.to_numpy() for column in entries_df.toArrow().columns
    )
    matrix = np.zeros(shape)
    matrix[rows, columns] = values
    return matrix


def _identify_block(
    model: LanguageModel, min_lead: float, max_loss: float, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    if not model.languages:
        return (
            np.full(len(texts), UNDETERMINED),
            np.zeros(len(texts)),
            np.ones(len(texts), bool),
        )
    losses = weighted_losses(
        predict_bit_scores(model.ngram_weights, texts), model.code, model.trust
    )
    exp_scores = np.exp(-_SOFTMAX_SCALE * losses)
    scores = np.sort(exp_scores / exp_scores.sum(axis=1, keepdims=True), axis=1)
    top_score = scores[:, -1]
    second_score = scores[:, :-1].max(axis=1, initial=0)
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    predictions = np.where(
        has_letter,
        np.array(model.languages, object)[exp_scores.argmax(axis=1)],
        UNDETERMINED,
    )
    is_ambiguous = (
        ~has_letter
        | (top_score - second_score < min_lead)
        | (losses.min(axis=1) > max_loss)
    )
    return predictions, np.where(has_letter, top_score, 0.0), is_ambiguous
