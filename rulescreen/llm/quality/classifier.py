"""Train the quality classifier on labelled documents and use it to score a corpus."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.sql import aliased_exprs
from rulescreen.llm.quality.boosting import Boosting, Forest, fit_forest
from rulescreen.llm.quality.statistics import document_statistics
from rulescreen.llm.sampling import labelled_sample
from rulescreen.llm.tasks import sanitize_utf8, with_computed_columns
from rulescreen.llm.texts import matrix_to_list_array, to_padded_matrix


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_training_rows: int = 30_000,
    boosting: Boosting = Boosting(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Forest:
    """Train a binary classifier on text features from at most ``max_training_rows`` labelled documents.

    Only the sample's features are collected to the driver, never its text. Null labels are skipped. With no labels,
    the forest predicts 0.5 for every text.
    """
    sample = labelled_sample(
        documents, labels, [label_column], max_training_rows, id_column, text_column
    )
    features = with_computed_columns(
        sample, [F.col("text")], _extract_block_features, "statistics array<double>"
    )
    table = (
        features.select("id", "statistics", *aliased_exprs(label="labels[0]"))
        .toArrow()
        .sort_by("id")
    )
    return fit_forest(
        to_padded_matrix(table["statistics"]), table["label"].to_numpy(), boosting
    )


def score_quality(
    documents: DataFrame, forest: Forest, text_column: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability that the full text is high quality, and ``is_good`` (score >= 0.5).

    Null, empty or blank text scores 0. Duplicate rows get identical results, empty input yields empty output, and
    existing columns with these names are overwritten.
    """
    scorer = partial(_score_block, forest)
    return with_computed_columns(
        documents,
        [sanitize_utf8(text_column)],
        scorer,
        "quality_score double, is_good boolean",
    )


def _extract_block_features(texts: pa.Array) -> tuple[pa.Array]:
    return (
        matrix_to_list_array(np.column_stack([*document_statistics(texts).values()])),
    )


def _score_block(forest: Forest, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    statistics = document_statistics(texts)
    scores = np.where(
        statistics["words"] > 0,
        forest.probabilities(np.column_stack([*statistics.values()])),
        0.0,
    )
    return scores, scores >= 0.5
