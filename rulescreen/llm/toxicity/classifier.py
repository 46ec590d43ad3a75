"""Train a toxicity classifier chain on labelled documents and score a corpus with it."""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.sql import aliased_exprs
from rulescreen.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from rulescreen.llm.sampling import labelled_sample
from rulescreen.llm.tasks import sanitize_utf8, with_computed_columns
from rulescreen.llm.texts import list_array, to_padded_matrix
from rulescreen.llm.toxicity.chain import NO_FOLD, Chain, Occurrences, fit_links
from rulescreen.llm.toxicity.seeds import FALLBACK_CATEGORY, label_by_seed_words
from rulescreen.llm.toxicity.terms import extract_distinct_terms, hash_whole_words
from rulescreen.session import as_table

PASSAGE_WORDS = 200
# A candidate word must occur in this many positive texts and exceed its expected count by this many standard deviations.
_MIN_POSITIVE_TEXTS, _MIN_DEVIATIONS = 2, 2.0


def train_toxicity_chain(
    documents: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] | None = None,
    max_training_rows: int = 20_000,
    num_folds: int = 4,
    l1_penalty: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Chain:
    """Train a classifier chain over ``label_columns`` from text features only. The last column is the overall label.

    If the labels lack categories, ``seed_words`` prepends derived ones to the chain: a document belongs to a category
    if its overall label is 1 and it contains one of its seed words, or to ``other_abuse`` if it contains no seed word.
    A derived category with no positive examples is dropped; a labelled one scores below 0.5 for every text. Training
    uses at most ``max_training_rows`` fully labelled documents. Each link's candidate words are selected in Spark,
    excluding the link's holdout fold, and only their occurrences are collected to the driver.
    """
    seed_categories = [*seed_words, FALLBACK_CATEGORY] if seed_words else []
    if len({*seed_categories, *label_columns}) < len(seed_categories) + len(
        label_columns
    ):
        raise ValueError(
            f"Categories must have different names: {[*seed_categories, *label_columns]}"
        )
    sample = labelled_sample(
        documents, labels, label_columns, max_training_rows, id_column, text_column
    )
    seed_hashes = [hash_whole_words(words) for words in (seed_words or {}).values()]
    seed_labels = label_by_seed_words(
        F.element_at("labels", -1), F.col("words"), seed_hashes
    ).alias("seeded")
    tokenized = with_computed_columns(
        sample, [F.col("text")], _extract_term_lists, "words array<long>"
    )
    examples = as_table(
        tokenized.select(
            "id",
            "words",
            "labels",
            seed_labels,
            *aliased_exprs(fold=f"pmod(hash(id), {num_folds})"),
        )
    )
    nonempty_indices = sorted(
        row.pos
        for row in examples.selectExpr("posexplode(seeded)")
        .where("col = 1")
        .distinct()
        .collect()
    )
    categories = [*(seed_categories[i] for i in nonempty_indices), *label_columns]
    all_labels = F.concat(
        *(F.slice("seeded", i + 1, 1) for i in nonempty_indices), "labels"
    )
    examples = examples.withColumn("labels", all_labels).drop("seeded")

    fits = list(product(range(len(categories)), [NO_FOLD, *range(num_folds)]))
    selected_words = (
        _select_predictive_words(examples, len(categories), num_folds, fits)
        .toArrow()
        .sort_by("word")
    )
    vocabulary, (fit_indices, offsets) = selected_words[
        "word"
    ].to_numpy(), _flatten_lists(selected_words["fits"])
    candidates = {
        fit: offsets_to_row_indices(offsets)[fit_indices == i]
        for i, fit in enumerate(fits)
    }
    encoded = with_computed_columns(
        examples,
        [F.col("words")],
        partial(_pack_vocabulary_indices, vocabulary),
        "words binary",
    )
    table = encoded.toArrow().sort_by("id")
    occurrences = Occurrences.of_places(
        len(table),
        len(vocabulary),
        lambda row: _unpack_vocabulary_indices(table["words"][row].as_py()),
    )
    targets = to_padded_matrix(table["labels"], len(categories))
    links = fit_links(
        occurrences,
        targets,
        table["fold"].to_numpy(),
        candidates,
        len(vocabulary),
        l1_penalty,
    )
    has_weight = np.logical_or.reduce([link.word_weights > 0 for link in links])
    pruned_links = (
        replace(link, word_weights=link.word_weights[has_weight]) for link in links
    )
    return Chain(vocabulary[has_weight], dict(zip(categories, pruned_links)))


def score_toxicity(
    documents: DataFrame,
    chain: Chain,
    text_column: str = "text",
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Add ``<category>_score``, each category's maximum probability across the text's passages, and ``is_toxic``.

    ``is_toxic`` is true if the last category scores at least 0.5. The full text is split into passages of at most
    ``passage_words`` words, so weak signals do not accumulate over a long text. Within a passage, words and stems are
    case-insensitive binary features. A null or empty text scores the same as a text with no predictive words.
    Duplicate rows get identical results, empty input yields empty output, and columns with these names are replaced.
    """
    schema = ", ".join(
        [
            *(f"`{category}_score` double" for category in chain.links),
            "is_toxic boolean",
        ]
    )
    return with_computed_columns(
        documents,
        [sanitize_utf8(text_column)],
        partial(_score_block, chain, passage_words),
        schema,
    )


def _select_predictive_words(
    examples: DataFrame,
    num_categories: int,
    num_folds: int,
    fits: Sequence[tuple[int, int]],
) -> DataFrame:
    """Return each ``word`` significantly associated with label 1, with the indices of the ``fits`` it is selected for.

    Each fit is a (category, holdout fold) pair.
    """
    count_exprs = {
        f"texts_{fold}": f"count_if(fold = {fold})" for fold in range(num_folds)
    } | {
        f"positive_{category}_{fold}": f"count_if(fold = {fold} AND labels[{category}] = 1)"
        for category in range(num_categories)
        for fold in range(num_folds)
    }
    totals = examples.agg(*aliased_exprs(**count_exprs)).first()

    def build_stack_row(fit_index: int, category: int, holdout_fold: int) -> str:
        total_columns = [
            f"texts_{fold}" for fold in range(num_folds) if fold != holdout_fold
        ]
        positive_columns = [
            f"positive_{category}_{fold}"
            for fold in range(num_folds)
            if fold != holdout_fold
        ]
        base_rate = sum(totals[name] for name in positive_columns) / max(
            sum(totals[name] for name in total_columns), 1
        )
        return f"{fit_index}, {' + '.join(total_columns)}, {' + '.join(positive_columns)}, {base_rate}D"

    stack_rows = [build_stack_row(i, *fit) for i, fit in enumerate(fits)]
    word_counts = (
        examples.select("fold", "labels", *aliased_exprs(word="explode(words)"))
        .groupBy("word")
        .agg(*aliased_exprs(**count_exprs))
    )
    return (
        word_counts.where(
            sum(F.col(f"texts_{fold}") for fold in range(num_folds))
            >= _MIN_POSITIVE_TEXTS
        )
        .selectExpr(
            "word",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (fit, texts, positive, rate)",
        )
        .withColumn(
            "deviations",
            F.expr(
                "try_divide(positive - texts * rate, sqrt(texts * rate * (1 - rate)))"
            ),
        )
        .where(f"positive >= {_MIN_POSITIVE_TEXTS} AND deviations >= {_MIN_DEVIATIONS}")
        .groupBy("word")
        .agg(*aliased_exprs(fits="collect_list(smallint(fit))"))
    )


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def _extract_term_lists(texts: pa.Array) -> tuple[pa.Array]:
    return (list_array(*extract_distinct_terms(texts)[:2]),)


def _pack_vocabulary_indices(
    vocabulary: np.ndarray, lists: pa.Array
) -> tuple[list[bytes]]:
    """Delta-encode and compress each text's vocabulary indices. Raw hashes would use several times more memory."""
    hashes, offsets = _flatten_lists(lists)
    match_positions, word_indices = find_sorted(vocabulary, hashes)
    indices_per_text = np.split(
        word_indices, np.searchsorted(match_positions, offsets[1:-1])
    )
    return (
        [
            zlib.compress(np.diff(indices, prepend=0).astype(np.int32).tobytes())
            for indices in indices_per_text
        ],
    )


def _unpack_vocabulary_indices(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.int32).cumsum(dtype=np.int32)


def _score_block(chain: Chain, passage_words: int, texts: pa.Array) -> list[np.ndarray]:
    *terms, passage_offsets = extract_distinct_terms(texts, passage_words)
    scores = np.maximum.reduceat(
        chain.probabilities(Occurrences.of(chain.vocabulary, *terms)),
        passage_offsets[:-1],
    )
    return [*scores.T, scores[:, -1] >= 0.5]
