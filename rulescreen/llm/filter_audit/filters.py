"""Five common document quality filters, each evaluated independently on every document."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.sql import aliased_exprs
from rulescreen.llm.arrays import run_offsets
from rulescreen.llm.tasks import sanitize_utf8, with_computed_columns
from rulescreen.llm.texts import flatten_to_bytes
from rulescreen.operators.keyed import lookup
from rulescreen.session import as_table

FILTER_COLUMNS = {
    "A": "is_short",
    "B": "is_repetitive",
    "C": "is_shouting",
    "D": "has_symbol",
    "E": "is_copy",
}
_TEXT_FLAGS_SCHEMA = (
    "is_short boolean, is_repetitive boolean, is_shouting boolean, has_symbol boolean"
)


@dataclass(frozen=True)
class TextLimits:
    """Thresholds for the text quality filters. A value exactly at a threshold passes."""

    min_words: int = 100
    min_distinct_percent: int = 80
    max_capital_percent: int = 10
    forbidden_symbols: str = "#$%&*|"


def flag_documents(
    documents: DataFrame,
    limits: TextLimits = TextLimits(),
    keep: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``keep`` columns and ``FILTER_COLUMNS`` flags, which are true where its full text fails.

    Words are case-sensitive and split on ASCII whitespace. The uppercase ratio is A to Z over all code points. A row is
    a duplicate (``is_copy``) if a smaller id has the same text, so rows sharing an id are not duplicates of each other,
    and null ids are excluded from the check. Null text is treated as empty, and empty input gives empty output. Flags
    overwrite ``keep`` columns of the same name. Texts are read once, and only their SHA-256 digests are shuffled.
    """
    passthrough_columns = [
        name
        for name in dict.fromkeys([id_column, *keep])
        if name.lower() not in FILTER_COLUMNS.values()
    ]
    projected = documents.select(
        F.struct(*passthrough_columns).alias("kept"),
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    with_text_flags = with_computed_columns(
        projected,
        [sanitize_utf8("text")],
        partial(_compute_text_flags, limits),
        _TEXT_FLAGS_SCHEMA,
    )
    flags = as_table(
        with_text_flags.select(
            "*", *aliased_exprs(digest="unhex(sha2(text, 256))")
        ).drop("text")
    )
    # Include the id in the join key to avoid skew: a large group of duplicates is spread over all tasks.
    originals = flags.groupBy("digest").agg(
        *aliased_exprs(id="min(id)", is_original="true")
    )
    joined = lookup(flags, originals, ["digest", "id"], "left")
    with_duplicate_flag = joined.select(
        "*", *aliased_exprs(is_copy="id IS NOT NULL AND is_original IS NULL")
    )
    return with_duplicate_flag.select("kept.*", *FILTER_COLUMNS.values())


def _compute_text_flags(
    limits: TextLimits, texts: pa.Array
) -> tuple[np.ndarray | pa.Array, ...]:
    word_counts, distinct_counts = _count_words(texts)
    data, offsets = flatten_to_bytes(texts)
    text_bytes = np.frombuffer(data, np.uint8)
    uppercase_counts = np.diff(
        np.searchsorted(
            np.flatnonzero((text_bytes >= ord("A")) & (text_bytes <= ord("Z"))), offsets
        )
    )
    char_counts = pc.utf8_length(texts).to_numpy().astype(np.int64)
    escaped_symbols = "".join(
        rf"\x{{{ord(symbol):x}}}" for symbol in limits.forbidden_symbols
    )
    return (
        word_counts < limits.min_words,
        100 * distinct_counts < limits.min_distinct_percent * word_counts,
        100 * uppercase_counts > limits.max_capital_percent * char_counts,
        (
            pc.match_substring_regex(texts, f"[{escaped_symbols}]")
            if escaped_symbols
            else np.zeros(len(texts), bool)
        ),
    )


def _count_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct word counts of each text. Words are compared exactly, not by hash."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_rows = tokens.value_parent_indices().to_numpy().astype(np.int64)[is_word]
    pairs = np.sort(
        word_rows << 32
        | tokens.flatten().dictionary_encode().indices.to_numpy()[is_word]
    )
    distinct_word_rows = pairs[run_offsets(pairs)[:-1]] >> 32
    return np.bincount(word_rows, minlength=len(texts)), np.bincount(
        distinct_word_rows, minlength=len(texts)
    )
