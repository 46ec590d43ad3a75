"""Match a corpus against a benchmark. A small benchmark's fingerprints are broadcast to avoid shuffling documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.llm.decontamination.joining import match_by_join
from rulescreen.llm.decontamination.winnowing import SPANS_TYPE, BenchmarkIndex
from rulescreen.llm.tasks import sanitize_utf8, with_computed_columns

_MATCHES_SCHEMA = f"n_words long, hit_spans {SPANS_TYPE}, item_ids array<string>"
_HIT_WORD_COUNT_EXPR = (
    "aggregate(hit_spans, 0L, (total, span) -> total + span.end_word - span.start_word)"
)
_BYTES_PER_ITEM = 32


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_index_bytes: int = 32 << 20,
    text_column: str = "text",
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a benchmark item, or of the whole item if shorter.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII characters, with A to Z
    lowercased, and are compared by 64-bit hashes. The added columns are:

    - ``n_words``, ``n_hit`` (words inside any match) and ``is_contaminated``;
    - ``hit_spans``: the maximal runs of matched words, as zero-based, end-exclusive word and UTF-8 byte ranges;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings. Items with a null id match but are omitted.

    Null texts have no words, and items without words never match. Runtime is linear in the length of texts and items,
    however repetitive. Duplicate rows get identical results, empty input gives empty output, and input columns with
    these names are overwritten. A benchmark of at most ``max_index_bytes`` is broadcast; a larger one uses a shuffle
    join with the same result. Either way the documents are scanned once.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        sanitize_utf8("text").alias("text"),
    ).distinct()
    size_expr = f"coalesce(sum(octet_length(concat_ws('', item_id, text)) + {_BYTES_PER_ITEM}), 1)"
    if items.agg(F.expr(size_expr)).first()[0] <= max_index_bytes:
        index = BenchmarkIndex.of(items.toArrow(), window)
        matches = with_computed_columns(
            documents, [sanitize_utf8(text_column)], index.match, _MATCHES_SCHEMA
        )
    else:
        matches = match_by_join(documents, items, window, max_index_bytes, text_column)
    return matches.withColumns(
        {
            "n_hit": F.expr(_HIT_WORD_COUNT_EXPR),
            "is_contaminated": F.size("hit_spans") > 0,
        }
    )
