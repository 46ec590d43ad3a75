"""Match a corpus against a benchmark of any size using a shuffle join.

The benchmark's fingerprints populate a fixed-size, single-hash Bloom filter. The corpus is scanned once, and the
fingerprints that pass the filter are expanded to candidate windows. Only those are joined to the benchmark's windows,
which are never collected to the driver. A saturated filter adds candidates to the join but does not change the result.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.sql import aliased_exprs, collect_sorted_structs
from rulescreen.llm.crowds import salted_join
from rulescreen.llm.decontamination.winnowing import (
    SPANS_TYPE,
    expand_fingerprint_hits,
    item_windows,
    group_spans_by_text,
)
from rulescreen.llm.tasks import sanitize_utf8, temp_column_name, with_computed_columns
from rulescreen.llm.texts import ALPHANUMERIC, list_array, split_words
from rulescreen.operators.keyed import lookup
from rulescreen.session import as_table

_ITEM_WINDOWS_SCHEMA = "size long, prints array<long>, passages array<long>"
_CANDIDATES_SCHEMA = f"n_words long, spans {SPANS_TYPE}, passages array<long>"
# Merge intervals: with starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
_MERGED_SPANS_EXPR = """zip_with(
    filter(starts, (s, i) -> (s.start_word <= get(ends, i - 1).end_word) IS NOT TRUE),
    filter(ends, (e, i) -> (get(starts, i + 1).start_word <= e.end_word) IS NOT TRUE),
    (s, e) -> named_struct(
        'start_word', s.start_word, 'end_word', e.end_word, 'start_byte', s.start_byte, 'end_byte', e.end_byte))"""


def match_by_join(
    documents: DataFrame,
    items: DataFrame,
    window: int,
    bloom_bytes: int,
    text_column: str,
) -> DataFrame:
    """Add the ``BenchmarkIndex.match`` columns. Rows are materialized once; only those with candidates are shuffled."""
    indexed_items = as_table(
        with_computed_columns(
            items, [F.col("text")], partial(item_windows, window), _ITEM_WINDOWS_SCHEMA
        ).drop("text")
    )
    rows = documents.select(
        F.struct("*").alias("row"), sanitize_utf8(text_column).alias("text")
    )
    probed = with_computed_columns(
        rows,
        [F.col("text")],
        _Sieve.of(indexed_items, bloom_bytes).suspects,
        _CANDIDATES_SCHEMA,
    )
    scanned = as_table(
        probed.drop("text").withColumn("id", F.monotonically_increasing_id())
    )

    candidates = scanned.selectExpr(
        "id", "inline(arrays_zip(passages, spans)) AS (passage, span)"
    )
    matches = _verify_candidates(
        candidates,
        indexed_items.select(
            "item_id", *aliased_exprs(passage="explode(array_distinct(passages))")
        ),
    )
    candidate_docs, clean_docs = (
        scanned.where(f"size(passages) {op} 0").drop("spans", "passages")
        for op in (">", "=")
    )
    annotated = candidate_docs.join(matches, "id", "left").unionByName(
        clean_docs, allowMissingColumns=True
    )

    struct_column = temp_column_name()
    array_exprs = {
        name: f"coalesce({name}, array())" for name in ("hit_spans", "item_ids")
    }
    results = annotated.select(
        "row.*", F.struct("n_words", *aliased_exprs(**array_exprs)).alias(struct_column)
    )
    return results.withColumns(
        {name: F.col(struct_column)[name] for name in ("n_words", *array_exprs)}
    ).drop(struct_column)


def _verify_candidates(
    candidates: DataFrame, benchmark_windows: DataFrame
) -> DataFrame:
    """Return ``hit_spans`` and ``item_ids`` per ``id`` for candidates found in the benchmark. Hot passages are salted."""
    passage_counts = as_table(
        candidates.groupBy("passage").agg(*aliased_exprs(size="count(*)"))
    )
    by_passage = lookup(
        benchmark_windows, passage_counts, ["passage"], "left_semi"
    ).groupBy("passage")
    passage_items = by_passage.agg(
        *aliased_exprs(item_ids="sort_array(collect_set(item_id))")
    )
    # Passages of the same items share a digest, so a template's long id list is joined to each document only once.
    passage_sets = as_table(
        passage_items.select(
            "*", *aliased_exprs(item_set="unhex(sha2(to_json(item_ids), 256))")
        )
    )

    hits = salted_join(
        candidates, passage_sets.drop("item_ids"), "passage", passage_counts
    ).select("id", "item_set", "span.*")
    bounds = aliased_exprs(
        starts=collect_sorted_structs("start_word", "start_byte"),
        ends=collect_sorted_structs("end_word", "end_byte"),
    )
    by_doc = hits.groupBy("id").agg(
        *bounds, *aliased_exprs(item_sets="collect_set(item_set)")
    )
    spans = as_table(
        by_doc.select("id", "item_sets", *aliased_exprs(hit_spans=_MERGED_SPANS_EXPR))
    )

    doc_sets = spans.select("id", *aliased_exprs(item_set="explode(item_sets)"))
    item_sets = passage_sets.drop("passage").dropDuplicates(["item_set"])
    members = salted_join(
        doc_sets,
        item_sets,
        "item_set",
        doc_sets.groupBy("item_set").agg(*aliased_exprs(size="count(*)")),
    )
    doc_items = members.select("id", *aliased_exprs(item_id="explode(item_ids)"))
    item_ids = doc_items.groupBy("id").agg(
        *aliased_exprs(item_ids="sort_array(collect_set(item_id))")
    )
    return spans.drop("item_sets").join(item_ids, "id", "left")


@dataclass(frozen=True)
class _Sieve:
    """A benchmark's window sizes and a Bloom filter of 64-bit cells, with one bit set per fingerprint."""

    sizes: list[int]
    cells: np.ndarray

    @classmethod
    def of(cls, indexed_items: DataFrame, max_bytes: int) -> "_Sieve":
        cells = np.zeros(max(max_bytes // 8, 1), np.int64)
        fingerprints = indexed_items.select(
            *aliased_exprs(fingerprint="explode(prints)")
        )
        by_cell = fingerprints.groupBy(
            *aliased_exprs(cell=f"pmod(shiftright(fingerprint, 6), {len(cells)})")
        )
        cell_bits = by_cell.agg(
            *aliased_exprs(bits="bit_or(shiftleft(1L, int(fingerprint & 63)))")
        ).toArrow()
        cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
        return cls(
            [
                size
                for (size,) in indexed_items.select("size")
                .where("size > 0")
                .distinct()
                .collect()
            ],
            cells,
        )

    def suspects(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's word count, and the spans and passage hashes of its candidate windows."""
        words = split_words(texts, ALPHANUMERIC)
        starts, ends, passages = expand_fingerprint_hits(
            words, self.sizes, self._lets_through
        )
        spans = group_spans_by_text(words, starts, ends)
        return (
            words.counts,
            spans,
            list_array(np.ascontiguousarray(passages), spans.offsets.to_numpy()),
        )

    def _lets_through(self, fingerprints: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            self.cells[(fingerprints >> 6) % len(self.cells)] >> (fingerprints & 63) & 1
        )
