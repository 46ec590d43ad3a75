"""Build connected components of near duplicates from LSH buckets without comparing all pairs in a bucket.

1. Verify each member against the smallest id in its bucket. This resolves large near-duplicate groups in linear time.
2. Apply prefix filtering to buckets that still span several components: rebucket their texts by their rarest shingles,
   at least one of which any matching pair must share. This separates any number of texts that only share boilerplate.
3. In the new buckets, verify growing batches of pivots against members of other components and then remove the pivots,
   until each bucket has one component left. Texts from the same template have no rare shingles, but their parity
   bitmaps prune those pairs before any text is fetched.

Bucket sizes are not capped. A pair is skipped only if it cannot match, is already connected or was already verified.
Skewed buckets, shingles and pivots are salted so that no single task joins or verifies all rows of a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.sql import evaluate_once, aliased_exprs
from rulescreen.llm.crowds import salted_join
from rulescreen.llm.near_duplicates.similarity import PARITY_BITS, Similarity
from rulescreen.llm.tasks import (
    broadcast_if_small,
    is_broadcastable,
    with_computed_columns,
)
from rulescreen.operators.graphs import connected_components
from rulescreen.operators.keyed import ROWS_PER_SALT_BUCKET
from rulescreen.session import as_table

_FIRST_PIVOTS, _PIVOT_GROWTH = 16, 64
_SHINGLES_SCHEMA = "shingles array<struct<shingle: long, weight: long>>, n_shingles long, repeats long, parity array<long>"


def find_duplicate_components(
    entries_df: DataFrame, texts_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Map each matched ``node`` to the smallest id in its ``component``, given its ``bucket`` entries and ``text``."""
    shared_buckets_df = as_table(
        entries_df.groupBy("bucket")
        .agg(*aliased_exprs(pivot="min(id)", size="count(*)"))
        .where("size > 1")
    )
    members_df = as_table(
        _join_bucket_metadata(entries_df, shared_buckets_df).where("id <> pivot")
    )
    candidate_ids_df = as_table(
        members_df.select(*aliased_exprs(id="explode(array(id, pivot))")).distinct()
    )
    candidates_df = as_table(
        texts_df.join(
            broadcast_if_small(candidate_ids_df), "id", "left_semi"
        ).distinct()
    )

    checked_pairs_df = as_table(members_df.select("id", "pivot").distinct())
    components_df = connected_components(
        _verify_candidate_pairs(checked_pairs_df, candidates_df, similarity)
    )
    labelled_df = _add_component_labels(members_df.drop("pivot"), components_df)
    bucket_stats_df = labelled_df.groupBy("bucket").agg(
        *aliased_exprs(size="count(*)", is_mixed="min(label) < max(label)")
    )
    unresolved_ids_df = as_table(
        _join_bucket_metadata(members_df, as_table(bucket_stats_df.where("is_mixed")))
        .select("id")
        .distinct()
    )
    unresolved_texts_df = candidates_df.join(
        broadcast_if_small(unresolved_ids_df), "id", "left_semi"
    )
    shingled_df = as_table(
        with_computed_columns(
            unresolved_texts_df, [F.col("text")], similarity.shingles, _SHINGLES_SCHEMA
        ).drop("text")
    )
    pending_df = _build_prefix_filter_buckets(shingled_df, similarity)

    num_pivots = _FIRST_PIVOTS
    while not pending_df.isEmpty():
        active_df = _mark_pivots(
            _add_component_labels(pending_df, components_df), num_pivots, similarity
        )
        pairs_df = _generate_pivot_pairs(
            active_df.join(shingled_df.select("id", "parity"), "id"), similarity
        )
        new_pairs_df = as_table(
            pairs_df.join(checked_pairs_df, ["id", "pivot"], "left_anti")
        )
        new_edges_df = _verify_candidate_pairs(new_pairs_df, candidates_df, similarity)
        checked_pairs_df = checked_pairs_df.unionByName(new_pairs_df)
        if not new_edges_df.isEmpty():
            components_df = connected_components(
                components_df.toDF("node", "other").unionByName(new_edges_df)
            )
        pending_df = active_df.where(
            f"NOT is_pivot AND outsiders > {num_pivots}"
        ).select(*pending_df.columns)
        num_pivots *= _PIVOT_GROWTH
    return components_df


def _join_bucket_metadata(entries_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Inner join entries to the materialized ``buckets_df``, adding every bucket column except ``size``."""
    if is_broadcastable(buckets_df):
        return entries_df.join(F.broadcast(buckets_df.drop("size")), "bucket")
    return salted_join(entries_df, buckets_df.drop("size"), "bucket", buckets_df)


def _verify_candidate_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the matching (``id``, ``pivot``) pairs as edges. ``pairs_df`` must be materialized and distinct."""
    pair_counts_df = pairs_df.groupBy("pivot").agg(*aliased_exprs(size="count(*)"))
    text_pairs_df = salted_join(
        pairs_df.join(texts_df, "id"),
        texts_df.toDF("pivot", "other"),
        "pivot",
        pair_counts_df,
    )
    verified_df = with_computed_columns(
        text_pairs_df,
        [F.col("text"), F.col("other")],
        similarity.verify,
        "is_linked boolean",
    )
    return as_table(
        verified_df.where("is_linked").select(*aliased_exprs(node="id", other="pivot"))
    )


def _add_component_labels(members_df: DataFrame, components_df: DataFrame) -> DataFrame:
    labelled_df = members_df.join(
        broadcast_if_small(components_df.toDF("id", "label")), "id", "left"
    )
    return labelled_df.withColumn("label", F.coalesce("label", "id"))


def _build_prefix_filter_buckets(
    shingled_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Assign each text to the ``bucket`` of every shingle that could be the rarest one shared with a near duplicate.

    All rarer shingles would then be unshared, so ``odds`` is a lower bound on the text's odds and ``sharable`` is an
    upper bound on the overlap. ``previous`` is the bucket of the next rarer shingle. Shingles that occur in only one
    text are dropped because they cannot produce a pair.
    """
    shingles_df = shingled_df.select(
        "id", "n_shingles", "repeats", F.inline("shingles")
    )
    doc_frequencies_df = as_table(
        shingles_df.groupBy("shingle")
        .agg(*aliased_exprs(size="count(*)"))
        .where("size > 1")
    )
    frequency_window = "PARTITION BY id ORDER BY size DESC, shingle"
    prefix_exprs = aliased_exprs(
        bucket="shingle",
        odds=f"(n_shingles + repeats) / sum(weight) OVER ({frequency_window} ROWS UNBOUNDED PRECEDING) - 1",
        sharable=f"row_number() OVER ({frequency_window})",
        previous=f"lead(shingle) OVER ({frequency_window})",
    )
    entries_df = salted_join(
        shingles_df, doc_frequencies_df, "shingle", doc_frequencies_df
    ).select("id", "n_shingles", "repeats", *prefix_exprs)
    return as_table(entries_df.where(F.col("odds") <= similarity.max_odds))


def _mark_pivots(
    members_df: DataFrame, num_pivots: int, similarity: Similarity
) -> DataFrame:
    """Return the members that could still match another component in their bucket, with an ``is_pivot`` flag.

    The pivots are the member with the lowest odds, which is likely to match the most others, and a sample of about
    ``num_pivots`` members outside the bucket's largest component (``outsiders``). A bucket is resolved once all of
    those members have been pivots.
    """
    bound_aggs = aliased_exprs(
        lead="min(struct(odds, id))",
        fewest_shingles="min(n_shingles)",
        most_repeats="max(repeats)",
    )
    component_stats_df = members_df.groupBy("bucket", "label").agg(
        *aliased_exprs(size="count(*)"), *bound_aggs
    )
    bucket_aggs = aliased_exprs(
        population="sum(size)",
        outsiders="sum(size) - max(size)",
        largest="max(struct(size, lead, label)).label",
        lead="min(lead)",
        easiest="struct(min(lead.odds) AS odds, min(fewest_shingles) AS n_shingles, max(most_repeats) AS repeats)",
    )
    buckets_df = as_table(
        component_stats_df.groupBy("bucket").agg(*bucket_aggs).where("outsiders > 0")
    )
    bucket_sizes_df = buckets_df.select("bucket", *aliased_exprs(size="population"))
    sample_predicate = (
        f"pmod(xxhash64(id), {1 << 52}) / {1 << 52} * outsiders < {num_pivots}"
    )
    min_pair_odds = F.expr(f"odds + {_odds_lower_bound('easiest.', 'sharable')}")
    candidates_df = salted_join(
        members_df, buckets_df, "bucket", bucket_sizes_df
    ).where(min_pair_odds <= similarity.max_odds)
    return as_table(
        candidates_df.withColumn(
            "is_pivot",
            F.expr(f"id = lead.id OR label <> largest AND {sample_predicate}"),
        )
    )


def _generate_pivot_pairs(members_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each pivot with its bucket's members from other components, using a salted join.

    The smaller id of each pair becomes ``pivot``. Texts with the same ``previous`` bucket already share a rarer
    shingle's bucket, so they are not paired again.
    """
    features_sql = (
        "struct(label, odds, n_shingles, repeats, sharable, previous, parity)"
    )
    num_salts_sql = f"ceil(population / {ROWS_PER_SALT_BUCKET})"
    pivot_exprs = aliased_exprs(
        pivot="id",
        own=features_sql,
        bundle=f"explode(sequence(0L, {num_salts_sql} - 1))",
    )
    pivots_df = members_df.where("is_pivot").select("bucket", *pivot_exprs)
    salted_df = members_df.withColumn(
        "bundle", F.expr(f"pmod(xxhash64(id), {num_salts_sql})")
    )
    hamming_distance_sql = " + ".join(
        f"bit_count(parity[{word}] ^ own.parity[{word}])"
        for word in range(PARITY_BITS // 64)
    )
    max_overlap_sql = (
        f"greatest((n_shingles + own.n_shingles - ({hamming_distance_sql})) div 2, 1)"
    )
    return (
        salted_df.join(pivots_df, ["bucket", "bundle"])
        .where(
            "label <> own.label AND (NOT is_pivot OR pivot < id) AND (previous = own.previous) IS NOT TRUE"
        )
        .where(
            F.expr(
                f"{_odds_lower_bound('', 'own.sharable')} + {_odds_lower_bound('own.', 'sharable')}"
            )
            <= similarity.max_odds
        )
        .select(
            "id",
            "pivot",
            "odds",
            "n_shingles",
            "repeats",
            "own",
            evaluate_once(shared=max_overlap_sql),
        )
        .where(
            F.expr(
                f"{_odds_lower_bound('', 'shared')} + {_odds_lower_bound('own.', 'shared')}"
            )
            <= similarity.max_odds
        )
        .select(*aliased_exprs(id="greatest(id, pivot)", pivot="least(id, pivot)"))
        .distinct()
    )


def _odds_lower_bound(prefix: str, max_overlap: str) -> str:
    """Build SQL for a lower bound on a member's odds, given its column prefix and the maximum shingle overlap."""
    return f"greatest({prefix}odds, ({prefix}n_shingles - {max_overlap}) / ({prefix}repeats + {max_overlap}))"
