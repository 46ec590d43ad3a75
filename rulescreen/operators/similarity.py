"""Detect similar rules: exact duplicates, families of similar signals, and near-duplicates across signal tickers.

The family and near-duplicate searches make two passes over the LSH buckets from ``signal_sets``. The first compares
each member with one representative of its bucket, which resolves large clusters of near-duplicates in linear time.
The second compares the remaining candidates without any cap.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators import signal_sets
from rulescreen.operators.graphs import connected_components, relabel
from rulescreen.operators.keyed import lookup
from rulescreen.session import materialize, force_repartition

FAMILY_SIMILARITY = Fraction(9, 10)
NEAR_DUPLICATE_SIMILARITY = Fraction(7, 10)
# The minimum similarity that the second pass targets, and the minimum improvement over a provisional match.
_SOUGHT_FROM, _TOLERANCE = 0.8, 0.1
_HUB_BANDS = 16
_NARROWEST_BAND = 8
_WIDEST_BAND = 64
# Expected number of band collisions for a candidate exactly at the target similarity. This gives 97% recall.
_EXPECTED_COLLISIONS = 5.3


def find_duplicate_groups(compacted: DataFrame) -> DataFrame:
    """Return, per branch, the smallest ID and the size of the group with identical dates, signals and factors.

    Each history is reduced to an order-independent 128-bit fingerprint, which avoids a sort.
    """
    fingerprints = {
        f"fingerprint_{seed}": f"bit_xor(xxhash64({seed}, trade_date, condition_met, coalesce(factor, -1D)))"
        for seed in (1, 2)
    }
    branches = materialize(
        compacted.groupBy("branch").agg(
            *aliased_exprs(signal_days="sum(condition_met)", **fingerprints)
        )
    )
    groups = branches.groupBy(*fingerprints).agg(
        *aliased_exprs(representative="min(branch)", group_size="count(*)")
    )
    return lookup(branches, groups, list(fingerprints)).select(
        "branch", "representative", "group_size", "signal_days"
    )


def find_signal_families(
    compacted: DataFrame, min_similarity: Fraction = FAMILY_SIMILARITY
) -> DataFrame:
    """Group each ticker pair's branches into exact connected components, linking sets that meet ``min_similarity``.

    Rules that fire on most days collide under narrow codes even when they are not linked. The second pass therefore
    rehashes the sets with a code width based on the first pass's collision rate.
    """
    branches = signal_sets.build_signal_sets(compacted)
    sets = signal_sets.deduplicate_sets(branches)
    cohorts = signal_sets.assign_size_cohorts(sets, min_similarity)
    members = materialize(
        signal_sets.assign_covering_buckets(
            cohorts.select("*", *aliased_exprs(width="1"))
        )
    )

    def find_edges(pairs: DataFrame) -> DataFrame:
        similar = signal_sets.similar_pairs(pairs, sets, min_similarity)
        return similar.where("indicator_ticker = other_signal").select("node", "other")

    representatives = members.groupBy("bucket").agg(*aliased_exprs(other="min(node)"))
    seed_components = connected_components(
        find_edges(lookup(members, representatives, ["bucket"]).where("node <> other"))
    )

    def label_by_component(entries: DataFrame) -> DataFrame:
        return relabel(
            entries.select("*", *aliased_exprs(label="node", seeking="true")),
            seed_components,
            "label",
        )

    rehashed = materialize(
        signal_sets.assign_covering_buckets(
            signal_sets.find_cohorts_to_widen(cohorts, label_by_component(members))
        )
    )
    cross_edges = find_edges(
        signal_sets.find_candidate_pairs(
            label_by_component(rehashed), min_similarity
        ).where("node < other")
    )
    merged_components = connected_components(
        relabel(cross_edges, seed_components, "node", "other")
    )

    components = relabel(
        relabel(sets.select("set_key", "node"), seed_components, "node"),
        merged_components,
        "node",
    )
    assignments = branches.select("branch", "set_key").join(components, "set_key")
    families = assignments.groupBy("node").agg(
        *aliased_exprs(family="min(branch)", family_size="count(*)")
    )
    singletons = branches.where("set_key IS NULL").select(
        "branch", *aliased_exprs(family="branch", family_size="1L")
    )
    return (
        lookup(assignments, families, ["node"])
        .select(*singletons.columns)
        .unionByName(singletons)
    )


def find_near_duplicates(compacted: DataFrame) -> DataFrame:
    """For each branch that fires, find a similar one with the same traded ticker and a different signal ticker.

    Candidates come from MinHash LSH, so a match can be missed; the reported similarity is exact. The first pass finds
    a provisional match and measures each set's bucket sizes. The second looks only for clearly better matches, with
    band widths based on those sizes. Rules that fire on most days are all similar, and wide bands prevent them
    from all colliding.
    """
    branches = signal_sets.build_signal_sets(compacted)
    sets = signal_sets.deduplicate_sets(branches)
    signatures = signal_sets.with_min_hashes(sets).withColumnRenamed(
        "indicator_ticker", "label"
    )

    def find_matches(pairs: DataFrame) -> DataFrame:
        similar = signal_sets.similar_pairs(pairs, sets, NEAR_DUPLICATE_SIMILARITY)
        return similar.select(
            "node", *aliased_exprs(rival="struct(similarity, other_branch AS twin)")
        )

    seed_pairs = _find_seed_candidates(signatures)
    seed_matches = materialize(
        find_matches(seed_pairs).groupBy("node").agg(*aliased_exprs(rival="max(rival)"))
    )
    collision_rates = seed_pairs.groupBy("node").agg(
        *aliased_exprs(crowd=f"sum(others) / {_HUB_BANDS}")
    )
    seed_stats = (
        signatures.select("node", "trading_ticker")
        .join(seed_matches, "node", "left")
        .join(collision_rates, "node", "left")
    )
    search_plan = _plan_band_searches(seed_stats)
    band_configs = search_plan.groupBy("trading_ticker", "width").agg(
        *aliased_exprs(bands="max(own_bands)")
    )
    hash_inputs = lookup(signatures, band_configs, ["trading_ticker"]).join(
        search_plan, ["node", "trading_ticker", "width"], "left"
    )
    query_flag = aliased_exprs(seeking="coalesce(band < own_bands, false)")
    entries = signal_sets.assign_min_hash_buckets(
        force_repartition(hash_inputs, "node")
    )
    members = materialize(
        entries.select("bucket", "node", "label", "size", *query_flag)
    )
    matches = seed_matches.unionByName(
        find_matches(
            signal_sets.find_candidate_pairs(members, NEAR_DUPLICATE_SIMILARITY)
        )
    )

    best = sets.select("set_key", "node").join(
        matches.groupBy("node").agg(*aliased_exprs(rival="max(rival)")), "node", "left"
    )
    return (
        branches.select("branch", "set_key")
        .join(best, "set_key")
        .select("branch", "rival.twin", "rival.similarity")
    )


def _find_seed_candidates(signatures: DataFrame) -> DataFrame:
    """Return a candidate (``other``) and collision count (``others``) per ``node`` and narrow-band bucket.

    Only buckets with several signal tickers are used, so the first or last member is a candidate for any member.
    """
    band_params = aliased_exprs(width=str(_NARROWEST_BAND), bands=str(_HUB_BANDS))
    members = materialize(
        signal_sets.assign_min_hash_buckets(signatures.select("*", *band_params))
    )
    bucket_aggs = aliased_exprs(
        first="min(struct(label, node))",
        last="max(struct(label, node))",
        others="count(*) - 1",
    )
    representatives = (
        members.groupBy("bucket").agg(*bucket_aggs).where("first.label <> last.label")
    )
    candidate = aliased_exprs(other="if(label = first.label, last, first).node")
    return materialize(
        lookup(members, representatives, ["bucket"]).select(
            "node", *candidate, "others"
        )
    )


def _plan_band_searches(seed_stats: DataFrame) -> DataFrame:
    """Choose the band ``width`` and band count (``own_bands``) for each set whose match could still improve.

    Wider bands give smaller buckets, but more bands are needed, and every set of the traded ticker must be hashed
    for them. Queries with similar requirements therefore share the width that minimizes their total cost. The
    choice affects cost, not recall.
    """
    target_similarity = f"greatest({_SOUGHT_FROM}D, rival.similarity + {_TOLERANCE}D)"
    with_counts = lookup(
        seed_stats,
        seed_stats.groupBy("trading_ticker").agg(*aliased_exprs(sets="count(*)")),
        ["trading_ticker"],
    )
    search_params = aliased_exprs(
        sought=target_similarity,
        level=f"floor(50 * {target_similarity})",
        is_crowded="crowd > 1",
    )
    queries = with_counts.fillna({"crowd": 0}).select("*", *search_params)
    options = (
        materialize(queries.where("sought < 1"))
        .select(
            "*",
            *aliased_exprs(
                width=f"explode(sequence({_NARROWEST_BAND}, {_WIDEST_BAND}))"
            ),
        )
        .select(
            "*",
            *aliased_exprs(
                own_bands=f"int(ceil({_EXPECTED_COLLISIONS} / pow(sought, width)))"
            ),
        )
    )
    expected_pairs = (
        f"sum(own_bands * sets * pow(crowd / sets, width / {_NARROWEST_BAND}))"
    )
    group_keys = ["trading_ticker", "level", "is_crowded"]
    cost = aliased_exprs(
        work=f"max(own_bands * sets) + {signal_sets.PAIR_COST} * {expected_pairs}"
    )
    total_costs = options.groupBy(*group_keys, "width").agg(*cost)
    best_widths = total_costs.groupBy(*group_keys).agg(
        *aliased_exprs(width="min(struct(work, width)).width")
    )
    return lookup(options, best_widths, [*group_keys, "width"]).select(
        "node", "trading_ticker", "width", "own_bands"
    )
