"""Similarity search over *signal sets*, the days on which rules fired, without comparing all pairs.

Similarity is the Jaccard index: intersection size divided by union size. Locality-sensitive hashing (LSH) assigns
sets to buckets, and only sets that share a bucket are compared.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.matrices import matrix_to_nullable_list_array
from rulescreen.functions.sql import evaluate_once, typed_literal, aliased_exprs
from rulescreen.operators.branches import decode
from rulescreen.operators.calendars import PAIR_KEYS
from rulescreen.operators.keyed import lookup, salted_join
from rulescreen.session import materialize, force_repartition, repartition_by_keys

# MinHash signature length. Each LSH band samples `width` hashes from the signature.
_NUM_MIN_HASHES = 512
# Hamming distance bounds are rounded up to one of these values, each about 25% larger than the previous one.
_DISTANCE_BOUNDS = typed_literal(
    sorted({int(1.25**step) for step in range(70)}), "array<int>"
)
_MAX_CODE_WIDTH = 12
# Approximate cost of fetching and comparing two sets, relative to the cost of one bucket entry.
PAIR_COST = 16


def build_signal_sets(compacted: DataFrame) -> DataFrame:
    """Return each branch with its ticker pair, its signal ``days`` and a ``set_key`` hash of the tickers and days.

    The key is null for branches that are malformed or never fire.
    """
    signal_days = "sort_array(collect_list(unix_date(trade_date)) FILTER (WHERE condition_met = 1))"
    key = f"if(well_formed AND size(fired) > 0, sha2(concat_ws('-', {', '.join(PAIR_KEYS)}, string(fired)), 256), NULL)"
    by_branch = (
        repartition_by_keys(compacted, "branch")
        .groupBy("branch")
        .agg(*aliased_exprs(fired=signal_days))
    )
    return materialize(
        decode(by_branch).select(
            "branch", *PAIR_KEYS, *aliased_exprs(days="fired", set_key=key)
        )
    )


def deduplicate_sets(branches: DataFrame) -> DataFrame:
    """Deduplicate ``build_signal_sets`` by key, keeping the smallest branch and adding a ``node`` ID and ``size``."""
    keyed = branches.where("set_key IS NOT NULL")
    distinct = keyed.groupBy("set_key", *PAIR_KEYS).agg(
        *aliased_exprs(branch="min(branch)", days="first(days)")
    )
    node_cols = aliased_exprs(size="size(days)", node="monotonically_increasing_id()")
    return materialize(force_repartition(distinct, "set_key").select("*", *node_cols))


def assign_size_cohorts(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Assign each set to every ``cohort`` (ticker pair and distance bound ``slack``) that could contain a match.

    If two sets meet ``similarity``, their Hamming distance is below a bound determined by the smaller set's size.
    Each set therefore gets one row for every bound that a match of equal or smaller size could have.
    """
    numerator, denominator = similarity.as_integer_ratio()

    def distance_bound_expr(size: str) -> str:
        max_distance = f"({size} * {denominator - numerator}) div {numerator}"
        return f"array_min(filter({_DISTANCE_BOUNDS}, n -> n > {max_distance}))"

    min_match_size = f"((size * {numerator} + {denominator - 1}) div {denominator})"
    return (
        sets.select(
            "*",
            evaluate_once(
                fewest=distance_bound_expr(min_match_size),
                most=distance_bound_expr("size"),
            ),
        )
        .select(
            "*",
            *aliased_exprs(
                slack=f"explode(filter({_DISTANCE_BOUNDS}, n -> n BETWEEN fewest AND most))"
            ),
        )
        .select(
            "node",
            "size",
            "days",
            "slack",
            *aliased_exprs(cohort=f"xxhash64({', '.join(PAIR_KEYS)}, slack)"),
        )
    )


def assign_covering_buckets(cohorts: DataFrame) -> DataFrame:
    """Assign covering LSH buckets. Sets in a cohort always collide if they differ in fewer than ``slack`` days.

    Days are split into enough parts that at least one contains fewer than ``width`` differences. Each day gets a
    ``width``-bit code, and a mask selects the days whose code shares an odd number of set bits with it. With fewer
    differences than bits, some mask selects none of them, so both sets hash identically (Pagh, *Locality-sensitive
    Hashing without False Negatives*, 2016). Wider codes produce more buckets, each with far fewer members.
    """
    lsh_params = aliased_exprs(
        parts="int(ceil(slack / width))", masks="shiftleft(1, width) - 1"
    )
    # Fibonacci hashing distributes any date range evenly, with or without weekends.
    part = "int(shiftright((d * 2654435769L & 4294967295L) * parts, 32))"
    # Zero-hash placeholder rows preserve the parts in which a set has no days.
    day_hash_rows = f"""inline(concat(
        transform(days, d -> named_struct(
            'part', {part}, 'code', 1 + pmod(hash(d, width), masks), 'mark', xxhash64(d))),
        transform(sequence(0, parts - 1), p -> named_struct('part', p, 'code', 0, 'mark', 0L))))"""
    # XOR is linear, so aggregate once per bit and derive each mask's hash from the aggregates of its set bits.
    xor_by_bit = {
        f"lane_{bit}": f"bit_xor(mark * bit_get(code, {bit}))"
        for bit in range(_MAX_CODE_WIDTH)
    }
    masked_hash = " ^ ".join(
        f"({column} * bit_get(mask, {bit}))" for bit, column in enumerate(xor_by_bit)
    )
    return (
        repartition_by_keys(cohorts, "node")
        .select("*", *lsh_params)
        .selectExpr("node", "size", "cohort", "masks", day_hash_rows)
        .groupBy("node", "size", "cohort", "masks", "part")
        .agg(*aliased_exprs(**xor_by_bit))
        .select("*", *aliased_exprs(mask="explode(sequence(1, masks))"))
        .select(
            "node",
            "size",
            "cohort",
            *aliased_exprs(bucket=f"xxhash64(cohort, part, mask, {masked_hash})"),
        )
    )


def find_cohorts_to_widen(cohorts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the cohorts whose width-1 buckets hold ``members`` with different labels, with a new code ``width``.

    Each extra bit roughly doubles the bucket entries and cuts random collisions per entry to a third, so the width
    is chosen to balance the two costs. It affects performance only, never which edges are found.
    """
    label_counts = members.groupBy("cohort", "bucket", "label").agg(
        *aliased_exprs(members="count(*)")
    )
    collision_aggs = aliased_exprs(
        entries="sum(members)", meetings="pow(sum(members), 2) - sum(pow(members, 2))"
    )
    buckets = label_counts.groupBy("cohort", "bucket").agg(*collision_aggs)
    collision_rates = (
        buckets.groupBy("cohort")
        .agg(*aliased_exprs(rivals="sum(meetings) / sum(entries)"))
        .where("rivals > 0")
    )
    balanced_width = (
        f"int(least(round(2 + log(3, rivals * {PAIR_COST})), slack, {_MAX_CODE_WIDTH}))"
    )
    width = aliased_exprs(width=f"if(rivals > 2, {balanced_width}, 1)")
    return lookup(cohorts, collision_rates, ["cohort"]).select(*cohorts.columns, *width)


def with_min_hashes(sets: DataFrame) -> DataFrame:
    """Replace each set's ``days`` with its MinHash signature, ``pool``."""
    signature = F.arrow_udf(_min_hashes, "array<int>")(
        F.expr("transform(days, d -> xxhash64(d))")
    )
    return materialize(sets.select("node", "size", *PAIR_KEYS, signature.alias("pool")))


def assign_min_hash_buckets(signatures: DataFrame) -> DataFrame:
    """Explode each row into ``bands`` LSH bands of ``width`` hashes, each with a ``band`` index and ``bucket``.

    Two sets with the same traded ticker collide in a band with probability ``similarity ** width``.
    """
    band_hashes = f"transform(sequence(1, width), place -> pool[pmod(hash(width, band, place), {_NUM_MIN_HASHES})])"
    buckets = f"transform(sequence(1, bands), band -> xxhash64(trading_ticker, band, {band_hashes}))"
    return signatures.selectExpr(
        "* EXCEPT (pool)", f"posexplode({buckets}) AS (band, bucket)"
    )


def find_candidate_pairs(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Pair each ``seeking`` node with every ``other`` in its buckets with a different ``label`` and compatible size.

    Rows with a bucket's most frequent label are never joined to each other, so one dominant label cannot cause
    a quadratic join.
    """
    counts = members.groupBy("bucket", "label").agg(*aliased_exprs(members="count(*)"))
    label_stats = counts.groupBy("bucket").agg(
        *aliased_exprs(labels="count(*)", crowd="max(struct(members, label)).label")
    )
    in_mixed_buckets = lookup(members, label_stats.where("labels > 1"), ["bucket"])
    flagged = materialize(
        in_mixed_buckets.select("*", *aliased_exprs(in_crowd="label = crowd"))
    )
    queries = flagged.where("seeking").select(
        "bucket", "node", "label", "size", *aliased_exprs(for_crowd="in_crowd")
    )
    join_flags = "explode(if(in_crowd, array(false), array(false, true)))"
    candidates = flagged.select(
        "bucket",
        *aliased_exprs(
            other="node", other_label="label", other_size="size", for_crowd=join_flags
        ),
    )
    size_filter = _ratio_at_least(
        "least(size, other_size)", "greatest(size, other_size)", similarity
    )
    return salted_join(queries, candidates, ["bucket", "for_crowd"], "node").where(
        f"label <> other_label AND {size_filter}"
    )


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the distinct pairs that trade the same ticker and meet ``similarity``, with their exact Jaccard index."""
    other_cols = aliased_exprs(
        other="node",
        other_signal="indicator_ticker",
        other_branch="branch",
        other_days="days",
    )
    return (
        pairs.select("node", "other")
        .distinct()
        .join(sets.select("node", *PAIR_KEYS, "days"), "node")
        .join(sets.select("trading_ticker", *other_cols), ["other", "trading_ticker"])
        .select("*", evaluate_once(both_days="size(array_intersect(days, other_days))"))
        .select(
            "*", *aliased_exprs(either_days="size(days) + size(other_days) - both_days")
        )
        .where(_ratio_at_least("both_days", "either_days", similarity))
        .select("*", *aliased_exprs(similarity="both_days / either_days"))
    )


def _ratio_at_least(part: str, total: str, share: Fraction) -> str:
    return f"{part} * {share.denominator} >= {total} * {share.numerator}"


def _min_hashes(day_hashes: pa.Array) -> pa.Array:
    """Compute a MinHash signature per non-empty list of day hashes. Odd multipliers permute the 64-bit integers."""
    multipliers = (
        np.random.default_rng(0).integers(0, 2**63, _NUM_MIN_HASHES, dtype=np.int64) * 2
        + 1
    )
    signatures = [
        np.multiply.outer(multipliers, days.values.to_numpy()).min(axis=1)
        for days in day_hashes
    ]
    return matrix_to_nullable_list_array(np.stack(signatures).astype(np.int32))
