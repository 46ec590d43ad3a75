"""Convert chat logs to training texts. Logs often snapshot a conversation after every turn; only the longest is kept.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored. Only the
order of the turn numbers matters. A null role becomes ``unknown``, a null text becomes empty, a null turn sorts last,
and rows with a null ``conv_id`` are dropped. Duplicate rows count once. Distinct rows with the same turn number are
all kept, ordered by role and then by a digest of their text.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.sql import aliased_exprs
from rulescreen.llm.tasks import broadcast_if_small, sanitize_utf8
from rulescreen.session import as_table

SEGMENT_TURNS = 1024
_MAX_TURN = 2**63 - 1
_SEGMENT_KEYS = ["conv_id", "segment"]
_PRECEDING_SEGMENTS_WINDOW = "PARTITION BY conv_id ORDER BY segment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_TURNS_WINDOW = (
    "PARTITION BY conv_id, segment ORDER BY turn, role, digest ROWS UNBOUNDED PRECEDING"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The markup around each turn, the role to train on and the role that prompts. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    asking_role: str = "user"


def deduplicate_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return ``conv_id`` and ``n_turns`` for each conversation whose roles and texts are not a prefix of a longer one.

    Among exact duplicates the smallest id is kept, and ``n_copies`` counts them. Only digests are shuffled. The
    128-bit hash of a prefix is the previous prefix's hash XOR a hash of the new turn and its position.
    """
    numbered_turns = _add_turn_positions(
        as_table(_clean_turns(turns, segment_turns).drop("text").distinct())
    )
    hash_exprs = aliased_exprs(
        high="xxhash64(position, digest)", low="xxhash64(digest, position)"
    )
    prefixes = as_table(
        _add_running_aggregates(
            numbered_turns.select("*", *hash_exprs), "bit_xor", "{} ^ {}", "high", "low"
        ).select(
            "conv_id",
            "high",
            "low",
            *aliased_exprs(n_turns="position", is_whole="position = total_position"),
        )
    )
    join_keys = ["high", "low", "n_turns"]
    conversations = (
        prefixes.where("is_whole")
        .groupBy(*join_keys)
        .agg(*aliased_exprs(conv_id="min(conv_id)", n_copies="count(*)"))
    )
    proper_prefixes = prefixes.where("NOT is_whole").select(*join_keys).distinct()
    return conversations.join(proper_prefixes, join_keys, "left_anti").select(
        "conv_id", "n_turns", "n_copies"
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
    part_turns: int | None = None,
) -> DataFrame:
    """Render each deduplicated conversation as a row of ``conv_id``, ``part``, ``n_turns``, ``text`` and metadata.

    ``trained_spans`` are zero-based, end-exclusive character ranges of ``text`` covering the trained role's texts and
    end-of-turn markers. ``has_markup`` flags a role or text that contains the template's own markers and so could
    inject a turn; it is rendered unescaped. ``part`` is 0 unless ``part_turns`` is set, which splits a long
    conversation into rows of about that many turns. Each additional row starts with an ``asking_role`` turn.
    """
    cleaned_turns = _clean_turns(turns, segment_turns)
    retained_ids = broadcast_if_small(
        as_table(deduplicate_conversations(turns, segment_turns).select("conv_id"))
    )
    # The join key is also the grouping key, so the texts of unsplit conversations are shuffled only once.
    retained_turns = cleaned_turns.join(retained_ids, "conv_id", "left_semi")
    agg_exprs = aliased_exprs(
        turns="sort_array(collect_set(struct(turn, role, hex(digest) AS digest, text)))"
    )
    if part_turns:
        overflow_parts = broadcast_if_small(
            as_table(
                _assign_overflow_parts(retained_turns, template.asking_role, part_turns)
            )
        )
        with_parts = retained_turns.join(
            overflow_parts, ["conv_id", "turn", "digest"], "left"
        ).fillna({"part": 0})
        grouped = with_parts.groupBy("conv_id", "part").agg(*agg_exprs)
    else:
        grouped = retained_turns.groupBy("conv_id").agg(
            *aliased_exprs(part="0L"), *agg_exprs
        )
    return grouped.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(
            F.transform("turns", lambda turn: _render_turn(turn, template)), ""
        ).alias("text"),
        _compute_training_spans(F.col("turns"), template).alias("trained_spans"),
        F.exists("turns", lambda turn: _contains_markup(turn, template)).alias(
            "has_markup"
        ),
    )


def _assign_overflow_parts(
    cleaned_turns: DataFrame, asking_role: str, part_turns: int
) -> DataFrame:
    """Return the turns after part 0 with their ``part``, derived from the position of the most recent prompt."""
    numbered_turns = _add_turn_positions(
        as_table(cleaned_turns.drop("text").distinct())
    )
    with_prompt_positions = numbered_turns.select(
        "*", F.when(F.col("role") == asking_role, F.col("position")).alias("asked_at")
    )
    parts = _add_running_aggregates(
        with_prompt_positions, "max", "greatest({}, {})", "asked_at"
    )
    return parts.select(
        "conv_id",
        "turn",
        "digest",
        *aliased_exprs(part=f"(asked_at - 1) div {part_turns}"),
    ).where("part > 0")


def _add_turn_positions(turns: DataFrame) -> DataFrame:
    return _add_running_aggregates(
        turns.withColumn("position", F.lit(1)), "sum", "{} + {}", "position"
    )


def _contains_markup(turn: Column, template: ChatTemplate) -> Column:
    markers = filter(None, (template.before_role, template.end_of_turn))
    return reduce(
        or_,
        (
            turn[field].contains(marker)
            for marker in markers
            for field in ("role", "text")
        ),
        F.lit(False),
    )


def _clean_turns(turns: DataFrame, segment_turns: int) -> DataFrame:
    filled = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce(sanitize_utf8("role"), F.lit("unknown")).alias("role"),
        F.coalesce(sanitize_utf8("text"), F.lit("")).alias("text"),
    )
    digest_expr = (
        "substring(unhex(sha2(concat(length(role), ':', role, text), 256)), 1, 16)"
    )
    return filled.select(
        "*", *aliased_exprs(segment=f"turn div {segment_turns}", digest=digest_expr)
    )


def _add_running_aggregates(
    turns: DataFrame, agg_func: str, combine_template: str, *columns: str
) -> DataFrame:
    """Replace each column with its running aggregate over the conversation, and add ``total_<column>``.

    Each window covers one segment, or one row per segment, so a very long conversation is spread over many tasks.
    """
    segment_totals = turns.groupBy(*_SEGMENT_KEYS).agg(
        *aliased_exprs(**{name: f"{agg_func}({name})" for name in columns})
    )
    preceding_exprs = {
        f"before_{name}": f"coalesce({agg_func}({name}) OVER ({_PRECEDING_SEGMENTS_WINDOW}), 0)"
        for name in columns
    }
    total_exprs = {
        f"total_{name}": f"{agg_func}({name}) OVER (PARTITION BY conv_id)"
        for name in columns
    }
    joined = turns.join(
        segment_totals.select(
            *_SEGMENT_KEYS, *aliased_exprs(**preceding_exprs, **total_exprs)
        ),
        _SEGMENT_KEYS,
    )
    segment_exprs = {
        name: f"{agg_func}({name}) OVER ({_CUMULATIVE_TURNS_WINDOW})"
        for name in columns
    }
    running_columns = {
        name: F.expr(combine_template.format(f"before_{name}", expr))
        for name, expr in segment_exprs.items()
    }
    return joined.withColumns(running_columns).drop(*preceding_exprs)


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    suffix = F.lit(template.end_of_turn + template.separator)
    return F.concat(
        F.lit(template.before_role),
        turn["role"],
        F.lit(template.after_role),
        turn["text"],
        suffix,
    )


def _compute_training_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        length = acc["length"] + F.length(_render_turn(turn, template))
        end = length - len(template.separator)
        span = F.struct(
            (end - len(template.end_of_turn) - F.length(turn["text"])).alias("start"),
            end.alias("end"),
        )
        updated_spans = F.when(
            turn["role"] == template.trained_role, F.array_append(acc["spans"], span)
        )
        return F.struct(
            length.alias("length"), updated_spans.otherwise(acc["spans"]).alias("spans")
        )

    initial_value = F.expr(
        "struct(0 AS length, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]
