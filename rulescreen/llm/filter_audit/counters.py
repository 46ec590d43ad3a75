"""Bit-packed counters: a single addition counts a document at every step of every filter order.

A document's outcome in every order depends only on its *mask*, the bitmask of filters that it fails. Each mask is
encoded as one big integer with a 64-bit field per outcome and step, set to 1 where the outcome occurs. Summing those
integers over a partition gives all of its counts. No field can exceed the partition's row count, which Spark stores
in 63 bits, so a sum never overflows into the next field.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.sql import aliased_exprs
from rulescreen.session import force_repartition

OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
_COUNTER_DTYPE = np.dtype("<i8")


def audit_filter_orders(
    flagged: DataFrame,
    filters: Mapping[str, str | Column],
    part_column: str | None = None,
    losses: Mapping[str, str | Column] | None = None,
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and one-based ``step``, including zero counts.

    ``filters`` maps a letter to the condition under which a row fails that filter. An order lists the letters in
    execution order, so k filters give k * k! rows per ``part``. The counts are:

    - ``kept``: remaining after the step. ``removed``: removed by the step.
    - ``redundant``: fail the step's filter but were removed earlier. ``unique_fails``: fail only that filter.
    - One per entry in ``losses``: removed by the step despite meeting that condition, such as being labelled good.
    - ``shapley``: the filter's removals summed over all orders. Divide by k! to get its Shapley value.

    Null conditions are treated as false. ``part`` is the empty string if its value is null or ``part_column`` is unset.
    Duplicate rows are all counted, empty input gives empty output, and other columns are ignored.
    """
    losses = losses or {}
    counts = [*OUTCOMES, *losses, "shapley"]
    if not filters or any(len(letter) != 1 for letter in filters):
        raise ValueError("Name at least one filter, and each by a single character.")
    if len({"part", "filter_order", "step", *map(str.lower, counts)}) < len(counts) + 3:
        raise ValueError(
            f"The losses {list(losses)} must not be named like other columns of the result."
        )

    part = (
        F.coalesce(F.col(part_column).cast("string"), F.lit(""))
        if part_column
        else F.lit("")
    )
    mask = sum(
        _to_indicator(condition) * (1 << bit)
        for bit, condition in enumerate(filters.values())
    )
    mask_counts = F.array(
        F.count("*"),
        *(F.sum(_to_indicator(condition)) for condition in losses.values()),
    )
    # Equal masks add equal integers, so pre-aggregate them before the shuffle. At most 2^k rows remain per part.
    by_mask = flagged.groupBy(part.alias("part"), mask.alias("mask")).agg(
        mask_counts.alias("tallies")
    )
    by_part = by_mask.groupBy("part").agg(
        *aliased_exprs(masks="collect_list(struct(mask, tallies))")
    )
    schema = ", ".join(
        [
            "part string, filter_order string, step int",
            *(f"`{name}` long" for name in counts),
        ]
    )
    return force_repartition(by_part, "part").mapInArrow(
        partial(_audit_partitions, "".join(filters), counts), schema
    )


class PackedCounters:
    """Bit layout of the packed counters: one block of fields per metric, first the ``OUTCOMES``, then the losses."""

    def __init__(self, filters: int, losses: int) -> None:
        self.orders = np.array(list(permutations(range(filters))))
        self._runs = len(OUTCOMES) + losses
        self._run_bits = 8 * _COUNTER_DTYPE.itemsize * self.orders.size
        self._packed: dict[int, tuple[int, int]] = {}

    def pack(self, mask: int, doc_count: int, *loss_counts: int) -> int:
        """Pack counters for ``doc_count`` documents with one mask, of which ``loss_counts`` meet each loss condition."""
        if mask not in self._packed:
            outcomes = self._outcomes(mask)
            self._packed[mask] = _pack_fields(outcomes), _pack_fields(
                outcomes[OUTCOMES.index("removed")]
            )
        packed_outcomes, packed_removals = self._packed[mask]
        packed_losses = (
            count * packed_removals << block * self._run_bits
            for block, count in enumerate(loss_counts, len(OUTCOMES))
        )
        return doc_count * packed_outcomes + sum(packed_losses)

    def unpack(self, total: int) -> np.ndarray:
        """Unpack summed counters into an array with one row per metric and one column per step of each order."""
        fields = np.frombuffer(
            total.to_bytes(self._runs * self._run_bits // 8, "little"), _COUNTER_DTYPE
        )
        return fields.reshape(self._runs, -1)

    def _outcomes(self, mask: int) -> np.ndarray:
        fails = (mask >> self.orders & 1).astype(bool)
        fail_counts = fails.cumsum(axis=1)
        is_single_failure = fail_counts[:, -1:] == 1
        return np.stack(
            [
                fail_counts == 0,
                fails & (fail_counts == 1),
                fails & (fail_counts > 1),
                fails & is_single_failure,
            ]
        )


def _pack_fields(fields: np.ndarray) -> int:
    return int.from_bytes(fields.astype(_COUNTER_DTYPE).tobytes(), "little")


def _to_indicator(condition: str | Column) -> Column:
    return F.when(
        F.col(condition) if isinstance(condition, str) else condition, 1
    ).otherwise(0)


def _audit_partitions(
    letters: str, counts: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counters = PackedCounters(len(letters), len(counts) - len(OUTCOMES) - 1)
    step_filters = counters.orders.ravel()
    order_labels = pa.array(
        [
            "".join(letters[index] for index in order)
            for order in counters.orders
            for _ in letters
        ]
    )
    steps = np.tile(
        np.arange(1, len(letters) + 1, dtype=np.int32), len(counters.orders)
    )
    for batch in batches:
        for part, masks in zip(batch["part"], batch["masks"].to_pylist()):
            metrics = counters.unpack(
                sum(counters.pack(entry["mask"], *entry["tallies"]) for entry in masks)
            )
            shapley = np.zeros(len(letters), np.int64)
            np.add.at(shapley, step_filters, metrics[OUTCOMES.index("removed")])
            columns = [
                pa.repeat(part, len(steps)),
                order_labels,
                steps,
                *metrics,
                shapley[step_filters],
            ]
            yield pa.record_batch(
                columns, names=["part", "filter_order", "step", *counts]
            )
