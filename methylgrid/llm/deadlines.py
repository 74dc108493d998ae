"""Earliest-deadline-first (EDF) scheduling of single-slot jobs using sorts and prefix sums.

A job never delays a higher-priority job. The higher-priority half of the jobs therefore occupies
the same slots as if it were scheduled alone, regardless of its internal order: every slot in which
one of its jobs is pending. A prefix sum finds those slots, the other half gets the rest, and both
halves are split recursively until each job has its own slot. The result matches sequential
scheduling, but no single task has to hold all jobs and idle slots cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from methylgrid.runtime import materialize_table

# Each group of 2**LOCAL_BITS jobs is scheduled within one task, without further shuffles.
LOCAL_BITS = 13
_EVENT_ORDER = ("time", "is_slot", "rank")

SortKeys = Sequence[Column | str]


def assign_slots(jobs: DataFrame, tie_breakers: SortKeys) -> DataFrame:
    """Give each job a ``slot`` at or after its ``release``, by ``deadline`` then ``tie_breakers``."""
    numbered = add_running_total(jobs, "rank", F.lit(1), ["deadline", *tie_breakers])
    ranked = materialize_table(numbered.withColumn("rank", F.col("rank") - 1))
    arrivals = ranked.selectExpr("rank", "release AS time", "false AS is_slot")
    events = arrivals.unionByName(_find_busy_slots(arrivals))
    n_bits = max(ranked.count() - 1, 0).bit_length()
    for bit in reversed(range(LOCAL_BITS, n_bits)):
        partitioned = _range_partition(
            events, [F.shiftright("rank", bit + 1), *_EVENT_ORDER]
        )
        events = _refine_slot_ranks(partitioned, bit, _scan_across_partitions)
    events = events.withColumn("piece", F.shiftright("rank", LOCAL_BITS)).repartition(
        "piece"
    )
    for bit in reversed(range(min(LOCAL_BITS, n_bits))):
        events = _refine_slot_ranks(events, bit, _scan_within_partitions)
    slots = events.where("is_slot").selectExpr("rank", "time AS slot")
    return ranked.join(slots, "rank").drop("rank")


def add_running_total(
    rows: DataFrame, name: str, value: Column, order: SortKeys
) -> DataFrame:
    """Add the inclusive running total of ``value`` as ``name``. ``order`` must have no ties."""
    return _scan_across_partitions(
        _range_partition(rows, order), name, F.sum, value, order
    ).drop("piece")


def _find_busy_slots(arrivals: DataFrame) -> DataFrame:
    """Return the slots in which any job is pending, which are the slots a FIFO schedule uses."""
    queue = _range_partition(arrivals, _EVENT_ORDER)
    queue = _scan_across_partitions(queue, "arrived", F.sum, F.lit(1), _EVENT_ORDER)
    queue = _scan_across_partitions(
        queue, "lowest", F.min, F.expr("arrived - time"), _EVENT_ORDER
    )
    return queue.selectExpr("0L AS rank", "arrived - lowest AS time", "true AS is_slot")


def _refine_slot_ranks(
    events: DataFrame, bit: int, scan: Callable[..., DataFrame]
) -> DataFrame:
    """Resolve one more bit of each slot's ``rank``, the rank of the job assigned to that slot."""
    delta = F.expr(f"if(is_slot, -1, 1 - getbit(rank, {bit}))")
    events = events.withColumn("group", F.shiftright("rank", bit + 1))
    events = scan(events, "balance", F.sum, delta, _EVENT_ORDER, "group")
    events = scan(
        events, "lowest", F.min, F.col("balance") - delta, _EVENT_ORDER, "group"
    )
    # The balance reaches a new minimum exactly at the slots with no higher-priority job pending.
    rank_expr = f"rank + if(balance < lowest, {1 << bit}L, 0L) AS rank"
    return events.selectExpr(rank_expr, "time", "is_slot", "piece")


def _range_partition(rows: DataFrame, order: SortKeys) -> DataFrame:
    """Range-partition by ``order`` and materialize the rows with their partition ID as ``piece``."""
    partitioned = rows.repartitionByRange(*order)
    return materialize_table(partitioned.withColumn("piece", F.spark_partition_id()))


def _scan_within_partitions(
    rows: DataFrame,
    name: str,
    fold: Callable,
    value: Column,
    order: SortKeys,
    *group: str,
) -> DataFrame:
    window = Window.partitionBy("piece", *group).orderBy(*order)
    return rows.withColumn(
        name, fold(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def _scan_across_partitions(
    rows: DataFrame,
    name: str,
    fold: Callable,
    value: Column,
    order: SortKeys,
    *group: str,
) -> DataFrame:
    """Add a running sum or minimum that carries over from preceding partitions."""
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_totals = rows.groupBy("piece", *group).agg(fold(value).alias("total"))
    carry_over = partition_totals.select(
        "piece", *group, fold("total").over(preceding_window).alias("carried")
    )
    joined = _scan_within_partitions(rows, name, fold, value, order, *group).join(
        F.broadcast(carry_over), ["piece", *group]
    )
    combined = (
        F.least(name, "carried")
        if fold is F.min
        else F.col(name) + F.zeroifnull("carried")
    )
    return joined.withColumn(name, combined).drop("carried")
