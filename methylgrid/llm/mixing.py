"""Mix sources to target weights by Pfair scheduling (Baruah et al. 1996), in DataFrame operations.

Each source's documents are randomly ordered and split into blocks. With weight ``w``, block ``k``
is released at slot ``floor(k / w)`` and is due before slot ``ceil((k + 1) / w)``. Slots are
assigned to released blocks earliest deadline first, which meets all deadlines. After any ``t``
slots, each source that is not exhausted is therefore less than one block from its share ``w * t``.

Sources and blocks are stored as DataFrame rows, so there is no limit on their number.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from methylgrid.llm.deadlines import assign_slots, add_running_total
from methylgrid.llm.inputs import get_shuffle_partitions
from methylgrid.llm.joins import broadcast_if_small
from methylgrid.runtime import create_local_table, materialize_table

BLOCK_SIZE = 8
MINOR_SHARE = 0.02
# Key for the weight shared by all sources without an explicit weight, including the null source.
OTHER_SOURCES = None
_OTHER_LANE = -1
_SLICES_PER_PARTITION = 8
_SLICE_KEY = ["lane", "slice"]
# Relative tolerance for treating a quotient as an integer, to absorb floating-point error.
_TOLERANCE = 2.0**-50
# Up to this slot, the accumulated error stays below one slot, so all deadlines can be met.
_MAX_SLOT = 2**47

# A mapping from source to weight, or a DataFrame with one ``source``, ``weight`` row per source.
Weights = Mapping[str | None, float] | DataFrame


def compute_temperature_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return each ``source`` with a ``weight`` of its row count raised to ``exponent``.

    Exponents below 1 downweight dominant sources. Null is treated as a separate source.
    """
    return docs.groupBy("source").agg(
        F.pow(F.count("*"), F.lit(exponent)).alias("weight")
    )


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    *,
    minor_share: float = MINOR_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and position in the mixed stream.

    - ``weight``: the source's target weight, normalized by the sum of all weights.
    - ``block``, ``release``, ``deadline``, ``slot``: the row's block of ``block_size`` documents,
      and that block's release slot, deadline and assigned slot. Ties are broken by source name.
    - ``position``: the document's position in the stream.
    - ``in_mix``: whether the row comes before a source is exhausted and the weights no longer hold.
      The first sources to be exhausted do not end the mix as long as they together hold at most
      ``minor_share`` of the documents; their share of the later slots stays empty.

    Rows whose source has no positive weight, either its own or ``OTHER_SOURCES``, get nulls and are
    excluded from the mix. Texts are never read. Rows with duplicate or null ids get adjacent ranks
    within their source, empty input returns no rows, and extra columns are ignored.
    """
    ids = docs.select("doc_id", "source")
    rows, schedule = _prepare_mix(ids, weights, block_size, minor_share, seed)
    return schedule.place(rows).select(
        "row.*",
        "weight",
        F.when(F.isnotnull("slot"), F.col("block")).alias("block"),
        "release",
        "deadline",
        "slot",
        "position",
        "in_mix",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    *,
    minor_share: float = MINOR_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that :func:`schedule_sources` puts in the mix, unchanged and in stream order.

    The schedule is computed from ids alone. It maps ranges of each source's random sort key
    (``draw``) to output partitions, so selected texts are shuffled once and surplus texts not at
    all. Falls back to a global sort only if rows with the same id span a partition boundary.
    """
    rows, schedule = _prepare_mix(docs, weights, block_size, minor_share, seed)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = F.expr(
        f"int(cast(slot AS decimal(19)) * {n_partitions} div {max(schedule.end, 1)}) AS part"
    )
    routes = materialize_table(
        _build_routes(schedule.place(rows.drop("row")), partition_id)
    )
    if _has_overlapping_routes(routes):
        return schedule.place(rows).where("in_mix").orderBy("position").select("row.*")
    routed_rows = rows.join(broadcast_if_small(routes), _SLICE_KEY).where(
        "draw BETWEEN first_draw AND last_draw"
    )
    # Union the block slots with the texts, because a join would shuffle the texts a second time.
    block_slots = schedule.blocks.where(f"slot < {schedule.end}").select(
        "lane", "block", "slot", partition_id
    )
    return (
        routed_rows.unionByName(block_slots, allowMissingColumns=True)
        .repartitionById(n_partitions, "part")
        .withColumn("rank", _rank_in_lane("part", *_SLICE_KEY))
        .withColumn("block", F.expr(f"coalesce(block, rank div {block_size})"))
        .withColumn(
            "slot", F.max("slot").over(Window.partitionBy("part", "lane", "block"))
        )
        .where("rank IS NOT NULL AND slot IS NOT NULL")
        .sortWithinPartitions("slot", "rank")
        .select("row.*")
    )


@dataclass(frozen=True)
class _MixSchedule:
    """The block slots and slice offsets of each lane, and the mix's exclusive end slot."""

    blocks: DataFrame
    slices: DataFrame
    block_size: int
    end: int

    def place(self, rows: DataFrame) -> DataFrame:
        """Add each row's block and its position in the stream."""
        return (
            rows.join(self.slices, _SLICE_KEY)
            .withColumn("rank", _rank_in_lane(*_SLICE_KEY))
            .withColumn("block", F.expr(f"rank div {self.block_size}"))
            .join(self.blocks, ["lane", "block"], "left")
            .withColumn(
                "position",
                F.expr(f"slot * {self.block_size} + rank % {self.block_size}"),
            )
            .withColumn("in_mix", F.coalesce(F.col("slot") < self.end, F.lit(False)))
        )


def _prepare_mix(
    docs: DataFrame, weights: Weights, block_size: int, minor_share: float, seed: int
) -> tuple[DataFrame, _MixSchedule]:
    """Assign each packed ``row`` to a ``lane`` and ``slice``, and build the mix schedule.

    A lane is the numeric id of a weighted source. All other sources share one lane.
    """
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = create_local_table(
            docs.sparkSession, weight_rows, "source string, weight double"
        )
    lanes = materialize_table(_build_lanes(docs, weights))
    totals = lanes.selectExpr(
        "count_if(weight < 0 OR weight >= double('inf')) AS n_senseless",
        "coalesce(max(weight), 1) AS top_weight",
        "coalesce(sum(size), 0) AS n_rows",
        "coalesce(sum(size) FILTER (WHERE weight > 0), 0) AS n_weighted",
        "coalesce(sum(size) FILTER (WHERE source IS NULL), 0) AS n_other",
    ).first()
    if block_size < 1 or totals.n_senseless:
        raise ValueError("Sizes must be positive, and weights finite and not negative.")
    weighted_lanes = _add_strides(lanes.where("weight > 0"), totals.top_weight)
    blocks, end_slot = _schedule_blocks(
        weighted_lanes, block_size, minor_share * totals.n_weighted
    )
    rows = _slice_lanes(docs, lanes, totals, seed)
    slice_offset = F.sum("count").over(
        Window.partitionBy("lane").orderBy("slice")
    ) - F.col("count")
    slices = broadcast_if_small(
        rows.groupBy(_SLICE_KEY)
        .count()
        .select(*_SLICE_KEY, slice_offset.alias("before"))
    )
    return rows, _MixSchedule(blocks, slices, block_size, end_slot)


def _build_lanes(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the ``size`` and ``lane`` of each weighted source, and of all others combined."""
    weights = weights.select("source", F.col("weight").cast("double")).where(
        "weight != 0"
    )
    lane_id = F.when(F.isnull("source"), _OTHER_LANE).otherwise(
        F.monotonically_increasing_id()
    )
    return (
        docs.groupBy("source")
        .count()
        .join(weights, "source", "full")
        .groupBy(F.when(F.isnotnull("weight"), F.col("source")).alias("source"))
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("size"),
            F.max("weight").alias("weight"),
        )
        .withColumn("lane", lane_id)
    )


def _add_strides(lanes: DataFrame, max_weight: float) -> DataFrame:
    """Normalize each ``weight`` and add its reciprocal, the ``stride`` in slots between blocks."""
    relative_weight = F.col("weight") / max_weight
    # Sum as decimals, because a sum of doubles depends on row order.
    total_weight = float(
        lanes.agg(F.sum(relative_weight.cast("decimal(38, 26)"))).first()[0] or 1
    )
    return lanes.withColumns(
        {
            "weight": relative_weight / total_weight,
            "stride": total_weight / relative_weight,
        }
    )


def _schedule_blocks(
    lanes: DataFrame, block_size: int, max_minor_rows: float
) -> tuple[DataFrame, int]:
    """Return each block's window and ``slot``, and the first slot a major source cannot fill."""
    source_order = F.asc_nulls_last("source")
    n_blocks = F.col("n_blocks")
    block = F.col("block")
    lanes = lanes.withColumn(
        "n_blocks", F.expr(f"(size + {block_size - 1}) div {block_size}")
    )
    exhaustion_order = [_release_slot(n_blocks), _deadline_slot(n_blocks), source_order]
    lanes = add_running_total(lanes, "run_out", F.col("size"), exhaustion_order)
    is_major = F.col("run_out") > max_minor_rows
    exhaustion_slot, horizon = lanes.agg(
        F.min(F.when(is_major, _release_slot(n_blocks))), F.max(_release_slot(n_blocks))
    ).first()
    if (horizon or 0) > _MAX_SLOT:
        raise ValueError(
            f"These weights spread the blocks over more than {_MAX_SLOT:,} slots."
        )
    # Give each lane one sentinel block past its last, due no earlier than the slot at which the
    # first major lane is exhausted.
    sentinel_block = F.greatest(
        n_blocks, F.floor((exhaustion_slot or 0) * F.col("weight") * (1 + _TOLERANCE))
    )
    all_blocks = _explode_blocks(lanes).unionByName(
        lanes.withColumn("block", sentinel_block)
    )
    windows = all_blocks.withColumns(
        {"release": _release_slot(block), "deadline": _deadline_slot(block)}
    )
    scheduled = materialize_table(assign_slots(windows, [source_order]))
    end_slot = (
        scheduled.where(is_major & (block >= n_blocks)).agg(F.min("slot")).first()[0]
        or 0
    )
    blocks = scheduled.where(block < n_blocks)
    return (
        blocks.select("lane", "block", "weight", "release", "deadline", "slot"),
        end_slot,
    )


def _explode_blocks(lanes: DataFrame, chunk_size: int = 1_024) -> DataFrame:
    """Explode lanes to one row per ``block``, spread across tasks in chunks of ``chunk_size``."""
    block_range = F.expr(f"sequence(start, least(start + {chunk_size}, n_blocks) - 1)")
    return (
        lanes.where("n_blocks > 0")
        .withColumn(
            "start", F.expr(f"explode(sequence(0L, n_blocks - 1, {chunk_size}L))")
        )
        .repartition("lane", "start")
        .withColumn("block", F.explode(block_range))
        .drop("start")
    )


def _release_slot(block: Column) -> Column:
    return F.floor(block * F.col("stride") * (1 + _TOLERANCE))


def _deadline_slot(block: Column) -> Column:
    return F.ceil((block + 1) * F.col("stride") * (1 - _TOLERANCE))


def _slice_lanes(
    docs: DataFrame, lanes: DataFrame, totals: Row, seed: int
) -> DataFrame:
    """Pack each ``row`` with its ``lane``, a 63-bit sort key ``draw``, and that key's ``slice``."""
    lane_lookup = broadcast_if_small(
        lanes.select("source", "lane", "size"), F.octet_length("source")
    )
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    rows = docs.select(F.struct("*").alias("row"), "source", sort_key.alias("draw"))
    n_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    slices_per_lane = F.expr(
        f"1 + {n_slices} * coalesce(size, {totals.n_other}) div {1 + totals.n_rows}"
    )
    return rows.join(lane_lookup, "source", "left").select(
        "row",
        "draw",
        F.coalesce("lane", F.lit(_OTHER_LANE)).alias("lane"),
        F.shiftright(F.shiftright("draw", 31) * slices_per_lane, 32).alias("slice"),
    )


def _rank_in_lane(*partition_cols: str) -> Column:
    """Return a row's zero-based rank in its lane, given its window's start offset in ``before``."""
    return (
        F.col("before")
        + F.row_number().over(Window.partitionBy(*partition_cols).orderBy("draw"))
        - 1
    )


def _build_routes(scheduled_rows: DataFrame, partition_id: Column) -> DataFrame:
    """Return the ``draw`` range that each ``slice`` sends to each output partition."""
    return (
        scheduled_rows.where("in_mix")
        .groupBy(*_SLICE_KEY, partition_id)
        .agg(
            F.min("draw").alias("first_draw"),
            F.max("draw").alias("last_draw"),
            F.min("rank").alias("before"),
        )
    )


def _has_overlapping_routes(routes: DataFrame) -> bool:
    previous_range_end = F.lag("last_draw").over(
        Window.partitionBy(_SLICE_KEY).orderBy("part")
    )
    return (
        routes.withColumn("previous", previous_range_end)
        .where("previous = first_draw")
        .count()
        > 0
    )
