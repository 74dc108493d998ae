"""Compute pairwise sample comparisons over sites or regions.

A self-join on position would produce a row per sample pair at every position. Instead, positions
are hashed into slices and samples are split into chunks. For each pair of chunks, a task builds a
small dense matrix per slice and merges the partial sums, so it returns one row per sample pair
regardless of the number of positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from methylgrid.functions.arrays import (
    array_sum,
    bind_once,
    fill_with_mean,
    literal_array,
)
from methylgrid.functions.intervals import REGION_COLUMNS
from methylgrid.functions.labels import tissue_label
from methylgrid.operators.matrix import RegionMatrix, with_sample_columns
from methylgrid.operators.moments import (
    ZERO_VARIANCE_TOLERANCE,
    Sums,
    add_sums,
    centred_sums,
    merge_centred,
    squared_differences,
)
from methylgrid.operators.tiles import (
    TILE_KEYS,
    Partitioning,
    all_chunk_ids,
    replicate_to_tiles,
    count_chunks,
    hash_to_chunk,
    repartition_tiles,
)
from methylgrid.options import DEFAULT_RULE, THRESHOLD_MARGIN, MarkerRule
from methylgrid.runtime import MAX_SAMPLES, collect_bounded

Kernel = Callable[[np.ndarray, np.ndarray], Sums]

# A task's largest matrix (two chunks by one slice) uses about 32 MiB.
SAMPLES_PER_CHUNK = 512
_FEATURES_PER_SLICE = 4096
# This many samples give about 32,000 pairs, whose sums are cheaper to shuffle than a partition's
# values.
_FEW_SAMPLES = 256


def collect_samples_and_cardinality(
    df: DataFrame, keys: Sequence[str]
) -> tuple[list[str], int]:
    """Return the sorted sample IDs and the approximate cardinality of ``keys``, for task sizing."""
    n_keys = F.approx_count_distinct(F.xxhash64(*keys), 0.1)
    key_counts = dict(
        collect_bounded(df.rollup("sample_id").agg(n_keys), MAX_SAMPLES, "samples")
    )
    n_features = key_counts.pop(None, 0)
    return sorted(key_counts), n_features


def compute_pairwise_sums(
    values: DataFrame,
    keys: Sequence[str],
    n_samples: int,
    n_features: int,
    kernel: Kernel,
    chunk_size: int = SAMPLES_PER_CHUNK,
    merge: Callable[[Sums, Sums], Sums] = add_sums,
    n_partitions: int | None = None,
) -> DataFrame:
    """Compute the kernel's partial sums for each sample pair ``a < b``.

    A pair gets one row from each task in which both samples have a value for the same key.

    ``values`` has one ``meth_rate`` per ``sample_ord`` and distinct ``keys``. If it is already
    partitioned by ``keys`` into ``n_partitions`` and there are few samples, the shuffle is skipped.
    Each task then holds its whole partition in memory, so partition size must be bounded, for
    example by using ``estimate_num_partitions``.
    """
    stat_names = list(kernel(np.zeros((1, 1)), np.zeros((1, 1))))
    n_chunks = count_chunks(n_samples, chunk_size)
    partitioning = (
        Partitioning(n_partitions, keys)
        if n_partitions and n_samples <= _FEW_SAMPLES
        else None
    )
    if partitioning:
        n_slices = count_chunks(
            n_features / partitioning.n_partitions, _FEATURES_PER_SLICE
        )
    else:
        n_slices = max(
            count_chunks(n_features, _FEATURES_PER_SLICE),
            count_chunks(
                values.sparkSession.sparkContext.defaultParallelism, n_chunks**2
            ),
        )

    def sum_slice(rows: pa.Table, a: np.ndarray, b: np.ndarray) -> Sums:
        samples = np.union1d(a, b)
        col_idx = _factorize_keys(rows.select(list(keys)))
        dense = np.full((len(samples), col_idx.max() + 1), np.nan)
        dense[samples.searchsorted(rows["sample_ord"]), col_idx] = rows[
            "meth_rate"
        ].to_numpy()
        return kernel(dense[: len(a)], dense[-len(b) :])

    def sum_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = np.arange(n_samples, dtype=np.int32)
        for tile, slices in groupby(
            _iter_slices(batches, is_sorted=not partitioning), itemgetter(0)
        ):
            a, b = (samples[chunk * chunk_size :][:chunk_size] for chunk in tile)
            sums = reduce(merge, (sum_slice(rows, a, b) for _, rows in slices))
            i, j = np.nonzero((a[:, None] < b) & (sums["n"] > 0))
            pairs = {"a": a[i], "b": b[j]}
            yield pa.record_batch(
                pairs | {name: sums[name][i, j] for name in stat_names}
            )

    sliced = values.where(F.col("meth_rate").isNotNull()).select(
        *keys,
        F.col("sample_ord").cast("int"),
        "meth_rate",
        F.expr(f"int(sample_ord div {chunk_size:d})").alias("chunk"),
        hash_to_chunk(keys, n_slices).alias("slice"),
    )
    schema = "a int, b int, " + ", ".join(f"{name} double" for name in stat_names)
    tiles = replicate_to_tiles(sliced, all_chunk_ids(n_chunks)).drop("chunk")
    partitioned = repartition_tiles(tiles, n_chunks, n_slices, partitioning)
    if not partitioning:
        partitioned = partitioned.sortWithinPartitions(*TILE_KEYS, "slice")
    return partitioned.mapInArrow(sum_tiles, schema)


def correlate_samples(
    rates: DataFrame,
    keys: Sequence[str],
    samples: Sequence[str],
    n_features: int,
    chunk_size: int = SAMPLES_PER_CHUNK,
    n_partitions: int | None = None,
) -> DataFrame:
    """Compute ``n_shared`` and the Pearson ``correlation`` for each sample pair.

    The correlation is null if either sample is constant. See :func:`compute_pairwise_sums` for
    ``n_partitions``.
    """
    values = with_sample_columns(rates, samples)
    n_samples = len(samples)
    sums = compute_pairwise_sums(
        values,
        keys,
        n_samples,
        n_features,
        centred_sums,
        chunk_size,
        merge_centred,
        n_partitions,
    )
    # A pair has one partial result per task processing its tile; just one if tiles outnumber tasks.
    pairs = sums.groupBy("a", "b").agg(
        F.collect_list(F.struct(*sums.columns[2:])).alias("parts")
    )

    def sum_parts(term: Callable[[Column], Column]) -> Column:
        return array_sum(F.transform("parts", term))

    def merge_comoments(stat_name: str, x: str, y: str) -> Column:
        """Merge the partial sums of products of deviations, re-centred on the overall means."""
        weighted_sums = F.array(
            sum_parts(lambda part: part.n * part[x]),
            sum_parts(lambda part: part.n * part[y]),
        )
        return bind_once(
            F.transform(
                weighted_sums, lambda total: total / sum_parts(lambda part: part.n)
            ),
            lambda means: sum_parts(
                lambda p: p[stat_name] + p.n * (p[x] - means[0]) * (p[y] - means[1])
            ),
        )

    def centred_norm(side: str) -> Column:
        mean_field = f"mean_{side}"
        tolerance = sum_parts(
            lambda part: part.n * (part[mean_field] * ZERO_VARIANCE_TOLERANCE) ** 2
        )
        sum_squares = merge_comoments(f"spread_{side}", mean_field, mean_field)
        return bind_once(
            sum_squares, lambda total: F.when(total > tolerance, F.sqrt(total))
        )

    correlation = (
        merge_comoments("product", "mean_a", "mean_b")
        / centred_norm("a")
        / centred_norm("b")
    )
    n_shared = sum_parts(lambda part: part.n).cast("bigint").alias("n_shared")
    clamped = bind_once(
        correlation, lambda r: F.when(F.abs(r) > 1, F.sign(r)).otherwise(r)
    )
    return pairs.select(
        *_lookup_pair_names(samples, "sample"), n_shared, clamped.alias("correlation")
    )


def find_nearest_samples(rates: DataFrame) -> DataFrame:
    """Find each sample's nearest neighbour by root mean square difference.

    A sample is flagged as ``suspect`` if it has replicates with the same label but its nearest
    neighbour has a different label.
    """
    samples, n_regions = collect_samples_and_cardinality(rates, REGION_COLUMNS)
    values = with_sample_columns(rates, samples)
    partial_sums = compute_pairwise_sums(
        values, REGION_COLUMNS, len(samples), n_regions, squared_differences
    )
    sort_key = F.struct(F.round("distance", 12), "nearest_sample", "distance")
    neighbours = (
        partial_sums.groupBy("a", "b")
        .agg(F.sqrt(F.sum("squares") / F.sum("n")).alias("distance"))
        .select(*_lookup_pair_names(samples, "sample"), "distance")
        .selectExpr(
            "stack(2, sample_a, sample_b, sample_b, sample_a) AS (sample_id, nearest_sample)",
            "distance",
        )
        .groupBy("sample_id")
        .agg(F.min(sort_key).alias("nearest"))
        .select(
            "sample_id",
            tissue_label().alias("label"),
            "nearest.nearest_sample",
            tissue_label("nearest.nearest_sample").alias("nearest_label"),
            "nearest.distance",
        )
    )
    has_replicates = F.count("*").over(Window.partitionBy("label")) > 1
    return neighbours.withColumn(
        "suspect", has_replicates & (F.col("label") != F.col("nearest_label"))
    )


def sample_distances(matrix: RegionMatrix) -> DataFrame:
    """Compute the Euclidean ``distance`` between matrix columns ``a < b``.

    Missing values are imputed with the region's mean.
    """
    imputed = matrix.rows.withColumn("rates", fill_with_mean("rates"))
    partial_sums = _pairwise_column_sums(
        RegionMatrix(imputed, matrix.samples), squared_differences
    )
    return partial_sums.groupBy("a", "b").agg(
        F.sqrt(F.sum("squares")).alias("distance")
    )


def contrast_tissue_pairs(
    matrix: RegionMatrix, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Count regions whose means differ by more than the threshold, per label pair and direction."""
    threshold = rule.threshold + THRESHOLD_MARGIN
    stat_names = ("n", "n_a_higher", "n_b_higher", "abs_diff")

    def contrast_kernel(x: np.ndarray, y: np.ndarray) -> Sums:
        sums = np.zeros((len(stat_names), len(x), len(y)))
        for i, row in enumerate(x):
            diff = row - y
            terms = (~np.isnan(diff), diff > threshold, -diff > threshold, np.abs(diff))
            sums[:, i] = [np.nansum(term, axis=1) for term in terms]
        return dict(zip(stat_names, sums, strict=True))

    tissues = matrix.tissue_means()
    # Generate all pairs so that tissues with no regions in common are also reported.
    b_indices = matrix.rows.sparkSession.range(1, len(tissues.samples))
    all_pairs = b_indices.selectExpr(
        "explode(sequence(0, int(id) - 1)) AS a", "int(id) AS b"
    )
    partial_sums = _pairwise_column_sums(tissues, contrast_kernel).unionByName(
        all_pairs, allowMissingColumns=True
    )
    return (
        partial_sums.fillna(0.0)
        .groupBy(*_lookup_pair_names(tissues.samples, "label"))
        .agg(
            F.sum("n").cast("bigint").alias("n_regions"),
            F.sum("n_a_higher").cast("bigint").alias("n_a_higher"),
            F.sum("n_b_higher").cast("bigint").alias("n_b_higher"),
            F.try_divide(F.sum("abs_diff"), F.sum("n")).alias("mean_abs_diff"),
        )
    )


def _pairwise_column_sums(matrix: RegionMatrix, kernel: Kernel) -> DataFrame:
    matrix = RegionMatrix(
        matrix.rows.select(*REGION_COLUMNS, "rates"), matrix.samples
    ).materialized()
    return compute_pairwise_sums(
        matrix.cells(), REGION_COLUMNS, len(matrix.samples), matrix.rows.count(), kernel
    )


def _lookup_pair_names(names: Sequence[str], prefix: str) -> list[Column]:
    lookup = literal_array(names, "string")
    return [lookup[F.col(side)].alias(f"{prefix}_{side}") for side in "ab"]


def _iter_slices(
    batches: Iterator[pa.RecordBatch], is_sorted: bool
) -> Iterator[tuple[tuple[int, int], pa.Table]]:
    """Yield the tile key and rows of each slice.

    Unless the input is sorted by tile and slice, all batches are buffered in memory.
    """

    def iter_runs() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            if not is_sorted:
                batch = batch.sort_by(
                    [(name, "ascending") for name in (*TILE_KEYS, "slice")]
                )
            slice_keys = np.column_stack(
                [batch[name] for name in (*TILE_KEYS, "slice")]
            )
            starts = np.flatnonzero(
                np.diff(slice_keys, axis=0, prepend=-1).any(axis=1)
            ).tolist()
            for start, stop in pairwise([*starts, len(batch)]):
                yield tuple(slice_keys[start].tolist()), batch[start:stop]

    sorted_runs = iter_runs() if is_sorted else sorted(iter_runs(), key=itemgetter(0))
    for slice_key, slice_runs in groupby(sorted_runs, itemgetter(0)):
        yield slice_key[:2], pa.Table.from_batches(rows for _, rows in slice_runs)


def _factorize_keys(keys: pa.Table) -> np.ndarray:
    """Encode each row's key as a zero-based integer ID, with one ID per distinct key."""
    key_ids = np.zeros(len(keys), np.int64)
    for column in keys.columns:
        encoded = column.combine_chunks().dictionary_encode()
        combined = pa.array(
            key_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        key_ids = combined.dictionary_encode().indices.to_numpy().astype(np.int64)
    return key_ids
