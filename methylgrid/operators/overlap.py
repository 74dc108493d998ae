"""Binned interval join between measured sites and regions of interest.

A naive range join would use the chromosome as its only join key and test every pair. Instead, both
sides are exploded into bins and joined on the bin key. There are three bin widths, or levels, and
each pair is matched at the level of its longer interval, so no record expands to more than about
130 rows, even if it spans a whole chromosome. A pair that shares several bins is emitted only from
the first, which avoids a ``distinct`` and so preserves duplicate input records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_COLUMNS, SITE_COLUMNS, is_valid
from methylgrid.runtime import broadcast_budget

# Bin widths as powers of two: a kilobase, a megabase and a whole chromosome.
_BIN_BITS = (10, 20, 63)
_LEVELS = range(len(_BIN_BITS))
# A record is assigned to the first level at which it is shorter than this many bins.
_MAX_BINS_PER_INTERVAL = 64
# Number of salt values per bin in a shuffle join, by level.
_SALTS_PER_LEVEL = (4, 64, 1024)
# The low bits of a bin key encode its level and whether the site is the pair's longer interval.
_BIN_KEY_STRIDE = 8
# Sentinel key that matches no region, so invalid sites can pass through a left join.
_UNUSED_BIN_KEY = 1
# Estimated hash table overhead per binned region row, excluding its own columns.
_ESTIMATED_ROW_BYTES = 80
# A bin is considered skewed if more than this many regions start in it.
_SKEWED_BIN_THRESHOLD = 128

# A single bigint join key probes three times as fast as a (string, bigint) key. BETWEEN guards
# against chromosome hash collisions; Spark would add an equality predicate back to the join key.
_JOIN_CONDITION = (
    "xxhash64(chrom) ^ _site_bin = xxhash64(_region_chrom) ^ _region_bin"
    " AND _site_first <= _region_last AND _region_first <= _site_last"
    " AND greatest(_site_first, _region_first) >= _bin_start"
    " AND chrom BETWEEN _region_chrom AND _region_chrom"
)


def filter_valid_sites(sites: DataFrame) -> DataFrame:
    """Return the sites that have a chromosome and satisfy 0 <= start <= end."""
    return sites.where(is_valid(SITE_COLUMNS))


def distinct_regions(regions: DataFrame) -> DataFrame:
    """Return the valid intervals of a region list, deduplicated."""
    return regions.where(is_valid(REGION_COLUMNS)).select(*REGION_COLUMNS).distinct()


def first_base(start: str, end: str) -> Column:
    """Return the first base an interval can match; zero-length ones extend one base each way."""
    return F.expr(f"IF({start} = {end}, greatest({start} - 1, 0), {start})")


def last_base(start: str, end: str) -> Column:
    """Return the last base an interval can match."""
    return F.expr(f"IF({start} = {end}, {end}, {end} - 1)")


def overlap_join(
    sites: DataFrame, regions: DataFrame, *, keep_invalid: bool = False
) -> DataFrame:
    """Return one row per overlapping site and region, with all columns of both.

    Nothing is deduplicated, and invalid intervals never match. With ``keep_invalid``, invalid sites
    are retained with null region columns, so that a single scan can both join the input and count
    its invalid rows. ``sites`` may be a streaming DataFrame.
    """
    return BinnedRegions(regions).join(sites, keep_invalid=keep_invalid)


class BinnedRegions:
    """A binned region list. Runs one small job to collect statistics for choosing a join strategy."""

    def __init__(self, regions: DataFrame) -> None:
        self._columns = [name for name in regions.columns if name != "chrom"]
        regions = _with_match_bounds(
            regions.where(is_valid(REGION_COLUMNS)), REGION_COLUMNS, "_region"
        )
        self._rows = _bin_regions(regions)
        self._levels = _collect_level_stats(regions, self._columns)

    @property
    def is_crowded(self) -> bool:
        """Whether any bin is skewed, holding so many regions that its sites are costly to join."""
        return any(level.fullest_bin > _SKEWED_BIN_THRESHOLD for level in self._levels)

    def join(self, sites: DataFrame, *, keep_invalid: bool = False) -> DataFrame:
        """Join ``sites`` to the regions, as described in :func:`overlap_join`.

        If the binned regions fit the broadcast budget, the sites are never shuffled. Otherwise the
        join is salted, so that a bin with a large share of the sites is spread over many tasks.
        """
        bin_keys = F.when(
            is_valid(SITE_COLUMNS),
            _site_bin_keys([level.number for level in self._levels]),
        )
        left = _with_match_bounds(
            sites if keep_invalid else filter_valid_sites(sites), SITE_COLUMNS, "_site"
        )
        left = left.withColumn(
            "_site_bin", F.explode(bin_keys.otherwise(F.lit([_UNUSED_BIN_KEY])))
        )

        if sum(level.n_bytes for level in self._levels) <= broadcast_budget(
            sites.sparkSession
        ):
            right = F.broadcast(self._rows)
            condition = _JOIN_CONDITION
        else:
            left, right = _salt_join_keys(left, self._rows)
            condition = f"{_JOIN_CONDITION} AND _site_salt = _region_salt"

        joined_df = left.join(
            right, F.expr(condition), "left" if keep_invalid else "inner"
        )
        if keep_invalid:
            joined_df = joined_df.where(
                F.col("_region_bin").isNotNull() | ~is_valid(SITE_COLUMNS)
            )
        return joined_df.select(*sites.columns, *self._columns)


def _with_match_bounds(
    df: DataFrame, interval_columns: tuple[str, str, str], prefix: str
) -> DataFrame:
    """Add the first and last base that each record can match, and its bin level."""
    _, start, end = interval_columns
    when_clauses = " ".join(
        f"WHEN {end} - {start} < {_MAX_BINS_PER_INTERVAL << bits} THEN {level}"
        for level, bits in enumerate(_BIN_BITS[:-1])
    )
    return df.withColumns(
        {
            f"{prefix}_first": first_base(start, end),
            f"{prefix}_last": last_base(start, end),
            f"{prefix}_level": F.expr(f"CASE {when_clauses} ELSE {_LEVELS[-1]} END"),
        }
    )


def _bin_key_sql(position_col: str, level: int, is_site_longer: bool = False) -> str:
    """Build SQL for the key of the bin that contains ``position_col``."""
    return f"shiftright({position_col}, {_BIN_BITS[level]}) * {_BIN_KEY_STRIDE} + {2 * level + is_site_longer}"


def _bin_keys_sql(
    prefix: str, comparison: str, level: int, is_site_longer: bool
) -> str:
    """Build SQL for a record's bin keys at ``level``; empty if its own level fails ``comparison``."""
    first, last = (
        _bin_key_sql(f"{prefix}_{bound}", level, is_site_longer)
        for bound in ("first", "last")
    )
    return f"IF({prefix}_level {comparison} {level}, sequence({first}, {last}, {_BIN_KEY_STRIDE}), array())"


def _site_bin_keys(region_levels: list[int]) -> Column:
    """Return a site's join keys for regions at the same or a coarser level, then for finer ones."""
    coarser_keys = [
        _bin_keys_sql("_site", "<=", level, False) for level in region_levels
    ]
    finer_keys = [_bin_keys_sql("_site", "=", level, True) for level in _LEVELS[1:]]
    # Fast path: nearly every site fits in one finest-level bin and needs only one key per level.
    in_one_bin = f"{_bin_key_sql('_site_first', 0)} = {_bin_key_sql('_site_last', 0)}"
    single_bin_keys = ", ".join(
        _bin_key_sql("_site_first", level) for level in region_levels
    )
    return F.expr(
        f"IF({in_one_bin}, array({single_bin_keys}), concat({', '.join(coarser_keys + finer_keys)}))"
    )


def _region_bin_keys() -> Column:
    """Return a region's join keys for sites at the same or a finer level, then for coarser ones."""
    own_level_keys = [_bin_keys_sql("_region", "=", level, False) for level in _LEVELS]
    coarser_keys = [_bin_keys_sql("_region", "<", level, True) for level in _LEVELS[1:]]
    return F.expr(f"concat({', '.join(own_level_keys + coarser_keys)})")


def _level_lookup_sql(key_col: str, values: tuple[int, ...]) -> str:
    return f"array{values}[int({key_col} % {_BIN_KEY_STRIDE} div 2)]"


def _bin_regions(regions: DataFrame) -> DataFrame:
    bin_start = f"shiftleft(_region_bin div {_BIN_KEY_STRIDE}, {_level_lookup_sql('_region_bin', _BIN_BITS)})"
    return (
        regions.withColumnRenamed("chrom", "_region_chrom")
        .withColumn("_region_bin", F.explode(_region_bin_keys()))
        .withColumn("_bin_start", F.expr(bin_start))
    )


def _collect_level_stats(regions: DataFrame, columns: list[str]) -> list[Row]:
    """Estimate each used level's binned size in bytes and the most regions starting in one bin."""
    row_bytes = (
        F.octet_length(F.struct("chrom", *columns).cast("string"))
        + _ESTIMATED_ROW_BYTES
    )
    first_bin = (
        f"xxhash64(chrom, shiftright(_region_first, array{_BIN_BITS}[_region_level]))"
    )
    stats_df = regions.groupBy(F.col("_region_level").alias("number")).agg(
        F.sum(F.size(_region_bin_keys()).cast("bigint") * row_bytes).alias("n_bytes"),
        F.expr(f"nvl(get(approx_top_k({first_bin}, 1), 0).count, 0) AS fullest_bin"),
    )
    return sorted(stats_df.collect())


def _salt_join_keys(
    sites: DataFrame, regions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each site a salt and replicate each region across all salt values of its bin."""

    def get_salt_count(key_col: str) -> Column:
        # Skip salting for long-site bins: such sites are rare, and every region would be replicated.
        return F.expr(
            f"IF({key_col} % 2 = 1, 1, {_level_lookup_sql(key_col, _SALTS_PER_LEVEL)})"
        )

    # Hashing the partition ID spreads even exact duplicates, and is stable across task retries.
    site_salt = F.pmod(
        F.hash(F.spark_partition_id(), "site_start"), get_salt_count("_site_bin")
    )
    region_salts = F.explode(F.sequence(F.lit(0), get_salt_count("_region_bin") - 1))
    # The optimizer's size estimate ignores replication, so hint a sort-merge join to avoid a broadcast.
    return (
        sites.withColumn("_site_salt", site_salt),
        regions.withColumn("_region_salt", region_salts).hint("merge"),
    )
