"""Expressions for zero-based, half-open genomic intervals. Chromosome names must match exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

REGION_COLUMNS = ("chrom", "region_start", "region_end")
SITE_COLUMNS = ("chrom", "site_start", "site_end")
REGION_SCHEMA = "chrom string, region_start bigint, region_end bigint"

AUTOSOMES = tuple(f"chr{number}" for number in range(1, 23))

_REGION_ID_PATTERN = r"(?s)^(.*?)-(-?[0-9]+)-(-?[0-9]+)\z"


def is_valid(interval_cols: Sequence[str]) -> Column:
    """Check that chrom, start and end are non-null and 0 <= start <= end. Never returns null."""
    chrom, start, end = interval_cols
    return F.expr(
        f"{chrom} IS NOT NULL AND {start} IS NOT NULL AND {end} IS NOT NULL"
        f" AND {start} >= 0 AND {start} <= {end}"
    )


def is_autosome(chrom: str = "chrom") -> Column:
    """Check whether the chromosome name exactly matches one of ``chr1`` to ``chr22``."""
    return F.col(chrom).isin(*AUTOSOMES)


def region_id(interval_cols: Sequence[str] = REGION_COLUMNS) -> Column:
    """Build a region ID such as ``chr1-100-200``."""
    return F.concat_ws("-", *interval_cols)


def parse_region_id(id_col: Column) -> Column:
    """Parse an ID built by :func:`region_id` into a struct, or return null if it is malformed.

    The last two numbers are the coordinates, so hyphenated contigs such as ``HLA-A`` and negative
    coordinates are parsed correctly.
    """
    chrom, start, end = (
        F.regexp_extract(id_col, _REGION_ID_PATTERN, group) for group in (1, 2, 3)
    )
    region = F.struct(
        chrom.alias("chrom"),
        start.try_cast("bigint").alias("region_start"),
        end.try_cast("bigint").alias("region_end"),
    )
    return F.when(id_col.rlike(_REGION_ID_PATTERN), region)
