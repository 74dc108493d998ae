"""Profile site files of unknown format before a run, to choose a mode and detect percent scales."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.functions.intervals import SITE_COLUMNS
from methylgrid.functions.rates import finite_or_null
from methylgrid.functions.text import to_number
from methylgrid.runtime import create_local_table
from methylgrid.sources.compression import UNCOMPRESSED, detect_compression
from methylgrid.sources.lines import require_files, scan_lines
from methylgrid.sources.records import RecordLayout, parse_lines

_GENERIC_SITE_LAYOUT = RecordLayout(SITE_COLUMNS, 0, {}, keeps_extra=True)
_COUNT_COLUMNS = ["n_lines", "n_sites", "n_rates", "n_counts"]


def inspect_site_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Return the ``compression``, ``layout``, line counts and ``max_rate`` of each ``file_path``.

    Compression is detected from magic bytes. ``n_lines`` counts all lines, and ``n_sites`` those
    with a valid interval and a fourth field. Of the sites, ``n_rates`` have a numeric fourth field
    and ``n_counts`` have numeric fifth and sixth fields. The layout is ``count`` if most sites have
    counts, and ``rate`` otherwise.
    """
    listing = require_files(spark, paths, "site file")
    compression_rows = [
        (
            path,
            min(
                (detect_compression(file.magic) for file in files), default=UNCOMPRESSED
            ),
        )
        for path, files in listing.items()
    ]
    rate, meth, unmeth = (
        finite_or_null(to_number(F.get("extra", index))) for index in range(3)
    )
    file_stats = (
        parse_lines(scan_lines(spark, listing), _GENERIC_SITE_LAYOUT)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_lines"),
            F.count(F.get("extra", 0)).alias("n_sites"),
            F.count(rate).alias("n_rates"),
            F.count_if(meth.isNotNull() & unmeth.isNotNull()).alias("n_counts"),
            F.max(rate).alias("max_rate"),
        )
    )
    layout = F.when(2 * F.col("n_counts") > F.col("n_sites"), "count").otherwise("rate")
    return (
        create_local_table(
            spark, compression_rows, "file_path string, compression string"
        )
        .join(file_stats, "file_path", "left")
        .fillna(0, _COUNT_COLUMNS)
        .select(
            "file_path",
            "compression",
            layout.alias("layout"),
            *_COUNT_COLUMNS,
            "max_rate",
        )
    )
