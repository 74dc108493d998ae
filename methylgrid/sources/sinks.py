"""Write BED and bedGraph outputs.

An output is a directory of part files which, concatenated in name order, form the sorted file.
Range partitioning lets a large sample span several tasks. Existing output is never overwritten.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from methylgrid.functions.intervals import (
    REGION_COLUMNS,
    SITE_COLUMNS,
    is_valid,
    parse_region_id,
    region_id,
)
from methylgrid.functions.labels import safe_folder_name
from methylgrid.functions.text import strip_carriage_return, format_tsv_line
from methylgrid.runtime import estimate_num_partitions, create_local_table
from methylgrid.sources.files import HadoopFileSystems
from methylgrid.sources.sheets import SampleSheet, write_sample_sheet

logger = logging.getLogger(__name__)

# Partition column for per-sample outputs; it holds the sanitized sample name.
FOLDER_COLUMN = "name"
_SITE_VALUE_COLUMNS = ("meth_rate", "meth_count", "unmeth_count")


def write_bed(regions: DataFrame, output_dir: str) -> None:
    """Write deduplicated regions as headerless three-column BED, sorted by region.

    Regions may be identified by coordinates or only by ``region_id``. Regions with negative or
    inverted coordinates are written too, with a warning, because a later run would ignore them.
    """
    if not set(REGION_COLUMNS) <= set(regions.columns):
        regions = regions.select(
            F.inline(F.array(parse_region_id(F.col("region_id"))))
        ).dropna()
    observation = Observation()
    invalid_id = F.when(~is_valid(REGION_COLUMNS), region_id())
    sorted_df = regions.select(*REGION_COLUMNS).distinct().orderBy(*REGION_COLUMNS)
    sorted_df = sorted_df.observe(
        observation, F.count(invalid_id).alias("n"), F.min(invalid_id).alias("first")
    )
    sorted_df.select(F.concat_ws("\t", *REGION_COLUMNS)).write.text(output_dir)
    if observation.get["n"]:
        message = "%d regions in %s, such as %s, are invalid, and a later run would ignore them"
        logger.warning(
            message, observation.get["n"], output_dir, observation.get["first"]
        )


def write_matched_sites(matched_df: DataFrame, output_dir: str) -> None:
    """Write each site record followed by its region record, partitioned by sample.

    If ``line_text`` is present, the original site text is preserved. There is no shuffle, so each
    task writes one file per sample in its partition.
    """
    if "line_text" in matched_df.columns:
        site_text = strip_carriage_return(F.col("line_text"))
    else:
        value_cols = [
            name for name in _SITE_VALUE_COLUMNS if name in matched_df.columns
        ]
        site_text = format_tsv_line(*SITE_COLUMNS, *value_cols, missing="NA")
    extra_cols = ["extra"] if "extra" in matched_df.columns else []
    lines = matched_df.select(
        safe_folder_name("sample_id").alias(FOLDER_COLUMN),
        F.concat_ws("\t", site_text, *REGION_COLUMNS, *extra_cols),
    )
    lines.write.partitionBy(FOLDER_COLUMN).text(output_dir)


def write_region_rates(
    rates: DataFrame, output_dir: str, source_col: str = "sample_id"
) -> None:
    """Write each source's rates as sorted four-column bedGraph, leaving missing rates empty."""
    partitioned_df = rates.repartitionByRange(source_col, *REGION_COLUMNS)
    _write_sorted(
        partitioned_df,
        source_col,
        REGION_COLUMNS,
        format_tsv_line(*REGION_COLUMNS, "meth_rate", missing=""),
        output_dir,
    )


def get_subfolder_names(spark: SparkSession, sources: Sequence[str]) -> dict[str, str]:
    """Map each source to the name of its partition directory in a per-sample output."""
    sources_df = create_local_table(
        spark, ((source,) for source in sources), "source string"
    )
    safe_names = dict(sources_df.select("source", safe_folder_name("source")).collect())
    return {source: f"{FOLDER_COLUMN}={safe_names[source]}" for source in sources}


def get_output_paths(
    spark: SparkSession, output_dir: str, sources: Sequence[str]
) -> dict[str, str]:
    """Map each source to the absolute path of its output under ``output_dir``."""
    parent = HadoopFileSystems(spark).absolute(output_dir)
    return {
        source: f"{parent}/{name}"
        for source, name in get_subfolder_names(spark, sources).items()
    }


def publish_rates(
    rates: DataFrame, samples: Sequence[str], output_dir: str
) -> SampleSheet:
    """Write ``region_rates/`` and the ``manifest.csv`` from which the matrix can be rebuilt."""
    spark = rates.sparkSession
    write_region_rates(rates, f"{output_dir}/region_rates")
    paths = get_output_paths(spark, f"{output_dir}/region_rates", samples)
    write_sample_sheet(spark, paths, f"{output_dir}/manifest.csv")
    return SampleSheet(paths)


def publish_sites(
    sites: DataFrame,
    samples: Sequence[str],
    output_dir: str,
    n_sites: int | None = None,
) -> None:
    """Write ``sites/`` as six-column bedGraph, and a ``samples.csv`` that lists the outputs.

    Pass ``n_sites``, if known, to skip the row count used to size the partitions.
    """
    spark = sites.sparkSession
    line = format_tsv_line(*SITE_COLUMNS, *_SITE_VALUE_COLUMNS, missing="NA")
    partitioned_df = sites.repartitionByRange(
        estimate_num_partitions(sites, n_sites), "sample_id", *SITE_COLUMNS
    )
    _write_sorted(
        partitioned_df, "sample_id", SITE_COLUMNS, line, f"{output_dir}/sites"
    )
    paths = get_output_paths(spark, f"{output_dir}/sites", samples)
    write_sample_sheet(spark, paths, f"{output_dir}/samples.csv")


def _write_sorted(
    partitioned_df: DataFrame,
    source_col: str,
    interval_cols: Sequence[str],
    line: Column,
    output_dir: str,
) -> None:
    """Sort and write range-partitioned rows. Text is bulky, so it is formatted after the sort."""
    keyed_df = partitioned_df.withColumn(FOLDER_COLUMN, safe_folder_name(source_col))
    sorted_df = keyed_df.sortWithinPartitions(FOLDER_COLUMN, *interval_cols)
    sorted_df.select(FOLDER_COLUMN, line.alias("line")).write.partitionBy(
        FOLDER_COLUMN
    ).text(output_dir)
