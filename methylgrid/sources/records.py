"""Parse lines of BED, bedGraph and matched-site text into typed records.

Each line is validated independently, so a malformed line never affects another. Parsing uses
row-level expressions and works the same on files, tables of lines and streams.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_COLUMNS, SITE_COLUMNS, is_valid
from methylgrid.functions.rates import finite_or_null
from methylgrid.functions.text import (
    is_header,
    is_missing_token,
    strip_carriage_return,
    to_coordinate,
    to_number,
)
from methylgrid.options import validate_mode
from methylgrid.sources.lines import read_lines
from methylgrid.sources.sheets import SampleSheet

ACCEPTED = "ok"
HEADER = "header"
TOO_FEW_FIELDS = "too_few_fields"
BAD_INTERVAL = "bad_interval"

# Sample or file -> status -> line count.
LineCounts = dict[str, dict[str, int]]


@dataclass(frozen=True)
class RecordLayout:
    """Field positions of a tab-separated text format. Indices are zero-based.

    Attributes:
        interval: Column names for the three fields that must form a valid interval.
        interval_at: Index of the first interval field.
        numbers: Field index of each numeric column, which must hold a number or a
            missing-value token.
        bad_number: Status assigned to a line with an invalid numeric field.
        keeps_extra: Whether to keep the fields after the last parsed one as ``extra``.
    """

    interval: tuple[str, str, str]
    interval_at: int
    numbers: Mapping[str, int]
    bad_number: str = "bad_number"
    keeps_extra: bool = False

    @property
    def n_fields(self) -> int:
        """The minimum number of fields in a valid line."""
        return 1 + max([self.interval_at + 2, *self.numbers.values()])


BED = RecordLayout(REGION_COLUMNS, 0, {}, keeps_extra=True)
REGION_RATES_LAYOUT = RecordLayout(REGION_COLUMNS, 0, {"meth_rate": 3}, "bad_rate")
# bedGraph layouts by mode: a rate, or a rate followed by methylated and unmethylated read counts.
SITE_LAYOUTS = {
    "rate": RecordLayout(SITE_COLUMNS, 0, {"meth_rate": 3}, "bad_rate"),
    "count": RecordLayout(
        SITE_COLUMNS, 0, {"meth_count": 4, "unmeth_count": 5}, "bad_count"
    ),
}
# Matched-site layouts by mode: a full site record followed by the record of its matching region.
MATCH_LAYOUTS = {
    "rate": RecordLayout(
        REGION_COLUMNS, 4, {"site_start": 1, "site_end": 2, "meth_rate": 3}
    ),
    "count": RecordLayout(
        REGION_COLUMNS,
        6,
        {"site_start": 1, "site_end": 2, "meth_count": 4, "unmeth_count": 5},
    ),
}


def parse_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse ``line_text`` into the layout's typed columns and add a ``status`` column.

    The status is ``header``, ``too_few_fields``, ``bad_interval``, ``layout.bad_number`` for an
    invalid numeric field, or ``ok``. The typed columns are null unless the status is ``ok``.
    """
    chrom, start, end = layout.interval
    content = F.col("_content")
    fields = F.col("_fields")
    positions = {
        name: layout.interval_at + offset for offset, name in enumerate(layout.interval)
    }
    positions.update(layout.numbers)
    raw_fields = {name: F.get(fields, index) for name, index in positions.items()}

    typed_df = (
        lines.withColumn("_content", strip_carriage_return(F.col("line_text")))
        .withColumn("_fields", F.split(content, "\t"))
        .withColumns(
            {name: to_number(raw_fields[name]) for name in positions if name != chrom}
        )
        .withColumns(
            {
                chrom: F.when(~is_missing_token(raw_fields[chrom]), raw_fields[chrom]),
                start: to_coordinate(raw_fields[start], F.col(start)),
                end: to_coordinate(raw_fields[end], F.col(end)),
            }
        )
    )
    status = (
        F.when(is_header(content), HEADER)
        .when(F.size(fields) < layout.n_fields, TOO_FEW_FIELDS)
        .when(~is_valid(layout.interval), BAD_INTERVAL)
    )
    for name in layout.numbers:
        is_malformed = finite_or_null(name).isNull() & ~is_missing_token(
            raw_fields[name]
        )
        status = status.when(is_malformed, layout.bad_number)

    values = {name: F.col(name) for name in positions}
    if layout.keeps_extra:
        values["extra"] = F.slice(fields, layout.n_fields + 1, F.size(fields))
    is_accepted = F.col("status") == ACCEPTED
    record = F.struct(
        "status", *(F.when(is_accepted, v).alias(n) for n, v in values.items())
    )
    # The inline generator blocks predicate pushdown; each pushed-down filter would parse again.
    return typed_df.withColumn("status", status.otherwise(ACCEPTED)).select(
        *lines.columns, F.inline(F.array(record))
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the typed records of successfully parsed lines."""
    return parsed_df.where(F.col("status") == ACCEPTED).drop("status", "line_text")


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return lines that are neither valid records nor headers, with their status as ``reason``."""
    rejected_df = parsed_df.where(~F.col("status").isin(ACCEPTED, HEADER))
    return rejected_df.withColumnRenamed("status", "reason")


def count_lines(parsed_df: DataFrame, source_col: str) -> LineCounts:
    """Count lines by status for each sample or file in ``source_col``.

    Each row counts as one line, unless an ``n_lines`` column provides pre-aggregated counts.
    """
    count_expr = F.sum("n_lines") if "n_lines" in parsed_df.columns else F.count("*")
    counts: LineCounts = {}
    for name, status, n_lines in sorted(
        parsed_df.groupBy(source_col, "status").agg(count_expr).collect()
    ):
        counts.setdefault(name, {})[status] = n_lines
    return counts


def get_dropped_line_counts(counts: LineCounts) -> LineCounts:
    """Return the counts of rejected lines, omitting sources that have none."""
    dropped_counts = {
        name: {
            status: n
            for status, n in by_status.items()
            if status not in (ACCEPTED, HEADER)
        }
        for name, by_status in counts.items()
    }
    return {name: by_status for name, by_status in dropped_counts.items() if by_status}


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Read a BED file's regions, including duplicates, with any additional fields in ``extra``."""
    lines = read_lines(spark, [path], "BED file").select("line_text")
    return accepted(parse_lines(lines, BED))


def read_sites(
    spark: SparkSession, paths: Iterable[str], mode: str = "rate"
) -> DataFrame:
    """Read sites from bedGraph files, with ``file_path`` and the value columns for ``mode``."""
    return accepted(
        parse_lines(
            read_lines(spark, paths, "site file"), SITE_LAYOUTS[validate_mode(mode)]
        )
    )


def parse_cohort(
    spark: SparkSession, sheet: SampleSheet, mode: str = "rate"
) -> DataFrame:
    """Parse all of a sheet's site files in one scan, tagging each line with its ``sample_id``."""
    lines = sheet.tag(read_lines(spark, sheet.paths.values(), "site file"))
    return parse_lines(
        lines.select("sample_id", "line_text"), SITE_LAYOUTS[validate_mode(mode)]
    )


def read_cohort(
    spark: SparkSession, sheet: SampleSheet, mode: str = "rate"
) -> DataFrame:
    """Read the sites of all usable samples in a sheet."""
    return accepted(parse_cohort(spark, sheet, mode))


def read_matches(
    spark: SparkSession, paths: Iterable[str], mode: str = "rate"
) -> DataFrame:
    """Read site values with their regions and ``file_path`` from matched-site files."""
    lines = read_lines(spark, paths, "matched-site file")
    return accepted(parse_lines(lines, MATCH_LAYOUTS[validate_mode(mode)]))
