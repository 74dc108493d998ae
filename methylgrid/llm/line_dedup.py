"""Remove boilerplate lines that appear on many sites, using only DataFrame operations.

The number of distinct sites per line hash is estimated with a HyperLogLog sketch. Tasks build
partial sketches that the aggregation merges, so a line on a billion pages costs one bounded sketch
per task. Exact distinct counts are computed only for lines whose estimate is near the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.llm.inputs import WHITE_SPACE, text_or_empty
from methylgrid.llm.joins import join_skewed, broadcast_if_small
from methylgrid.runtime import materialize_table

MIN_SITES = 5
SKETCH_BITS = 12
# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: str | Column = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from ``text``, keeping every row.

    Texts are split on line feeds, and lines are trimmed before comparison. Blank lines are kept, as
    are lines on fewer sites, however often they occur. Adds ``n_lines`` and ``n_removed_lines``,
    replacing any existing columns with those names; all other columns pass through unchanged.

    A null text becomes an empty string with zero lines. A null site is not counted as a site, but
    its documents are still cleaned, as are rows with null ids and duplicate rows. Long texts are
    not truncated, and empty input returns no rows. Each sketch has ``2 ** sketch_bits`` registers.
    """
    if min_sites < 2:
        raise ValueError("Boilerplate must be shared by at least two sites.")
    lines = materialize_table(_hash_lines(docs, site))
    boilerplate = materialize_table(
        _find_boilerplate_lines(lines, min_sites, sketch_bits)
    )
    lines_to_remove = broadcast_if_small(
        join_skewed(lines, boilerplate, ["line_hash"], "occurrences")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line_no").alias("line_nos")),
        extra_bytes=4 * F.size("line_nos"),
    )
    packed_docs = docs.select(
        F.struct("*").alias("row"), F.xxhash64(text_or_empty()).alias("own_hash")
    )
    join_condition = F.expr("row.doc_id <=> doc_id AND own_hash = text_hash")
    return _remove_lines(packed_docs.join(lines_to_remove, join_condition, "left"))


def _hash_lines(docs: DataFrame, site: str | Column) -> DataFrame:
    """Hash each non-blank line. ``text_hash`` distinguishes documents that share an id."""
    texts = docs.select("doc_id", site, text_or_empty()).toDF("doc_id", "site", "text")
    lines = texts.withColumn("text_hash", F.xxhash64("text")).select(
        "doc_id",
        "site",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    return (
        lines.where(trimmed != "")
        .withColumn("line_hash", F.unhex(F.md5(trimmed)))
        .drop("line")
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``line_hash`` and ``occurrences`` for lines on at least ``min_sites`` sites."""
    margin = max(
        1.0, _MARGIN_STANDARD_ERRORS * 1.04 / 2 ** (sketch_bits / 2) * min_sites
    )
    site_hash = F.when(F.isnotnull("site"), F.xxhash64("site"))
    estimates = materialize_table(
        lines.groupBy("line_hash")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(site_hash, sketch_bits)).alias(
                "sites"
            ),
            F.count("*").alias("occurrences"),
        )
        .where(
            (F.col("sites") >= min_sites - margin) & (F.col("occurrences") >= min_sites)
        )
    )
    is_above_margin = F.col("sites") >= min_sites + margin
    exact_counts = (
        join_skewed(
            lines, estimates.where(~is_above_margin), ["line_hash"], "occurrences"
        )
        .groupBy("line_hash", "occurrences")
        .agg(F.count_distinct("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return estimates.where(is_above_margin).unionByName(exact_counts).drop("sites")


def _remove_lines(df: DataFrame) -> DataFrame:
    """Unpack the ``row`` struct and remove the lines at ``line_nos`` from its text."""
    text = text_or_empty("row.text")
    split_df = df.select("row", "line_nos", F.split(text, "\n").alias("lines"))
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "line_nos"
    )
    cleaned_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    output_cols = {
        "text": F.when(F.isnull("line_nos"), text).otherwise(cleaned_text),
        "n_lines": F.when(text == "", 0).otherwise(F.size("lines")).cast("long"),
        "n_removed_lines": F.coalesce(F.array_size("line_nos"), F.lit(0)).cast("long"),
    }
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return split_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *(value.alias(name) for name, value in output_cols.items()),
    )
