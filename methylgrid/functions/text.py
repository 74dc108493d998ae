"""Parse and format fields of tab-separated genomic text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers found in tables exported by spreadsheets and statistics tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Prefixes of comment and genome-browser lines in BED and bedGraph files.
HEADER_PREFIXES = ("#", "track", "browser")

MAX_COORDINATE = 2**53

# Stricter than Spark's cast, which also accepts "1d", "0x1p3" and "Infinity".
_NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Decimals with up to this many digits round-trip through a double without loss.
_MAX_EXACT_DIGITS = 15


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_header(line: Column) -> Column:
    """Check whether a line is empty, a comment or a genome-browser directive."""
    condition = line == ""
    for prefix in HEADER_PREFIXES:
        condition |= line.startswith(prefix)
    return condition


def is_missing_token(field: Column) -> Column:
    """Check whether the field is a missing-value marker."""
    return field.isin(*MISSING_TOKENS)


def to_number(field: Column) -> Column:
    """Parse an ASCII decimal as a double. Overflow gives infinity; any other text gives null."""
    return F.when(field.rlike(_NUMBER_PATTERN), field.try_cast("double"))


def to_coordinate(field: Column, number: Column) -> Column:
    """Cast ``number``, parsed from ``field``, to bigint; null unless an integer within +/-2^53."""
    as_bigint = number.try_cast("bigint")
    is_exact = (F.octet_length(field) <= _MAX_EXACT_DIGITS) | (
        field.try_cast("decimal(38,18)") == as_bigint
    )
    return F.when(
        (F.abs(number) <= MAX_COORDINATE) & (as_bigint == number) & is_exact, as_bigint
    )


def format_tsv_line(*fields: Column | str, missing: str) -> Column:
    """Join fields with tabs, replacing nulls with ``missing``."""
    columns = (F.col(field) if isinstance(field, str) else field for field in fields)
    return F.concat_ws(
        "\t", *(F.coalesce(c.cast("string"), F.lit(missing)) for c in columns)
    )
