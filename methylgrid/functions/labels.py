"""Derive tissue labels, heatmap order and output folder names from sample names."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the start of the replicate number that follows the tissue label.
REPLICATE_SUFFIX_PATTERN = "_[0-9]"


def tissue_label(sample: Column | str = "sample_id") -> Column:
    """Return the text before the first underscore followed by a digit, or else the whole name."""
    return F.split(sample, REPLICATE_SUFFIX_PATTERN, 2)[0]


def label_of(sample: str) -> str:
    """Return the tissue label of one sample name; the Python version of :func:`tissue_label`."""
    return re.split(REPLICATE_SUFFIX_PATTERN, sample, maxsplit=1)[0]


def sort_by_tissue(samples: Iterable[str]) -> list[str]:
    """Sort samples by tissue label and then by name, matching Spark's string ordering."""
    return sorted(samples, key=lambda sample: (label_of(sample), sample))


def group_samples_by_tissue(samples: Iterable[str]) -> dict[str, list[str]]:
    """Map each tissue label to its samples, in sorted order."""
    samples_by_tissue: dict[str, list[str]] = {}
    for sample in sort_by_tissue(samples):
        samples_by_tissue.setdefault(label_of(sample), []).append(sample)
    return samples_by_tissue


def safe_folder_name(name: Column | str) -> Column:
    """Build a readable ASCII folder name that is safe on any file system.

    The hash suffix prevents collisions between names differing only in case or replaced characters.
    """
    # Avoid a regex: this runs for every output row, where it would cost more than the write itself.
    sanitized = F.url_encode(F.substring_index(name, "/", -1))
    for unsafe_char in "%+*":
        sanitized = F.replace(sanitized, F.lit(unsafe_char), F.lit("-"))
    return F.concat_ws("-", F.substring(sanitized, 1, 80), F.hex(F.xxhash64(name)))
