"""Options that control sample and region filtering in an analysis."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from methylgrid.functions.labels import label_of

MODES = ("rate", "count")

# A difference must exceed the threshold by this margin, so that floating-point error from
# summation order cannot produce a false marker.
THRESHOLD_MARGIN = 1e-9


def validate_mode(mode: str) -> str:
    """Validate and return ``mode``: ``rate`` averages site rates, ``count`` pools read counts."""
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose one of {', '.join(MODES)}.")
    return mode


@dataclass(frozen=True)
class MarkerRule:
    """Criteria for cleaning a matrix and selecting marker regions.

    Attributes:
        target: Label of the tissue to compare against all others.
        max_missing: Maximum fraction of target samples that may have a missing value in a region.
        drop_patterns: Regular expressions; a sample is dropped if its label contains any match.
        threshold: Difference between the target's mean and the mean of all other samples that a
            marker must exceed, in the same units as the data.
    """

    target: str = "placenta"
    max_missing: float = 0.1
    drop_patterns: tuple[str, ...] = ("fetal",)
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if not 0 <= self.max_missing <= 1:
            raise ValueError(
                f"max_missing must lie between 0 and 1, not {self.max_missing}."
            )
        if isinstance(self.drop_patterns, str):
            raise ValueError(
                "drop_patterns must be a list of patterns, not one string."
            )
        for pattern in self.drop_patterns:
            try:
                re.compile(pattern)
            except re.error as error:
                raise ValueError(f"Bad drop pattern {pattern!r}: {error}") from error

    def kept(self, samples: Iterable[str]) -> list[str]:
        """Return the samples whose label matches no drop pattern."""
        return [
            sample
            for sample in samples
            if not any(
                re.search(pattern, label_of(sample)) for pattern in self.drop_patterns
            )
        ]

    def targets(self, samples: Iterable[str]) -> list[str]:
        """Return the samples of the target tissue."""
        return [sample for sample in samples if label_of(sample) == self.target]

    def others(self, samples: Iterable[str]) -> list[str]:
        """Return the samples of all non-target tissues."""
        return [sample for sample in samples if label_of(sample) != self.target]

    def is_covered(self, n_present: Column, n_samples: Column | int) -> Column:
        """Check that the missing fraction is at most ``max_missing``; false with no samples."""
        n_samples = F.lit(n_samples)
        missing_fraction = F.try_divide(n_samples - n_present, n_samples)
        return F.coalesce(missing_fraction <= self.max_missing, F.lit(False))

    def exceeds(self, difference: Column) -> Column:
        """Check that ``difference`` exceeds the threshold; false if it is null."""
        return F.coalesce(difference > self.threshold + THRESHOLD_MARGIN, F.lit(False))


DEFAULT_RULE = MarkerRule()
