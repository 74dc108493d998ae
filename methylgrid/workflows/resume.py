"""A checkpointed cohort run that can be interrupted at any point and resumed later."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_SCHEMA
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.operators.overlap import distinct_regions
from methylgrid.operators.rates import region_rates
from methylgrid.options import validate_mode
from methylgrid.sources.files import HadoopFileSystems
from methylgrid.sources.matrix_file import write_matrix
from methylgrid.stores.tables import SampleTable, StoredTable


class ResumableRun:
    """Commits region rates in batches of samples, then writes the matrix once all are finished.

    The output folder records the run's initial samples, regions and mode, so the run can resume
    from that folder alone and cannot mix results from different settings. A sample is finished
    only once it is committed, and is never recomputed or rewritten afterwards.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._files = HadoopFileSystems(spark)
        self._folder = output_dir
        self._regions = StoredTable(spark, f"{output_dir}/regions", REGION_SCHEMA)
        schema = f"sample_id string, {REGION_SCHEMA}, meth_rate double"
        self._rates = SampleTable(spark, f"{output_dir}/region_rates", schema)

    def has_begun(self) -> bool:
        """Return whether a run has been initialized in the output folder."""
        return self._files.exists(f"{self._folder}/run.json")

    def begin(
        self, samples: Sequence[str], regions: DataFrame, mode: str = "rate"
    ) -> None:
        """Initialize the run by persisting its samples, regions and mode."""
        if self.has_begun():
            raise FileExistsError(f"A run has already begun in {self._folder}")
        settings = {"mode": validate_mode(mode), "samples": list(samples)}
        self._regions.replace(distinct_regions(regions))
        self._files.write_json(f"{self._folder}/run.json", settings)

    def finished_samples(self) -> list[str]:
        """Return the committed samples, including those that matched no region."""
        return self._rates.samples()

    def advance(
        self,
        sites: DataFrame,
        max_samples: int | None = None,
        samples_per_commit: int = 512,
    ) -> bool:
        """Process up to ``max_samples`` pending samples (default: all); return whether the run is done."""
        settings = self._read("run.json")
        finished = set(self.finished_samples())
        pending = [sample for sample in settings["samples"] if sample not in finished]
        to_process = pending[:max_samples]
        for start in range(0, len(to_process), samples_per_commit):
            batch_samples = to_process[start : start + samples_per_commit]
            # A literal IN filter is pushed down to the scan, which can then skip other samples' files.
            batch_sites = sites.where(F.col("sample_id").isin(batch_samples))
            rates = region_rates(batch_sites, self._regions.read(), settings["mode"])
            self._rates.put(rates.hint("rebalance", "sample_id"), batch_samples)
        if len(to_process) < len(pending):
            return False
        if not self._files.exists(f"{self._folder}/matrix.json"):
            matrix_folder = f"matrix-{uuid.uuid4().hex}"
            write_matrix(self.matrix(), f"{self._folder}/{matrix_folder}")
            self._files.write_json(
                f"{self._folder}/matrix.json", {"folder": matrix_folder}
            )
        return True

    def matrix(self) -> RegionMatrix:
        """Return the matrix of the finished samples that matched at least one region."""
        samples = self._rates.samples_with_rows()
        return RegionMatrix.from_rates(
            self._rates.read(samples), self._regions.read(), samples
        )

    def matrix_path(self) -> str:
        """Return the path of the matrix written by a completed run."""
        return f"{self._folder}/{self._read('matrix.json')['folder']}"

    def _read(self, filename: str) -> dict:
        self._files.require(f"{self._folder}/{filename}", "record of the run")
        return json.loads(self._files.read_text(f"{self._folder}/{filename}"))
