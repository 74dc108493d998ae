"""End-to-end tests for the CLI subcommands."""

from __future__ import annotations

import logging

import pytest

from methylgrid.cli import main
from tests.helpers import write_lines, read_output_lines

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(autouse=True)
def restore_log_level():
    """Restore the log level so the CLI's progress logging does not leak into later tests."""
    logger = logging.getLogger("methylgrid")
    original_level = logger.level
    yield
    logger.setLevel(original_level)


def test_subcommands_chain_into_a_pipeline(tmp_path):
    bed_path = write_lines(tmp_path / "regions.bed", ["chr1\t0\t9", "chr2\t0\t9"])
    input_paths = {
        sample: write_lines(
            tmp_path / f"{sample}.bedGraph.gz",
            [f"chr1\t1\t2\t{rate}\tchr1\t0\t9", "chr2\t1\t2\t0.5\tchr2\t0\t9"],
        )
        for sample, rate in {"liver_1": 0.9, "fetal_lung_1": 0.1}.items()
    }
    assert (
        main(
            [
                "rates",
                "--matched",
                *input_paths.values(),
                "--output",
                f"{tmp_path}/rates",
            ]
        )
        == 0
    )

    manifest_path = f"{tmp_path}/rates/manifest.csv"
    assert (
        main(
            [
                "matrix",
                "--manifest",
                manifest_path,
                "--bed",
                bed_path,
                "--output",
                f"{tmp_path}/m",
            ]
        )
        == 0
    )

    path_args = ["--matrix", f"{tmp_path}/m/matrix", "--output", f"{tmp_path}/heatmap"]
    assert (
        main(
            ["heatmap", *path_args, "--target", "liver", "--drop", "--threshold", "0.7"]
        )
        == 0
    )
    assert read_output_lines(tmp_path / "heatmap/markers.bed") == ["chr1\t0\t9"]


def test_inspect_prints_one_row_per_file(tmp_path, capsys):
    counts_path = write_lines(tmp_path / "six.gz", ["track", "chr1\t1\t2\t75\t3\t1"])
    assert main(["inspect", counts_path, write_lines(tmp_path / "empty", [])]) == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert (
        "six.gz|gzip|count|2|1|1|1|75.0|" in output
        and "empty|none|rate|0|0|0|0|NULL|" in output
    )


def test_invalid_input_prints_error_and_exits_nonzero(tmp_path, capsys):
    args = ["--sheet", "/absent.csv", "--bed", "/absent.bed", "--output", str(tmp_path)]
    assert main(["cohort", *args]) == 1
    assert (
        "methylgrid: The sample sheet does not exist: /absent.csv"
        in capsys.readouterr().err
    )
