"""Command-line interface with one subcommand per workflow."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from methylgrid.options import MODES
from methylgrid.session import build_session
from methylgrid.workflows.cohort import run_cohort
from methylgrid.workflows.heatmap import DEFAULT_OPTIONS, HeatmapOptions, run_heatmap
from methylgrid.workflows.inspection import inspect_site_files
from methylgrid.workflows.matrix import run_matrix
from methylgrid.workflows.rates import run_region_rates

_SHEET_HELP = "CSV file with the columns sample and bedgraph_file_path"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a workflow and return its exit code. Invalid input prints an error and returns 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("methylgrid").setLevel(logging.INFO)
    try:
        _run_command(SparkSession.getActiveSession() or build_session(), args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"methylgrid: {error}", file=sys.stderr)
        return 1
    return 0


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    match args.command:
        case "cohort":
            run_cohort(
                spark,
                args.sheet,
                args.bed,
                args.output,
                args.mode,
                _build_heatmap_options(args),
            )
        case "rates":
            run_region_rates(spark, args.matched, args.output, args.mode)
        case "matrix":
            run_matrix(spark, args.manifest, args.bed, args.output)
        case "heatmap":
            run_heatmap(
                spark,
                args.matrix,
                args.output,
                _build_heatmap_options(args),
                args.marker_bed,
            )
        case "inspect":
            inspect_site_files(spark, args.files).show(len(args.files), truncate=False)


def _build_heatmap_options(args: argparse.Namespace) -> HeatmapOptions:
    patterns = DEFAULT_OPTIONS.drop_patterns if args.drop is None else tuple(args.drop)
    return HeatmapOptions(
        target=args.target,
        max_missing=args.max_missing,
        drop_patterns=patterns,
        threshold=args.threshold,
        title=args.title,
        exact_order=not args.approximate_order,
    )


def _build_parser() -> argparse.ArgumentParser:
    output, bed, mode, plotting = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    output.add_argument(
        "--output", required=True, help="folder to write; must be absent or empty"
    )
    bed.add_argument("--bed", required=True, help="the regions of interest")
    mode.add_argument(
        "--mode",
        choices=MODES,
        default="rate",
        help="average site rates (default) or pool reads",
    )
    add_option = plotting.add_argument
    add_option(
        "--target",
        default=DEFAULT_OPTIONS.target,
        help="tissue to set apart (%(default)s)",
    )
    add_option(
        "--max-missing",
        type=float,
        default=DEFAULT_OPTIONS.max_missing,
        help="share of the target's samples that a region may lack (%(default)s)",
    )
    add_option(
        "--drop",
        action="extend",
        nargs="*",
        metavar="REGEX",
        help="leave out tissues that match (fetal); give no pattern to keep all",
    )
    add_option(
        "--threshold",
        type=float,
        help="keep only markers whose difference exceeds this",
    )
    add_option("--title", help="heading in place of the default")
    add_option(
        "--approximate-order",
        action="store_true",
        help="order regions without the exact tree",
    )

    parser = argparse.ArgumentParser(
        "methylgrid", description="Compare tissues by methylation."
    )
    add_command = parser.add_subparsers(dest="command", required=True).add_parser
    cohort = add_command(
        "cohort", parents=[bed, output, mode, plotting], help="site files to heatmap"
    )
    cohort.add_argument("--sheet", required=True, help=_SHEET_HELP)
    rates = add_command(
        "rates", parents=[output, mode], help="matched sites to region rates"
    )
    rates.add_argument(
        "--matched", required=True, nargs="+", help="files of sites with regions"
    )
    matrix = add_command("matrix", parents=[bed, output], help="region rates to matrix")
    matrix.add_argument("--manifest", required=True, nargs="+", help=_SHEET_HELP)
    heatmap = add_command(
        "heatmap", parents=[output, plotting], help="matrix to heatmap"
    )
    heatmap.add_argument(
        "--matrix", required=True, help="tab-separated matrix, or its folder"
    )
    heatmap.add_argument(
        "--marker-bed", help="where to write the markers, given a threshold"
    )
    inspect = add_command(
        "inspect", help="tell the compression, layout and scale of site files"
    )
    inspect.add_argument("files", nargs="+", help="bedGraph files of unknown make")
    return parser
