"""CLI entry point for ``python -m methylgrid`` and ``spark-submit``."""

import sys

from methylgrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
