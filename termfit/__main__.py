"""CLI entry point for ``python -m termfit`` and ``spark-submit termfit/__main__.py``."""

import sys

from termfit.cli import main

if __name__ == "__main__":
    sys.exit(main())
