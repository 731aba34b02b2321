"""CLI entry point. Run with `python -m spokehouse`, or pass this file to spark-submit."""

import sys

from spokehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
