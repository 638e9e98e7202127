"""CLI entry point for ``python -m assayer`` and ``spark-submit``."""

import sys

from assayer.cli import main

if __name__ == "__main__":
    sys.exit(main())
