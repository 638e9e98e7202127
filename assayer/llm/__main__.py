"""Command-line entry point for ``python -m assayer.llm`` and ``spark-submit``."""

import sys

from assayer.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
