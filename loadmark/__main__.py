"""Entry point for ``python -m loadmark`` and ``spark-submit``."""

import sys

from loadmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
