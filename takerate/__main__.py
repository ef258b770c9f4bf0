"""CLI entry point for ``python -m takerate`` and ``spark-submit``."""

import sys

from takerate.cli import main

if __name__ == "__main__":
    sys.exit(main())
