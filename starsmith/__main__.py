"""CLI entry point for ``python -m starsmith`` and ``spark-submit``."""

import sys

from starsmith.cli import main

if __name__ == "__main__":
    sys.exit(main())
