"""CLI entry point for ``python -m tipsmith`` and ``spark-submit``."""

import sys

from tipsmith.cli import main

if __name__ == "__main__":
    sys.exit(main())
