"""Entry point for ``python -m wireloom`` and for ``spark-submit``."""

import sys

from wireloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
