"""Entry point for ``python -m tocsin`` and ``spark-submit``."""

import sys

from tocsin.cli import main

if __name__ == "__main__":
    sys.exit(main())
