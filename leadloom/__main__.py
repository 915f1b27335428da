"""Entry point for ``python -m leadloom``; this file can also be passed to ``spark-submit``."""

import sys

from leadloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
