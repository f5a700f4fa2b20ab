"""Entry point for ``python -m dipstick`` and for ``spark-submit``."""

import sys

from dipstick.cli import main

if __name__ == "__main__":
    sys.exit(main())
