"""CLI entry point. Run ``python -m seisframe`` or pass this file to ``spark-submit``."""

import sys

from seisframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
