"""CLI entry point. Run ``python -m dockcast``, or pass this file to ``spark-submit``."""

import sys

from dockcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
