"""CLI entry point for ``python -m nearsky``, also usable as the ``spark-submit`` application file."""

import sys

from nearsky.cli import main

if __name__ == "__main__":
    sys.exit(main())
