"""CLI entry point for `python -m spintally` and `spark-submit spintally/__main__.py`."""

import sys

from spintally.cli import main

if __name__ == "__main__":
    sys.exit(main())
