"""CLI entry point for ``python -m funnelworks`` and ``spark-submit``."""

import sys

from funnelworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
