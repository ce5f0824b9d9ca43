"""CLI entry point for ``python -m cagewatch`` and ``spark-submit``."""

from __future__ import annotations

import sys

from cagewatch import cli

if __name__ == "__main__":
    sys.exit(cli.main())
