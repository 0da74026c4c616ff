"""CLI entry point for ``python -m petalake``."""

import sys

from petalake.cli import main

if __name__ == "__main__":
    sys.exit(main())
