"""Entry point for running the CLI as ``python -m barlake``."""

import sys

from barlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
