"""CLI entry point for `python -m rotorwatch` and spark-submit."""

import sys

from rotorwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
