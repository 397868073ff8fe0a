"""Entry point for `python -m salesflow` and for spark-submit."""

import sys

from salesflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
