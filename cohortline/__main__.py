"""Entry point for `python -m cohortline` and for spark-submit."""

import sys

from cohortline.cli import main

if __name__ == "__main__":
    sys.exit(main())
