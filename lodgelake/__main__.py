"""Entry point for `python -m lodgelake` and spark-submit."""

import sys

from lodgelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
