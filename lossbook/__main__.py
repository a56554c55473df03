"""Entry point for ``python -m lossbook`` and for ``spark-submit``."""

import sys

from lossbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
