"""Entry point for the corpus operators CLI: ``python -m lossbook.llm``."""

import sys

from lossbook.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
