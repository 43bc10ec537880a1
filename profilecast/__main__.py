"""Entry point for ``python -m profilecast`` and for ``spark-submit``."""

import sys

from profilecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
