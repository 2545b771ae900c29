"""Entry point for ``python -m channelwise`` and ``spark-submit``."""

import sys

from channelwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
