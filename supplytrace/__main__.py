"""Entry point for ``python -m supplytrace`` and spark-submit."""

import sys

from supplytrace.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
