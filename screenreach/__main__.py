"""CLI entry point for ``python -m screenreach`` and ``spark-submit``."""

import sys

from screenreach.cli import main

sys.exit(main())
