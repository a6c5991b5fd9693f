"""CLI entry point for ``python -m aerolake`` and ``spark-submit``."""

import sys

from aerolake.cli import main

sys.exit(main())
