"""Entry point for ``python -m rxledger`` and for ``spark-submit``."""

import sys

from rxledger.cli import main

sys.exit(main())
