"""Entry point for ``python -m codeloom`` and ``spark-submit``."""

import sys

from codeloom.cli import main

sys.exit(main())
