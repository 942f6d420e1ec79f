"""Entry point for ``python -m tillwash`` and for ``spark-submit``."""

import sys

from tillwash.cli import main

sys.exit(main())
