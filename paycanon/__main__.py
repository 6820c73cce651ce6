"""Entry point for ``python -m paycanon`` and ``spark-submit``."""

import sys

from paycanon.cli import main

sys.exit(main())
