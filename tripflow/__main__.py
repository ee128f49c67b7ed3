"""Entry point for ``python -m tripflow`` and ``spark-submit``."""

import sys

from tripflow.cli import main

sys.exit(main())
