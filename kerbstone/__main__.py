"""Entry point for ``python -m kerbstone`` and for ``spark-submit``."""

import sys

from kerbstone.cli import main

sys.exit(main())
