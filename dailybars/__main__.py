"""CLI entry point. Run `python -m dailybars`, or pass this file to `spark-submit`."""

import sys

from dailybars.cli import main

sys.exit(main())
