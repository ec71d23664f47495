"""Entry point for the corpus CLI. Run `python -m dailybars.llm` or pass this file to `spark-submit`."""

import sys

from dailybars.llm.cli import main

sys.exit(main())
