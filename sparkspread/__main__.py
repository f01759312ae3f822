"""CLI entry point for `python -m sparkspread` and spark-submit."""

import sys

from sparkspread.cli import main

sys.exit(main())
