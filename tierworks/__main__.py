"""CLI entry point: ``python -m tierworks --help``."""

import sys

from tierworks.cli import main

sys.exit(main())
