"""CLI entry point for ``python -m tenorlake``."""

import sys

from tenorlake.cli import main

sys.exit(main())
