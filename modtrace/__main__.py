"""``python -m modtrace``: list or run the jobs (see ``modtrace.cli``)."""

import sys

from .cli import main

sys.exit(main())
