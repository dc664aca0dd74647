"""Run a batch job from the command line: ``python -m sentiflow --list``."""

import sys

from sentiflow.cli import main

sys.exit(main())
