"""Entry point for running a job with ``python -m tripmart`` or ``spark-submit tripmart/__main__.py``."""

import sys

from tripmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
