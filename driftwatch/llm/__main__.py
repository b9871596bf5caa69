"""Command-line entry point for the corpus queries: `python -m driftwatch.llm JOB DATA_DIR`."""

import sys

from driftwatch.__main__ import discover_jobs, main
from driftwatch.llm import queries

if __name__ == "__main__":
    sys.exit(main(available=discover_jobs(queries)))
