"""CLI entry point: ``python -m lendloom.llm JOB --input DIR [--output DIR] [job options]``."""

from lendloom.cli import main
from lendloom.jobs import discover_jobs
from lendloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
