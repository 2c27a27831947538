"""CLI entry point for the corpus jobs: `python -m demandloom.llm JOB --data-dir DIR`."""

from demandloom.cli import discover_jobs, main
from demandloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))
