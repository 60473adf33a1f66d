"""Command-line entry point for the corpus jobs."""

from starmart.cli import main
from starmart.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
