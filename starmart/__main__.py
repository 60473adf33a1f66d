"""Entry point for running jobs with `python -m starmart` or spark-submit."""

from starmart.cli import main

if __name__ == "__main__":
    main()
