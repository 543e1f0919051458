"""CLI entry point for ``python -m quaymill.llm``, with one subcommand per training-data job."""

from quaymill.cli import main
from quaymill.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
