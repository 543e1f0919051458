"""CLI entry point for ``python -m quaymill`` and ``spark-submit``."""

from quaymill.cli import main

if __name__ == "__main__":
    main()
