"""CLI entry point for ``python -m clustercost`` and ``spark-submit``."""

from clustercost.cli import main

if __name__ == "__main__":
    main()
