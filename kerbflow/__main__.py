"""CLI entry point for ``python -m kerbflow`` and ``spark-submit``."""

from kerbflow.cli import main

if __name__ == "__main__":
    main()
