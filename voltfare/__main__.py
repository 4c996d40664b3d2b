"""CLI entry point for ``python -m voltfare`` and ``spark-submit``."""

from voltfare.cli import main

if __name__ == "__main__":
    main()
