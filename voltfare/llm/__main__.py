"""CLI entry point for the corpus jobs: ``python -m voltfare.llm JOB DATA_DIR``."""

from voltfare.cli import main
from voltfare.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
