"""CLI entry point for the training data jobs: ``python -m tallymark.llm JOB``."""

from tallymark.cli import main
from tallymark.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
