"""Run a job with ``python -m tallymark JOB ...``, or pass this file to ``spark-submit``."""

from tallymark.cli import main

if __name__ == "__main__":
    main()
