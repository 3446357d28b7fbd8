"""CLI entry point for ``python -m ratewright``, also usable as the ``spark-submit`` application file."""

from ratewright.cli import main

if __name__ == "__main__":
    main()
